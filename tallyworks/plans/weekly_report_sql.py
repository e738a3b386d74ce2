"""DuckDB SQL equivalent of the ``weekly_report`` headline metrics."""

from tallyworks.plans.impact_sql import HEADLINE_METRICS, STUDY_POPULATION_CTES

WEEKLY_CHANNEL_REPORT = (
    f"WITH {STUDY_POPULATION_CTES} SELECT {HEADLINE_METRICS} FROM studied"
)

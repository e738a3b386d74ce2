"""Per-user traits that the cohort analyses are built on.

Traits from any number of tables are computed in a single shuffle. Each table is filtered and projected to the
required values, then the results are unioned and aggregated to one row per user. Partial aggregation handles
skew: even a user with a third of all rows contributes only one row per task to the shuffle.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, union_all
from tallyworks.functions.quoting import sql_literal
from tallyworks.operators.joins import prefilter_by_keys
from tallyworks.settings import DEFAULT_SETTINGS, ReportSettings

# Boolean traits for feature adoption and add-on product usage.
FEATURES = ("segment", "email", "automation", "sms")
PRODUCTS = ("automation", "sms", "txn", "chat")
# The largest tables, which benefit from prefiltering by user before the shuffle.
_ACTIVITY_TABLES = ("feature_actions", "message_sends")


@dataclass(frozen=True)
class Trait:
    """A user attribute derived from the user's rows in ``table`` that match the SQL condition ``where``.

    Without ``value``, the trait is a flag indicating whether any row matches. Otherwise it is the aggregate
    function ``reduce`` applied to the SQL expression ``value``, or null if no row matches.
    """

    table: str
    where: str = "true"
    value: str | None = None
    reduce: str = "max"


def prefilter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Filter ``df`` to ``users`` with a fixed-size bitmap, avoiding a shuffle. False positives may remain."""
    df, users = (
        side.withColumn("_user", F.col("user_id").try_cast("bigint"))
        for side in (df, users)
    )
    return prefilter_by_keys(df, users, "_user").drop("_user")


def compute_user_traits(
    tables: Mapping[str, DataFrame],
    traits: Mapping[str, Trait],
    among: DataFrame | None = None,
) -> DataFrame:
    """Return one row per user who matches any trait, with one column per trait.

    If ``among`` is given, most users outside it are filtered out before the shuffle.
    """
    trait_dfs = []
    for table in dict.fromkeys(trait.table for trait in traits.values()):
        table_traits = {
            name: trait for name, trait in traits.items() if trait.table == table
        }
        condition = " OR ".join(f"({trait.where})" for trait in table_traits.values())
        exprs = [
            f"if({trait.where}, {trait.value or 'true'}, NULL) AS {name}"
            for name, trait in table_traits.items()
        ]
        trait_dfs.append(
            tables[table]
            .filter(f"user_id IS NOT NULL AND ({condition})")
            .selectExpr("user_id", *exprs)
        )
    agg_exprs = {
        name: (
            f"{trait.reduce}({name})"
            if trait.value
            else f"coalesce(bool_or({name}), false)"
        )
        for name, trait in traits.items()
    }
    unioned = union_all(trait_dfs)
    return aggregate(
        unioned if among is None else prefilter_by_users(unioned, among),
        ["user_id"],
        **agg_exprs,
    )


def channel_connection_condition(
    channels: Iterable[str], settings: ReportSettings
) -> str:
    """Build a SQL condition matching ``connections`` of the tracked type to any of ``channels``, ignoring case."""
    names = ", ".join(sql_literal(channel.lower()) for channel in channels)
    return (
        f"type = {sql_literal(settings.connection_type)} AND lower(name) IN ({names})"
    )


def filter_tracked_connections(
    connections: DataFrame, settings: ReportSettings
) -> DataFrame:
    """Filter connections to the tracked channels, adding the lowercase ``channel`` and the ``connected_on`` date."""
    return connections.filter(
        channel_connection_condition(settings.channels, settings)
    ).selectExpr("*", "lower(name) AS channel", "date(created_at) AS connected_on")


def product_usage_conditions(settings: ReportSettings) -> dict[str, str]:
    """Map each product to the SQL condition that identifies its usage in ``message_sends``."""
    start = sql_literal(settings.analysis_start)
    return {
        "email": f"product = 'email' AND send_date >= {start} AND sends.delivered > 0",
        "automation": "product = 'automation'",
        "sms": "product = 'sms' AND metrics.message.outbound.delivered > 0",
        "txn": "product = 'txn' AND sent > 0",
        "chat": "product = 'chat' AND is_chat AND delivery.delivered > 0",
    }


def standard_traits(settings: ReportSettings) -> dict[str, Trait]:
    """Return the definitions of all traits used by the reports."""
    return (
        _connection_traits(settings)
        | _account_traits(settings)
        | _activity_traits(settings)
    )


def _connection_traits(settings: ReportSettings) -> dict[str, Trait]:
    is_tracked = channel_connection_condition(settings.channels, settings)
    window_end = settings.closing_time
    window_start = settings.closing_time - timedelta(days=7)
    is_recent = f"created_at >= {sql_literal(window_start)} AND created_at < {sql_literal(window_end)}"
    traits = {
        "member": Trait("connections", is_tracked),
        "disconnected": Trait("connections", f"{is_tracked} AND is_deleted"),
        "connections_7d": Trait(
            "connections", f"{is_tracked} AND {is_recent}", "1", "sum"
        ),
    }
    for index, channel in enumerate(settings.channels):
        in_channel = channel_connection_condition([channel], settings)
        traits[f"in_channel_{index}"] = Trait("connections", in_channel)
        traits[f"last_connected_{index}"] = Trait(
            "connections", in_channel, "date(created_at)", "max"
        )
    return traits


def _account_traits(settings: ReportSettings) -> dict[str, Trait]:
    in_current_month = f"month = {sql_literal(settings.current_month)}"
    in_base_month = f"month = {sql_literal(settings.upgrade_base_month)}"
    since_start = (
        f"ordered_at >= CAST({sql_literal(settings.analysis_start)} AS TIMESTAMP_NTZ)"
    )
    return {
        "registered": Trait("users"),
        "free": Trait("users", "primary_plan_type = 'free'"),
        "converted": Trait("purchases", f"new_conversion AND {since_start}"),
        "churned": Trait("churn"),
        "paying": Trait(
            "user_month", f"{in_current_month} AND monthly_plan IS NOT NULL"
        ),
        "premium": Trait(
            "user_month", f"{in_current_month} AND monthly_plan = 'premium'"
        ),
        "treated": Trait("user_month", f"{in_current_month} AND treated"),
        "marked_untreated": Trait("user_month", f"{in_current_month} AND NOT treated"),
        "eligible": Trait("user_month", f"{in_current_month} AND feature_eligible"),
        "sells_online": Trait(
            "user_month", f"{in_current_month} AND ecomm_level <> ''"
        ),
        "high_value": Trait("user_month", f"{in_current_month} AND is_high_value"),
        "could_upgrade": Trait(
            "user_month", f"{in_base_month} AND monthly_plan = 'standard' AND treated"
        ),
    }


def _activity_traits(settings: ReportSettings) -> dict[str, Trait]:
    start = sql_literal(settings.analysis_start)
    segment_since = "contains(action_type, 'segment') AND action_date >="
    segment_condition = f"{segment_since} {start}"
    lookback = f"{sql_literal(settings.upgrade_lookback_start)} AND action_date < {sql_literal(settings.upgrade_base_month)}"
    email_condition = f"product = 'email' AND send_date >= {start}"
    usage_conditions = product_usage_conditions(settings)
    return {
        "wau": Trait(
            "user_week", f"wau AND week = {sql_literal(settings.current_week)}"
        ),
        "ever_wau": Trait("user_week", f"wau AND week >= {start}"),
        "segment": Trait("feature_actions", segment_condition),
        "first_segment": Trait(
            "feature_actions", segment_condition, "action_date", "min"
        ),
        "segment_actions": Trait(
            "feature_actions", segment_condition, "double(all_action_count)", "sum"
        ),
        "segmented_lately": Trait(
            "feature_actions", f"{segment_since} {sql_literal(settings.behavior_start)}"
        ),
        "segmented_earlier": Trait("feature_actions", f"{segment_since} {lookback}"),
        "tried_email": Trait("message_sends", email_condition),
        "emails_delivered": Trait(
            "message_sends", email_condition, "double(sends.delivered)", "sum"
        ),
        "first_email": Trait(
            "message_sends", usage_conditions["email"], "send_date", "min"
        ),
        **{
            product: Trait("message_sends", condition)
            for product, condition in usage_conditions.items()
        },
    }


class Population:
    """Provides analyses with a warehouse's users and their traits.

    By default, each analysis reads only the tables and columns its traits require. When running many analyses,
    precompute all traits once and pass the result as ``stored`` to avoid repeated scans.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        settings: ReportSettings = DEFAULT_SETTINGS,
        stored: DataFrame | None = None,
    ) -> None:
        self.tables = tables
        self.settings = settings
        self.traits = standard_traits(settings)
        self._stored = stored

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return self.tables["connections"].sparkSession

    @property
    def channel_flags(self) -> dict[str, str]:
        """Mapping from each tracked channel, in alphabetical order, to the name of its membership trait."""
        return {
            channel: f"in_channel_{index}"
            for index, channel in enumerate(self.settings.channels)
        }

    def connections(self) -> DataFrame:
        """Return all tracked connections, including duplicates, deleted rows and rows with a null ``user_id``."""
        return filter_tracked_connections(self.tables["connections"], self.settings)

    def users(self, *traits: str, among: DataFrame | None = None) -> DataFrame:
        """Return one row per user with ``traits``. Users matching no trait, or not in ``among``, may be omitted."""
        if self._stored is not None:
            return self._stored.select("user_id", *dict.fromkeys(traits))
        return compute_user_traits(
            self.tables, {name: self.traits[name] for name in traits}, among
        )

    def members(self, *traits: str) -> DataFrame:
        """Return one row per user who has ever connected to a tracked channel."""
        reads_activity = any(
            self.traits[name].table in _ACTIVITY_TABLES for name in traits
        )
        return self.users(
            "member", *traits, among=self.connections() if reads_activity else None
        ).filter("member")

    def channel_members(self, *traits: str) -> DataFrame:
        """Return one row per member and ``channel``, with the ``last_connected`` date for that channel."""
        flags = self.channel_flags
        dates = [f"last_connected_{index}" for index in range(len(flags))]
        stack_args = ", ".join(
            f"{sql_literal(channel)}, {flag}, {date}"
            for (channel, flag), date in zip(flags.items(), dates)
        )
        return (
            self.members(*flags.values(), *dates, *traits)
            .selectExpr(
                "user_id",
                *traits,
                f"stack({len(flags)}, {stack_args}) AS (channel, joined, last_connected)",
            )
            .filter("joined")
            .drop("joined")
        )

    def snapshot(self) -> DataFrame:
        """Return the current month's ``user_month`` rows. A user may have no rows or several conflicting ones."""
        condition = f"user_id IS NOT NULL AND month = {sql_literal(self.settings.current_month)}"
        return self.tables["user_month"].filter(condition)

    def with_snapshot(
        self, users: DataFrame, column: str, default: str | None = None
    ) -> DataFrame:
        """Left join ``column`` from the current month's snapshot, repeating each user once per distinct value.

        Null values and users missing from the snapshot fall back to ``default``.
        """
        coalesce_expr = f"coalesce({column}, {sql_literal(default)}) AS {column}"
        values = self.snapshot().selectExpr("user_id", coalesce_expr).distinct()
        return users.join(values, "user_id", "left").selectExpr(
            *users.columns, coalesce_expr
        )

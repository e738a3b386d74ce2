"""Compare logged training runs. Higher metric values are always considered better, and NaN is treated as missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, union_all
from tallyworks.operators.joins import detect_hot_keys, salted_join


def build_leaderboard(
    runs: DataFrame, metric: str, top: int = 5, per_tag: bool = True
) -> DataFrame:
    """Return the ``top`` runs by ``metric``, per tag or overall, with ``value`` and ``rank``. Earlier runs win ties.

    Spark pushes the rank limit below the shuffle, so a tag shared by most runs does not cause skew.
    """
    scored = runs.withColumn("value", F.try_element_at("metrics", F.lit(metric)))
    scored = scored.filter("value IS NOT NULL AND NOT isnan(value)")
    window_spec = Window.orderBy(F.desc("value"), "run_id")
    if per_tag:
        scored = scored.selectExpr("explode(array_distinct(tags)) AS tag", "*").filter(
            "tag IS NOT NULL"
        )
        window_spec = window_spec.partitionBy("tag")
    return scored.withColumn("rank", F.row_number().over(window_spec)).filter(
        f"rank <= {top:d}"
    )


def best_run_per_metric(runs: DataFrame) -> DataFrame:
    """Return the run count, highest value and earliest run with that value for each sweep and metric."""
    entries = runs.selectExpr("name", "run_id", "explode(metrics) AS (metric, value)")
    return aggregate(
        entries.filter("value IS NOT NULL AND NOT isnan(value)"),
        ["name", "metric"],
        runs="count(*)",
        run_id="min(struct(-value, run_id)).run_id",
        best_value="max(value)",
    )


def compare_runs(runs: DataFrame) -> DataFrame:
    """Compare runs within each sweep (``name``), with one row per run and parameter or metric key in the sweep.

    ``is_best`` flags every run that has the sweep's highest value for a metric.
    """
    entries = union_all(
        [
            runs.selectExpr(
                "name",
                "'parameter' AS kind",
                "explode(map_keys(parameters)) AS key_name",
            ),
            runs.selectExpr(
                "name", "'metric' AS kind", "explode(metrics) AS (key_name, value)"
            ),
        ]
    )
    sweep_keys = aggregate(
        entries, ["name", "kind", "key_name"], best="max(nanvl(value, NULL))"
    )
    return salted_join(
        runs, sweep_keys, "name", detect_hot_keys(runs, "name"), spread_by="run_id"
    ).selectExpr(
        "run_id",
        "name",
        "kind",
        "key_name",
        "if(kind = 'parameter', try_element_at(parameters, key_name), NULL) AS parameter_value",
        "if(kind = 'metric', nanvl(try_element_at(metrics, key_name), NULL), NULL) AS metric_value",
        "coalesce(metric_value = best, false) AS is_best",
    )


def compare_selected_runs(runs: DataFrame, run_ids: Sequence[int]) -> DataFrame:
    """Apply :func:`compare_runs` to ``run_ids`` as a single group, regardless of their sweeps."""
    selected_runs = runs.filter(F.col("run_id").isin(list(run_ids)))
    comparison = compare_runs(selected_runs.withColumn("name", F.lit("chosen"))).drop(
        "name"
    )
    return selected_runs.select("run_id", "name").join(comparison, "run_id")

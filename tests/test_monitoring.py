"""Tests for custom aggregations, the frequent-items sketch, the metric layer and seasonal targets."""

import json
from collections import Counter
from datetime import date, timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyworks.frames import create_literal_df
from tallyworks.operators.frequent_items import FrequentItems
from tallyworks.operators.kpis import DEFINITION_COLUMNS, track_kpis
from tallyworks.operators.mergeable import Aggregation, apply_aggregation, summarize
from tallyworks.operators.seasons import seasonal_targets
from tallyworks.plans import monitoring, monitoring_sql
from tallyworks.session import configured
from tallyworks.sources.metric_definitions import parse_metrics
from tests.support import make_df, read_published_json, run_sql, table, collect_tuples


def value_range():
    """Return a range aggregation, defined locally so it is pickled by value for workers like a user-defined class."""

    class ValueRange(Aggregation):
        def partial(self, values):
            numbers = [float(value) for value in values.to_pylist()]
            return [min(numbers), max(numbers)]

        def merge(self, first, second):
            return [min(first[0], second[0]), max(first[1], second[1])]

        def finish(self, summary):
            return [{"value": summary[1] - summary[0]}]

    return ValueRange()


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("aaaaaabbbcdefghijklmnop"), min_size=1), min_size=1
    ),
    st.randoms(),
)
def test_error_bound_holds_for_any_partitioning_and_merge_order(batches, rng):
    aggregation = FrequentItems(min_share=0.25, capacity=5)
    exact_counts = Counter(value for batch in batches for value in batch)
    summaries = [aggregation.partial(pa.array(batch)) for batch in batches]
    while len(summaries) > 1:
        rng.shuffle(summaries)
        summaries.append(
            json.loads(json.dumps(aggregation.merge(summaries.pop(), summaries.pop())))
        )
    [summary], total = summaries, exact_counts.total()
    assert (
        summary["total"] == total
        and len(summary["counts"]) <= 5
        and summary["error"] <= total / 6
    )
    assert all(
        0 <= count - summary["counts"].get(value, 0) <= summary["error"]
        for value, count in exact_counts.items()
    )
    assert {value for value in exact_counts if exact_counts[value] >= total / 4} <= {
        row["value"] for row in aggregation.finish(summary)
    }


def test_frequent_value_estimates_are_within_error_bounds(
    spark, warehouse_dir, tmp_path
):
    estimates = {
        row[:2]: row[2:]
        for row in monitoring.frequent_values(
            spark, warehouse_dir, str(tmp_path)
        ).collect()
    }
    exact_counts = {
        row[:2]: row[2:]
        for row in run_sql(warehouse_dir, monitoring_sql.VALUE_COUNTS)[1]
    }
    assert {
        key for key, (total, count) in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for key, (total, estimate, share) in estimates.items():
        assert total == exact_counts[key][0] and exact_counts[key][1] >= 0.0045 * total
        assert (
            0 <= exact_counts[key][1] - estimate <= 0.0005 * total
            and share == estimate / total * 100
        )
    shares = [
        count / total * 100
        for (column, _), (total, count) in exact_counts.items()
        if column == "region"
    ]
    assert [kpi["actual"] for kpi in read_published_json(spark, tmp_path, "kpis")] == [
        max(shares, default=None)
    ]


def test_summary_size_is_bounded_for_large_input(spark):
    df = spark.range(400_000, numPartitions=3).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS cell"
    )
    [[summary]] = summarize(df, [], "cell", FrequentItems(0.1, 50)).collect()
    assert (
        len(summary) < 1000
        and 0 <= 133_334 - json.loads(summary)["counts"]["0"] <= 400_000 / 51
    )


def test_incremental_loads_are_merged_into_published_summaries(spark, tmp_path):
    for name, text in (
        ("first.csv", "plan\nfree\npro\n"),
        ("second.csv", "plan,region\nfree,east\n ,east\n"),
    ):
        (tmp_path / name).write_text(text)
        frequent_df = monitoring.add_frequent_values(
            spark, str(tmp_path / name), f"{tmp_path}/out"
        )
    assert collect_tuples(frequent_df.drop("share_pct")) == [
        ("plan", "free", 3, 2),
        ("plan", "pro", 3, 1),
        ("region", "east", 2, 2),
    ]


def test_custom_aggregation_handles_many_groups_and_partitions(spark):
    df = spark.range(6000, numPartitions=2).selectExpr(
        "nullif(id % 1100, 0) AS `a.b`", "nullif(id, 5) AS x"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "64"}):
        ranges = collect_tuples(apply_aggregation(df, ["a.b"], "x", value_range()))
    assert ranges == collect_tuples(df.groupBy("`a.b`").agg(F.max("x") - F.min("x")))


def test_kpi_definition_can_reference_custom_aggregation(spark):
    records_df = make_df(
        spark,
        "tier string, seats string",
        [("a", "1"), ("a", "9"), ("a", " "), (None, "4"), ("b", None)],
    )
    aggregations = enumerate(["range", "sum", "top_share"])
    base_kpi = {"column_name": "seats", "target": 5}
    definitions_df = create_literal_df(
        spark,
        [base_kpi | {"kpi_id": i, "aggregation": agg} for i, agg in aggregations],
        DEFINITION_COLUMNS,
    )
    kpis_df = track_kpis(
        definitions_df, records_df, {"tier": F.col("tier")}, {"range": value_range()}
    )
    assert collect_tuples(kpis_df, "kpi_id", "tier", "actual", "status") == [
        *((0, None, 0, "RED"), (0, "a", 8, "GREEN"), (0, "b", None, "ERROR")),
        *((1, None, 4, "YELLOW"), (1, "a", 10, "GREEN"), (1, "b", None, "ERROR")),
        *((2, tier, None, "ERROR") for tier in (None, "a", "b")),
    ]


REVENUE_METRIC = {
    "data_source": "purchases",
    "time": "ordered_at",
    "aggregation": "sum",
    "column": "amount",
}
POSITIVE_AMOUNT_FILTERS = [{"column": "amount", "op": ">", "value": 0}]
VALID_DEFINITIONS = {
    "net": REVENUE_METRIC
    | {"target": 125, "dimensions": ["signup_source", "new_conversion"]},
    "typical": REVENUE_METRIC
    | {
        "aggregation": "median",
        "filters": POSITIVE_AMOUNT_FILTERS,
        "target": 25,
        "higher_is_better": False,
    },
    "mean": REVENUE_METRIC
    | {
        "aggregation": "mean",
        "filters": [{"column": "user_id", "op": "in", "value": [2, 9]}],
    },
    "late": REVENUE_METRIC
    | {
        "aggregation": "max",
        "filters": [{"column": "ordered_at", "op": ">=", "value": "2026-01-20"}],
    },
    "biggest_buyer": REVENUE_METRIC
    | {"aggregation": "top_share", "column": "user_id", "granularity": "yearly"},
    "per_nothing": REVENUE_METRIC
    | {
        "aggregation": "ratio",
        "numerator": REVENUE_METRIC,
        "denominator": {"aggregation": "count", "column": "user_id"},
    }
    | {"filters": [{"column": "user_id", "op": "is_null"}]},
}
INVALID_DEFINITIONS = {
    "The field data_source is missing": REVENUE_METRIC | {"data_source": None},
    "There is no table called bills": REVENUE_METRIC | {"data_source": "bills"},
    "There is no aggregation called mode": REVENUE_METRIC | {"aggregation": "mode"},
    "There is no granularity called often": REVENUE_METRIC | {"granularity": "often"},
    "There is no column called colour": REVENUE_METRIC | {"dimensions": ["colour"]},
    "The column new_conversion holds no numbers": REVENUE_METRIC
    | {"column": "new_conversion"},
    "The column amount holds no dates": REVENUE_METRIC | {"time": "amount"},
    "The column amount cannot be compared with 'ten'": REVENUE_METRIC
    | {"filters": [{"column": "amount", "value": "ten"}]},
    "There is no test called like": REVENUE_METRIC
    | {"filters": [{"column": "amount", "op": "like", "value": 1}]},
    "The field denominator is missing": REVENUE_METRIC
    | {"aggregation": "rate", "numerator": REVENUE_METRIC},
    "The field target cannot be read": REVENUE_METRIC | {"target": "high"},
    "The target, the warning threshold and the critical threshold are out of order": REVENUE_METRIC
    | {"target": 10, "warning_pct": 0.7, "critical_threshold": 8},
}


def test_metric_layer_computes_valid_kpis_and_reports_invalid_definitions(
    spark, tmp_path
):
    orders = [
        (1, 1, 10, 15),
        (1, 1, 10, 15),
        (2, 1, 20, 16),
        (3, 2, 50, 17),
        (4, 9, -20, 25),
        (5, None, 40, 18),
    ]
    rows = [
        {
            "order_id": o,
            "user_id": u,
            "amount": a,
            "ordered_at": f"2026-01-{d}T10:00:00",
        }
        for o, u, a, d in orders
    ]
    table(spark, "purchases", [*rows, {"order_id": 6, "amount": 7}]).write.parquet(
        f"{tmp_path}/purchases.parquet"
    )
    table(spark, "users", [{"user_id": 1, "signup_source": "ads"}]).write.parquet(
        f"{tmp_path}/users.parquet"
    )
    entries = [
        {"name": name} | entry
        for name, entry in (VALID_DEFINITIONS | INVALID_DEFINITIONS).items()
    ]
    (tmp_path / "kpis.json").write_text(
        json.dumps([*entries, entries[0], "not an object"])
    )

    result_df = monitoring.metric_layer_report(
        spark, str(tmp_path), f"{tmp_path}/kpis.json", f"{tmp_path}/out"
    )
    assert collect_tuples(
        result_df.filter("period_start = '2026-01-01'").drop("period_start")
    ) == [
        ("biggest_buyer", "all", None, 50, "NO_TARGET"),
        ("late", "all", None, -20, "NO_TARGET"),
        ("mean", "all", None, 15, "NO_TARGET"),
        ("net", "all", None, 100, "YELLOW"),
        ("net", "new_conversion", None, 100, "NO_TARGET"),
        ("net", "signup_source", None, 70, "NO_TARGET"),
        ("net", "signup_source", "ads", 30, "NO_TARGET"),
        ("per_nothing", "all", None, 0, "NO_TARGET"),
        ("typical", "all", None, 30, "RED"),
    ]
    errors = {
        entry["kpi"]: entry["error"]
        for entry in read_published_json(spark, tmp_path / "out", "errors")
    }
    name_errors = {
        "net": "The name is used by an earlier KPI",
        "entry 20": "The field name is missing",
    }
    assert errors == {message: message for message in INVALID_DEFINITIONS} | name_errors
    rows_with_target = [
        row
        for row in read_published_json(spark, tmp_path / "out", "values")
        if row["target"]
    ]
    assert {
        (row["kpi"], row["variance"], row["variance_pct"]) for row in rows_with_target
    } == {("net", -25, -20), ("typical", 5, 20)}


@pytest.mark.parametrize("text", ["{}", "[", ""])
def test_parse_metrics_requires_json_list(text):
    with pytest.raises(ValueError):
        parse_metrics(text)


def test_seasonal_alert_ignores_weekend_dips_and_flags_weekday_below_threshold(spark):
    days = [date(2026, 1, 5) + timedelta(days=offset) for offset in range(63)]
    baseline = {day: 10 if day.weekday() > 4 else 100 for day in days}
    series = {
        "on the limit": baseline | {days[56]: 90},
        "below it": baseline | {days[56]: 89},
    }
    rows = [(name, *row) for name in series for row in series[name].items()]
    alerts_df = seasonal_targets(
        make_df(spark, "name string, day date, n bigint", rows), ["name"], "n", days[-1]
    )
    assert alerts_df.count() == 14 and collect_tuples(
        alerts_df.filter("alert"), "name", "day"
    ) == [("below it", days[56])]
    assert {
        day for (day,) in collect_tuples(alerts_df.filter("flat_alert"), "day")
    } == set(days[-2:])

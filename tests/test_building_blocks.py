"""Tests for the core operators, checked against brute-force reference results."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.frames import get_salt_bucket_count, fill_gaps, repartition_if_small
from tallyworks.operators.joins import (
    detect_hot_keys,
    null_safe_join,
    prefilter_by_keys,
    salted_join,
)
from tallyworks.operators.ordering import exact_quantiles, with_slice
from tallyworks.operators.population import Trait, compute_user_traits
from tallyworks.session import configured, map_concurrently
from tests.support import assert_same_rows, make_df, collect_tuples

FORCE_SHUFFLE_CONFIG = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("slices", ["1", "8", "50"])
def test_quantiles_are_exact_for_any_partition_count(spark, slices):
    rng = random.Random(1)
    counts = [
        ("long tail", rng.lognormvariate(0, 5), rng.randint(1, 4)) for _ in range(300)
    ]
    counts += [(None, float(rng.randint(-3, 3)), rng.randint(1, 50)) for _ in range(30)]
    counts += [
        ("one", 2.5, 1),
        ("far apart", -1e9, 1),
        ("far apart", 1e9, 1),
        ("one", None, 9),
        ("unknown", None, 1),
    ]
    quantiles = {"least": 0, "q25": 0.25, "median": 0.5, "p99": 0.99, "greatest": 1}
    samples = defaultdict(list)
    for group, value, occurrences in counts:
        if value is not None:
            samples[group] += [value] * occurrences

    with configured(spark, {"spark.sql.shuffle.partitions": slices}):
        df = make_df(spark, "g string, number double, occurrences bigint", counts)
        actual = exact_quantiles(df, ["g"], quantiles).collect()
    assert_same_rows(
        actual,
        [
            (group, *np.quantile(values, list(quantiles.values())))
            for group, values in samples.items()
        ],
    )


def test_quantiles_without_groups(spark):
    df = make_df(
        spark, "number double, occurrences bigint", [(1, 1), (2, 1), (3, 1), (10, 1)]
    )
    assert collect_tuples(
        exact_quantiles(df, [], {"q25": 0.25, "median": 0.5, "q75": 0.75})
    ) == [(1.75, 2.5, 4.75)]


def test_range_slices_are_ordered_and_balanced_on_skewed_data(spark):
    skewed_df = spark.range(80_000).selectExpr(
        "if(id % 100 = 0, 1e12 * id, 1 + id * 1e-12) AS x"
    )
    slices = collect_tuples(
        with_slice(skewed_df, "x")
        .groupBy("slice")
        .agg(F.min("x"), F.max("x"), F.count("*"))
    )
    assert len(slices) == get_salt_bucket_count(skewed_df) == 64
    assert all(lower[2] < upper[1] for lower, upper in zip(slices, slices[1:]))
    assert max(size for *_, size in slices) <= 1.5 * 80_000 / 64


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_keys_and_matches_unsalted_join(spark, how):
    fact_df = spark.range(24_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(12_000).selectExpr(
        "nullif(id, 0) AS key", "id * 2 AS found"
    )
    with configured(spark, FORCE_SHUFFLE_CONFIG):
        hot_keys = detect_hot_keys(fact_df, "key")
        actual = (
            salted_join(fact_df, lookup_df, "key", hot_keys, "id", how)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert list(hot_keys.pieces.values()) == [64, 64]
    assert_same_rows(
        [row[:-1] for row in actual],
        collect_tuples(fact_df.join(lookup_df, "key", how), "id", "key", "found"),
    )
    assert max(Counter(row.task for row in actual).values()) < 0.2 * len(actual)


def test_high_partition_count_salts_only_hot_keys_in_proportion_to_frequency(spark):
    fact_df = spark.range(2_000_000).selectExpr(
        "CASE WHEN id < 200000 THEN -1 WHEN id < 200900 THEN -2 ELSE id END AS k"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "8000"}):
        # Each bucket's count includes about a dozen other keys that hash to the same bucket.
        assert sorted(detect_hot_keys(fact_df, "k").pieces.values()) == [12, 2401]


@pytest.mark.parametrize(("bits", "at_most"), [(8, 20_000), (24, 1_010)])
def test_prefilter_has_no_false_negatives_at_any_bitmap_saturation(
    spark, bits, at_most
):
    retained_ids = {
        row.id
        for row in prefilter_by_keys(
            spark.range(20_000), spark.range(0, 20_000, 20), "id", bits
        ).collect()
    }
    assert retained_ids >= set(range(0, 20_000, 20)) and len(retained_ids) <= at_most


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(
        spark, "a string, b int, x int", [(None, 1, 10), ("", None, 20), ("z", 1, 30)]
    )
    right_df = make_df(
        spark, "a string, b int, y int", [(None, 1, 1), ("", None, 2), (None, None, 3)]
    )
    joined_df = null_safe_join(left_df, right_df, ["a", "b"], "left")
    assert collect_tuples(joined_df) == [
        (None, 1, 10, 1),
        ("", None, 20, 2),
        ("z", 1, 30, None),
    ]


def test_fills_gaps_per_group_through_end_date(spark):
    rows = [
        ("a", date(2026, 1, 1), 5),
        ("a", date(2026, 1, 3), 6),
        ("b", date(2026, 1, 9), 7),
    ]
    filled_df = fill_gaps(
        make_df(spark, "g string, day date, n int", rows),
        ["g"],
        "day",
        "1 day",
        date(2026, 1, 4),
    )
    assert collect_tuples(filled_df) == [
        rows[0],
        ("a", date(2026, 1, 2), None),
        rows[1],
        ("a", date(2026, 1, 4), None),
        rows[2],
    ]


def test_traits_from_multiple_tables_aggregate_to_one_row_per_user(spark):
    tables = {
        "logins": make_df(
            spark,
            "user_id bigint, minutes int",
            [(1, 5), (1, 5), (1, 0), (2, None), (None, 9)],
        ),
        "tickets": make_df(spark, "user_id bigint", [(3,), (1,)]),
    }
    traits = {
        "stayed": Trait("logins", "minutes > 0"),
        "minutes": Trait("logins", value="minutes", reduce="sum"),
        "complained": Trait("tickets"),
    }
    assert collect_tuples(compute_user_traits(tables, traits)) == [
        (1, True, 10, True),
        (2, False, None, False),
        (3, False, None, True),
    ]


def test_repartitions_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert repartition_if_small(partitioned_df) is partitioned_df
    assert (
        repartition_if_small(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])

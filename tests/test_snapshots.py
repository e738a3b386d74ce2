"""Test the iceberg cube, iceberg rollup and table diffs against pure-Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from tallyworks.operators import differences
from tallyworks.operators.cube import (
    _expand_candidate_segments,
    iceberg_cube,
    iceberg_rollup,
)
from tallyworks.operators.differences import (
    _count_rows_by_version,
    summarize_changes,
    diff_keys,
    diff_rows,
)
from tallyworks.plans import snapshots
from tallyworks.session import configured
from tallyworks.sources.publishing import get_current_output_dir
from tests.support import (
    assert_same_rows,
    make_df,
    max_shuffle_rows_per_task,
    read_published_json,
    run_sql,
    collect_tuples,
)


@pytest.mark.parametrize("min_size", [1, 12])
def test_cube_matches_brute_force_counts_for_every_grouping_set(spark, min_size):
    rng = random.Random(1)
    dimensions = ["cell", "b.c", "n"]
    rows = [
        (
            rng.choice([None, 0, *range(300)]),
            rng.choice([None, "", "x"]),
            rng.choice([None, "x"]),
            rng.randrange(9),
        )
        for _ in range(400)
    ]
    members = defaultdict(set)
    flagged = defaultdict(set)
    for (entity_id, *values), mask in product(rows, product([False, True], repeat=3)):
        label = ",".join(
            name for name, is_grouped in zip(dimensions, mask) if is_grouped
        )
        segment = (
            label,
            *(value if is_grouped else None for value, is_grouped in zip(values, mask)),
        )
        if entity_id is not None:
            members[segment].add(entity_id)
            flagged[segment] |= {entity_id} if values[0] == "x" else set()
    total = len(members["", None, None, None])
    expected = [
        (*key, len(ids), len(flagged[key]), len(ids) * 100 / total)
        for key, ids in members.items()
        if len(ids) >= min_size
    ]
    df = make_df(spark, "who int, cell string, `b.c` string, n int", rows)
    assert_same_rows(
        iceberg_cube(
            df, dimensions, "who", min_size, flags={"with_x": "cell = 'x'"}
        ).collect(),
        expected,
    )


def test_prunes_candidate_segments_with_a_parent_below_min_size(spark):
    cell_ddl = "cell struct<v0: string, v1: string>"
    base_df = make_df(
        spark,
        f"scope int, {cell_ddl}",
        [(0, {"v0": a, "v1": b}) for a in "ab" for b in "xy"],
    )
    large_segments_df = make_df(
        spark,
        f"scope int, subset int, {cell_ddl}",
        [(0, 1, {"v0": "a"}), (0, 2, {"v1": "y"})],
    )
    assert collect_tuples(
        _expand_candidate_segments(base_df, 2, 2, large_segments_df), "cell"
    ) == [(("a", "y"),)]


@pytest.mark.parametrize("min_size", [8, 1000])
def test_rollup_matches_recursive_reference_with_other_buckets(spark, min_size):
    rng = random.Random(3)
    dimensions = ["segment", "b.c", "size"]
    values = [None, None, None, "", "x", "x", "x", "x", *"abcdefgh"]
    rows = [
        (rng.choice([None, *range(400)]), *rng.choices(values, k=2), rng.randrange(4))
        for _ in range(600)
    ]

    def summarize_segment(members, level, is_other, path, parent_size):
        num_entities, num_flagged = (
            len({row[0] for row in members if row[3] >= threshold})
            for threshold in (0, 3)
        )
        return (
            level,
            is_other,
            *path,
            *[None] * (3 - len(path)),
            num_entities,
            num_flagged,
            num_entities * 100 / parent_size,
        )

    def iter_subsegments(members, path):
        size = len({row[0] for row in members})
        level = len(path) + 1
        children = defaultdict(list)
        other_rows = []
        for row in members if level <= len(dimensions) else ():
            children[row[level]].append(row)
        for value, child_rows in children.items():
            if len({row[0] for row in child_rows}) >= min_size:
                yield summarize_segment(child_rows, level, False, (*path, value), size)
                yield from iter_subsegments(child_rows, (*path, value))
            else:
                other_rows += child_rows
        if other_rows:
            yield summarize_segment(other_rows, level, True, path, size)

    valid_rows = [row for row in rows if row[0] is not None]
    expected = [
        summarize_segment(
            valid_rows, 0, False, (), len({row[0] for row in valid_rows})
        ),
        *iter_subsegments(valid_rows, ()),
    ]
    df = make_df(spark, "who int, segment string, `b.c` string, size int", rows)
    assert_same_rows(
        iceberg_rollup(
            df, dimensions, "who", min_size, flags={"big": "size = 3"}
        ).collect(),
        expected,
    )


def test_segment_cube_publishes_segments(spark, awkward_dir, tmp_path):
    cube_df = snapshots.segment_cube(
        spark, awkward_dir, str(tmp_path), ("industry", "language"), min_users=3
    )
    assert (
        collect_tuples(
            spark.read.parquet(
                f"{get_current_output_dir(spark, str(tmp_path))}/segments"
            )
        )
        == collect_tuples(cube_df)
        != []
    )


@pytest.mark.parametrize("buckets", [1, 1 << 20])
def test_diffs_match_multiset_reference(spark, buckets):
    rng = random.Random(2)
    schema = "k int, b string, a string, n double"

    def make_random_row():
        return (
            rng.choice([None, *range(150)]),
            *rng.choices([None, "", "x"], k=2),
            rng.choice([None, 1.0]),
        )

    before = [make_random_row() for _ in range(300)] + [
        (900, None, "x", None),
        (901, "x", "x", 1.0),
    ]
    after = (
        before[40:300]
        + [make_random_row() for _ in range(40)]
        + [(900, "x", None, None)]
        + [(901, "x", "x", 1.0)] * 3
    )
    before_counts = Counter(before)
    after_counts = Counter(after)
    expected = []
    for key in {row[0] for row in before_counts + after_counts}:
        old, new = (
            [row for row in snapshot if row[0] == key] for snapshot in (before, after)
        )
        added = (Counter(new) - Counter(old)).total()
        removed = (Counter(old) - Counter(new)).total()
        changed_columns = ",".join(
            name
            for name, i in (("a", 2), ("b", 1), ("n", 3))
            if {r[i] for r in old} != {r[i] for r in new}
        )
        change_type = "changed" if old and new else "added" if new else "removed"
        expected += [
            (key, change_type, added, removed, changed_columns if old and new else None)
        ] * bool(added or removed)
    snapshot_dfs = make_df(spark, schema, before), make_df(spark, schema, after).select(
        "n", "a", "b", "k"
    )
    assert_same_rows(diff_keys(*snapshot_dfs, ["k"], buckets).collect(), expected)
    expected_row_diffs = [
        (*row, before_counts[row], after_counts[row])
        for row in before_counts + after_counts
        if before_counts[row] != after_counts[row]
    ]
    assert_same_rows(diff_rows(*snapshot_dfs, buckets).collect(), expected_row_diffs)


def test_diff_skips_unchanged_buckets(spark):
    before_df = spark.range(50_000).selectExpr("id", "id % 7 AS value")
    after_df = before_df.selectExpr("id", "if(id = 123, -1, value) AS value")
    assert (
        _count_rows_by_version(before_df, after_df, ["id"], buckets=1000).count() < 100
    )
    assert collect_tuples(diff_keys(before_df, after_df, ["id"], buckets=1000)) == [
        (123, "changed", 1, 1, "value")
    ]


def test_diff_bounds_rows_per_task_on_large_tables(spark, monkeypatch):
    monkeypatch.setattr(differences, "_TASK_ENTRIES", 2000, raising=False)
    before_df = spark.range(30_000).selectExpr("id", "id AS a", "0 AS b")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "comparing")
    try:
        # Disable coalescing, or one task would read all the fixed-size summaries used for hot key detection.
        with configured(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            actual = diff_keys(
                before_df,
                before_df.withColumn("a", before_df.a + 1),
                ["id"],
                buckets=100,
            ).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(actual) == [(key, "changed", 1, 1, "a") for key in range(30_000)]
    assert max_shuffle_rows_per_task(spark, "comparing") < 4000


def test_diff_handles_hot_keys(spark):
    before_df = spark.range(3000).selectExpr(
        "if(id < 2000, NULL, id) AS k", "id % 1000 AS a", "0 AS b"
    )
    after_df = before_df.selectExpr("k", "a", "int(a = 7) AS b")
    assert_same_rows(
        diff_keys(before_df, after_df, ["k"]).collect(),
        [(None, "changed", 2, 2, "b"), (2007, "changed", 1, 1, "b")],
    )


def test_diff_detects_null_position_changes_in_nested_values(spark):
    before_df, after_df = (
        make_df(spark, "k int, v array<int>", [(1, values)])
        for values in ([None, 5], [5, None])
    )
    assert collect_tuples(diff_keys(before_df, after_df, ["k"])) == [
        (1, "changed", 1, 1, "v")
    ]
    with pytest.raises(ValueError, match="same columns"):
        diff_rows(before_df, after_df.drop("v"))


def test_summary_warns_if_a_change_is_missing(spark):
    before_df = spark.range(10)
    after_df = spark.range(3, 15)
    changes_df = diff_keys(before_df, after_df, ["id"])
    assert collect_tuples(
        summarize_changes(before_df, after_df, changes_df, ["id"])
    ) == [(5, 3, 0, 7, 10, 12, 5, 3, "pass")]
    assert (
        summarize_changes(before_df, after_df, changes_df.filter("id != 0"), ["id"])
        .first()
        .status
        == "warn"
    )


def test_monthly_summary_reconciles_with_user_counts(spark, sample_dir, tmp_path):
    snapshots.snapshot_changes(spark, sample_dir, str(tmp_path))
    count_query = "SELECT strftime(month, '%Y-%m-01'), count(DISTINCT [user_id]) FROM user_month GROUP BY 1"
    user_counts = dict(run_sql(sample_dir, count_query)[1])
    summary = read_published_json(spark, tmp_path, "summary")
    assert len(summary) == 7 and {row["status"] for row in summary} == {"pass"}
    assert all(
        row["added"] + row["changed"] + row["unchanged"] == user_counts[row["month"]]
        for row in summary
    )


def test_compare_tables_diffs_arbitrary_parquet_tables(spark, tmp_path):
    for name, rows in (("old", [(1, "a"), (2, "b")]), ("new", [(2, "B"), (3, "c")])):
        make_df(spark, "id int, name string", rows).write.parquet(f"{tmp_path}/{name}")
    changes_df = snapshots.compare_tables(
        spark, f"{tmp_path}/old", f"{tmp_path}/new", ("id",)
    )
    assert collect_tuples(changes_df, "id", "change") == [
        (1, "removed"),
        (2, "changed"),
        (3, "added"),
    ]

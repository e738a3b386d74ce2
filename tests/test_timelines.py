"""Test as-of joins, sessionization and interval operators against Python references, with and without key skew."""

import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tallyworks.operators.asof import asof_join
from tallyworks.operators.intervals import (
    interval_join,
    merge_intervals,
    overlap_join,
    sum_over_intervals,
    aggregate_over_intervals,
)
from tallyworks.operators.sessions import assign_session_numbers, aggregate_sessions
from tallyworks.operators.timeline import TimeSlices
from tallyworks.session import configured
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    max_shuffle_rows_per_task,
    collect_tuples,
)


def generate_skewed_events(seed, size, span=300):
    """Generate ``(who, at, tag)`` rows where one hot key has about half the rows, many with the same timestamp."""
    rng = random.Random(seed)
    rows = [
        (
            rng.choice([1, 1, 1, 1, None, rng.randrange(40), rng.randrange(40)]),
            ts,
            rng.randrange(1000),
        )
        for ts in (
            rng.choice([None, 77, 77, *rng.choices(range(-span, span), k=9)])
            for _ in range(size)
        )
    ]
    return rows + rows[:20]


def generate_intervals(seed, size, span, max_length):
    """Generate skewed ``(who, opens, closes)`` intervals. Some are empty, and the hot key never has a null end."""
    rng = random.Random(seed)
    return [
        (
            key,
            ts,
            (
                None
                if key != 1 and tag < 50
                else (-span if ts is None else ts) + rng.randint(-2, max_length)
            ),
        )
        for key, ts, tag in generate_skewed_events(seed, size, span)
    ]


def fill_open_bounds(start, end):
    return -math.inf if start is None else start, math.inf if end is None else end


def test_slices_preserve_time_order_and_split_hot_timestamp(spark):
    df = spark.range(6000).selectExpr(
        "id", "if(id % 2 = 0, 1, id) AS _key", "if(id % 4 = 0, 500, id) AS _tick"
    )
    sliced_df = TimeSlices.measure(df).with_slice(df, F.col("id")).filter("_key = 1")
    slices = collect_tuples(
        sliced_df.groupBy("_slice").agg(F.min("_tick"), F.max("_tick"), F.count("*"))
    )
    assert all(earlier[2] <= later[1] for earlier, later in zip(slices, slices[1:]))
    assert max(size for *_, size in slices) < 200


@pytest.mark.parametrize(
    ("size", "direction", "strict", "tolerance"),
    [
        (200, "backward", False, None),
        (2000, "backward", True, None),
        (2000, "forward", False, 2),
        (200, "forward", True, 40),
    ],
)
def test_asof_join_matches_brute_force_search(
    spark, size, direction, strict, tolerance
):
    left = generate_skewed_events(1, size)
    right = generate_skewed_events(2, size // 4)
    sign = 1 if direction == "backward" else -1

    def find_match(left_key, left_ts):
        candidates = [
            (ts, tag)
            for key, ts, tag in right
            if None not in (left_key, left_ts, ts) and key == left_key
        ]
        scored = [(sign * (left_ts - ts), -tag, ts) for ts, tag in candidates]
        best = min(
            (row for row in scored if strict <= row[0] <= (tolerance or 10**6)),
            default=None,
        )
        return (best[2], -best[1]) if best else (None, None)

    input_dfs = make_df(spark, "who bigint, at bigint, tag int", left), make_df(
        spark, "who int, seen int, mark int", right
    )
    joined_df = asof_join(
        *input_dfs,
        ["who"],
        "at",
        "seen",
        direction,
        strict,
        tolerance,
        prefer=["-mark"],
    )
    assert joined_df.columns == ["who", "at", "tag", "seen", "mark"]
    assert_same_rows(
        joined_df.collect(), [(*row, *find_match(*row[:2])) for row in left]
    )


def test_asof_join_without_keys_forward_fills_across_slices(spark):
    orders_df = spark.range(5000)
    rates_df = make_df(spark, "since bigint, rate double", [(10, 1.5)])
    joined_df = asof_join(orders_df, rates_df, [], "id", "since")
    assert collect_tuples(joined_df.groupBy("rate").count()) == [
        (None, 10),
        (1.5, 4990),
    ]
    assert "Join" not in get_executed_plan(joined_df)


def test_invalid_arguments_raise_value_error(spark):
    dates_df = make_df(spark, "k int, day date", [])
    timestamps_df = make_df(spark, "k int, at timestamp, note string", [])
    with pytest.raises(ValueError, match="one type"):
        asof_join(dates_df, timestamps_df, ["k"], "day", "at")
    with pytest.raises(ValueError, match="Both tables"):
        asof_join(dates_df, dates_df, ["k"], "day", "day")
    with pytest.raises(ValueError, match="neither"):
        assign_session_numbers(timestamps_df, ["k"], "note", 5)
    with pytest.raises(ValueError, match="no length"):
        assign_session_numbers(timestamps_df, ["k"], "at", 5)


@pytest.mark.parametrize(
    ("size", "gap"), [(200, 40), (3000, 0), (3000, 9), (3000, 10_000)]
)
def test_session_numbers_match_reference_across_slices(spark, size, gap):
    rows = generate_skewed_events(3, size, span=3000)
    expected = []
    state_by_key = {}
    for key, ts, tag in sorted(row for row in rows if None not in row):
        prev_ts, session_number = state_by_key.get(key, (None, 0))
        state_by_key[key] = ts, session_number + (prev_ts is None or ts - prev_ts > gap)
        expected.append((key, ts, tag, state_by_key[key][1]))
    sessionized_df = assign_session_numbers(
        make_df(spark, "who bigint, at bigint, tag int", rows), ["who"], "at", gap
    )
    assert collect_tuples(sessionized_df) == expected


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp"])
def test_session_gap_has_microsecond_precision(spark, kind):
    start = datetime(2026, 3, 8, 1, 45)
    gap = timedelta(minutes=30)
    timestamps = [
        start,
        start + gap,
        start + gap,
        start + 2 * gap + timedelta(microseconds=1),
    ]
    # The events run into the hour New York skips for daylight saving time, which must not affect timestamp_ntz.
    time_zone = "America/New_York" if kind == "timestamp_ntz" else "UTC"
    with configured(spark, {"spark.sql.session.timeZone": time_zone}):
        events_df = make_df(
            spark, f"who int, at {kind}", [(1, ts) for ts in timestamps]
        )
        assert collect_tuples(
            aggregate_sessions(events_df, ["who"], "at", gap),
            "session_number",
            "events",
        ) == [(1, 3), (2, 1)]


@pytest.mark.parametrize(
    ("size", "by", "include_end"),
    [(200, ["who"], True), (2000, ["who"], False), (1000, [], True)],
)
def test_interval_join_matches_each_point_to_each_covering_interval_once(
    spark, size, by, include_end
):
    rng = random.Random(4)
    points = generate_skewed_events(5, size)
    intervals = [
        (key, ts, rng.choice([None, 77, (ts or 0) + rng.randint(-5, 60)]))
        for key, ts, _ in generate_skewed_events(6, 40)
    ]

    def covers(span, key, ts):
        if ts is None or by and (key is None or key != span[0]):
            return False
        return (span[1] is None or span[1] <= ts) and (
            span[2] is None or ts < span[2] + include_end
        )

    expected = [
        (*point, *span[1:])
        for point in points
        for span in [span for span in intervals if covers(span, *point[:2])]
        or [(None, None, None)]
    ]
    points_df = make_df(spark, "who bigint, at bigint, tag int", points)
    intervals_df = make_df(
        spark, "who bigint, opens bigint, closes bigint", intervals
    ).select(*by, "opens", "closes")
    joined_df = interval_join(
        points_df,
        intervals_df,
        by,
        "at",
        "opens",
        "closes",
        include_end,
        keep_uncovered=True,
    )
    assert_same_rows(joined_df.collect(), expected)
    assert "NestedLoop" not in get_executed_plan(joined_df)


def test_aggregate_over_intervals_handles_extreme_dates_and_empty_intervals(spark):
    days = [date(1, 1, 1), date(2026, 1, 1), date(9999, 12, 31)]
    points_df = make_df(spark, "k int, day date", [(1, day) for day in days])
    intervals_df = make_df(
        spark,
        "k int, a date, b date",
        [(1, days[0], None), (1, days[2], days[0]), (2, None, None)] * 2,
    )
    totals_df = aggregate_over_intervals(
        points_df, intervals_df, ["k"], "day", "a", "b", n="count(day)"
    )
    assert collect_tuples(totals_df) == [
        (1, days[0], None, 3),
        (1, days[2], days[0], 0),
        (2, None, None, 0),
    ]


@pytest.mark.parametrize(
    ("size", "by", "include_end"), [(2000, ["who"], True), (200, [], False)]
)
def test_overlap_join_returns_each_overlapping_pair_once(spark, size, by, include_end):
    left = generate_intervals(7, size, 300, 40)
    right = generate_intervals(8, 40, 300, 200) + [(1, 77, None)] * 2

    def overlaps(a, b):
        starts, ends = zip(fill_open_bounds(*a[1:]), fill_open_bounds(*b[1:]))
        return max(starts) < min(ends) + include_end and (
            not by or a[0] is not None and a[0] == b[0]
        )

    right_df = make_df(spark, "who int, since int, till int", right).select(
        *by, "since", "till"
    )
    left_df = make_df(spark, "who bigint, opens bigint, closes bigint", left)
    joined_df = overlap_join(
        left_df, right_df, by, ("opens", "closes"), ("since", "till"), include_end
    )
    assert joined_df.columns == ["who", "opens", "closes", "since", "till"]
    assert_same_rows(
        joined_df.collect(),
        [(*a, *b[1:]) for a in left for b in right if overlaps(a, b)],
    )
    assert "NestedLoop" not in get_executed_plan(joined_df)


@pytest.mark.parametrize(("size", "gap"), [(200, 30), (4000, None), (4000, 1)])
def test_merge_intervals_matches_reference_across_slices(spark, size, gap):
    rows = generate_intervals(9, size, 3000, 6) + [(1, 1000, 2000)]
    expected = []
    for key, start, end in sorted(
        (key, *fill_open_bounds(*bounds)) for key, *bounds in rows if key is not None
    ):
        if start > end:
            continue
        if (
            expected
            and expected[-1][0] == key
            and start <= expected[-1][2] + (gap or 0)
        ):
            expected[-1][2:] = max(expected[-1][2], end), expected[-1][3] + 1
        else:
            expected.append([key, start, end, 1])
    merged_df = merge_intervals(
        make_df(spark, "who int, opens int, closes int", rows),
        ["who"],
        "opens",
        "closes",
        gap,
    )
    assert merged_df.columns == ["who", "opens", "closes", "intervals"]
    assert_same_rows(
        merged_df.collect(),
        [[None if math.isinf(value) else value for value in row] for row in expected],
    )


@pytest.mark.parametrize("size", [100, 2500])
def test_sum_over_intervals_matches_brute_force_sums(spark, size):
    points = generate_skewed_events(10, size)
    intervals = generate_intervals(11, size // 2, 300, 150) * 2

    def compute_expected_sums(interval_key, start, end):
        lower, upper = fill_open_bounds(start, end)
        tags = [
            tag
            for key, ts, tag in points
            if None not in (key, ts) and key == interval_key and lower <= ts <= upper
        ]
        return len(tags), sum(tag - 500 for tag in tags if tag % 3)

    points_df = make_df(spark, "who int, at int, tag int", points)
    intervals_df = make_df(spark, "who int, a int, b int", intervals)
    totals_df = sum_over_intervals(
        points_df,
        intervals_df,
        ["who"],
        "at",
        "a",
        "b",
        n="1",
        net="if(tag % 3 = 0, NULL, tag - 500)",
    )
    assert_same_rows(
        totals_df.collect(),
        [(*span, *compute_expected_sums(*span)) for span in set(intervals)],
    )


def test_sum_over_intervals_distributes_hot_key_across_tasks(spark):
    size, job_group = 200_000, "sums-within"
    points_df = spark.range(size).selectExpr("1 AS who", "id AS at")
    intervals_df = spark.range(size).selectExpr(
        "1 AS who", "id AS opens", "bigint(NULL) AS closes"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            totals_df = sum_over_intervals(
                points_df, intervals_df, ["who"], "at", "opens", "closes", n="1"
            )
            assert totals_df.filter(f"n = {size} - opens").count() == size
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max_shuffle_rows_per_task(spark, job_group) < size

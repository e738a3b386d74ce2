"""Tests for bounded-state streams: SQL parity across batch boundaries, state eviction and crash recovery."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.plans import live, live_sql
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.streaming.connection_orders import ConnectionOrders
from tallyworks.streaming.inactivity import InactivityAlerts
from tallyworks.streaming.progress import get_state_log
from tallyworks.streaming.runner import StreamConfig
from tallyworks.streaming.sliding_sends import SlidingSends
from tests.support import assert_matches_sql, read_published_json, table, collect_tuples


@pytest.fixture
def setup(tmp_path):
    return StreamConfig(
        f"{tmp_path}/inbox", f"{tmp_path}/out", f"{tmp_path}/state", state_partitions=2
    )


def day(offset):
    return date(2026, 1, 1) + timedelta(days=offset)


def write_input_part(rows, folder, part, num_parts):
    """Write one of `num_parts` consecutive slices of an Arrow table. A load date can span multiple slices."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows[len(rows) * part // num_parts : len(rows) * (part + 1) // num_parts],
        f"{folder}/{part}.parquet",
    )


def write_sends_to_inbox(spark, config, *sends):
    rows = [
        {
            "user_id": user,
            "send_date": sent and day(sent),
            "loaded_on": day(loaded),
            "product": "txn",
            "sent": 2,
        }
        for user, sent, loaded in sends
    ]
    table(spark, "message_sends", rows).write.mode("append").parquet(config.inbox)


def run_with_injected_failure(job, monkeypatch, method_name, table_name, after):
    """Run the job and inject a failure just before or after its first `method_name` write to the given table."""
    original_method = getattr(KeyedTable, method_name)

    def failing_write(self, *args, **kwargs):
        if after or not self.path.endswith(table_name):
            original_method(self, *args, **kwargs)
        if self.path.endswith(table_name):
            raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(KeyedTable, method_name, failing_write)
        job.run()


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (live.stream_sliding_sends, live_sql.SLIDING_SENDS),
        (live.stream_inactivity_alerts, live_sql.INACTIVITY_ALERTS),
    ],
    ids=["sliding", "inactivity"],
)
@pytest.mark.parametrize(
    ("tables", "parts"), [("sample_dir", 4), ("awkward_dir", 3), ("empty_dir", 1)]
)
def test_send_streams_match_reference_sql(
    request, spark, setup, plan, sql, tables, parts
):
    source_dir = request.getfixturevalue(tables)
    sends = pq.read_table(f"{source_dir}/message_sends.parquet").sort_by("loaded_on")
    for part in range(parts):
        write_input_part(sends, setup.inbox, part, parts)
        result_df = plan(spark, setup)
    assert_matches_sql(result_df, source_dir, sql)
    if plan is live.stream_sliding_sends:
        [reconciliation] = read_published_json(
            spark, Path(setup.output_dir, "reconciliation"), "rows"
        )
        assert (reconciliation["status"], reconciliation["rows_read"]) == (
            "pass",
            len(sends),
        )


@pytest.mark.parametrize(
    ("tables", "order"),
    [("sample_dir", (2, 0, 1)), ("awkward_dir", (0, 1, 2)), ("empty_dir", (0,))],
)
def test_connections_join_to_orders_regardless_of_arrival_order(
    request, spark, setup, tables, order
):
    source_dir = request.getfixturevalue(tables)
    for part_indices in enumerate(order):
        for name, part in zip(("connections", "purchases"), part_indices):
            write_input_part(
                pq.read_table(f"{source_dir}/{name}.parquet"),
                f"{setup.inbox}/{name}",
                part,
                len(order),
            )
        result_df = live.stream_connection_orders(spark, setup)
    assert_matches_sql(result_df, source_dir, live_sql.CONNECTION_ORDERS)


def test_evicts_windows_and_quarantines_late_rows_across_crashes(
    spark, setup, monkeypatch
):
    job = SlidingSends(spark, setup)
    write_sends_to_inbox(
        spark, setup, *((1, offset, offset) for offset in range(1, 41))
    )
    job.run()
    write_sends_to_inbox(
        spark,
        setup,
        (1, 37, 40),
        (1, 36, 40),
        (None, 2, 40),
        (1, 41, 40),
        (1, None, 40),
    )
    run_with_injected_failure(job, monkeypatch, "add", "late", after=False)
    job.run()

    state_log = collect_tuples(get_state_log(spark, setup.output_dir).read())
    assert state_log[:2] == [(0, 46, 0), (1, 10, 36)] and all(
        state_rows == 10 for _, state_rows, _ in state_log[1:]
    )
    expected_quarantined = [
        (None, "invalid"),
        (day(2), "late"),
        (day(36), "late"),
        (day(41), "invalid"),
    ]
    assert (
        collect_tuples(job.set_aside(), "send_date", "reason") == expected_quarantined
    )
    windows = {start: metrics for _, start, *metrics in collect_tuples(job.result())}
    assert (windows[day(31)], windows[day(2)], windows[day(40)]) == (
        [8, 1, 16],
        [7, 1, 14],
        [1, 0, 2],
    )
    assert collect_tuples(job.reconcile()) == [(45, 41, 2, 2, "pass")]


def test_out_of_order_load_raises_and_reconciliation_warns(spark, setup):
    job = SlidingSends(spark, setup)
    write_sends_to_inbox(spark, setup, (1, 50, 50))
    job.run()
    write_sends_to_inbox(spark, setup, (1, 5, 5))
    with pytest.raises(ValueError, match="out of order"):
        job.run()
    job.run()
    assert job.reconcile().first().status == "warn"


def test_timers_trigger_alerts_and_late_rows_retract_shorten_or_add_alerts(
    spark, setup, monkeypatch
):
    job = InactivityAlerts(spark, setup)
    large_user_id = 2**62 + 1

    def run_and_collect_alerts(*sends):
        write_sends_to_inbox(spark, setup, *sends)
        job.run()
        return collect_tuples(job.result(), "user_id", "last_send", "resumed_on")

    assert run_and_collect_alerts((large_user_id, 10, 10), (None, None, 24)) == []
    write_sends_to_inbox(spark, setup, (None, None, 25))
    job.run()
    assert collect_tuples(job.result()) == [
        (large_user_id, day(10), day(25), None, "silent")
    ]
    write_sends_to_inbox(spark, setup, (large_user_id, 30, 30))
    run_with_injected_failure(job, monkeypatch, "upsert", "alerts", after=True)
    assert run_and_collect_alerts((large_user_id, 25, 31)) == [
        (large_user_id, day(10), day(25))
    ]
    assert run_and_collect_alerts((large_user_id, 24, 3), (large_user_id, -20, 3)) == [
        (large_user_id, day(-20), day(10))
    ]


def test_state_row_count_is_bounded_regardless_of_user_count(spark, setup):
    user_ids = range(0, 3_000_000, 1000)
    write_sends_to_inbox(spark, setup, *((user, 1, 20) for user in user_ids))
    alerts_df = live.stream_inactivity_alerts(spark, setup)
    assert collect_tuples(alerts_df) == [
        (user, day(1), day(16), None, "silent") for user in user_ids
    ]
    assert max(
        collect_tuples(get_state_log(spark, setup.output_dir).read(), "state_rows")
    ) <= (1024,)


@pytest.mark.parametrize("noted", [True, False])
def test_restarted_stream_reuses_original_state_key(spark, setup, monkeypatch, noted):
    user_ids = range(0, 20_000, 1000)
    write_sends_to_inbox(spark, setup, *((user, 1, 20) for user in user_ids))
    with monkeypatch.context() as patch:
        if not noted:
            patch.setattr(InactivityAlerts, "_state_key", lambda _: "user_id >> 8")
        InactivityAlerts(spark, setup, state_groups=3).run()
    write_sends_to_inbox(spark, setup, *((user, 21, 21) for user in user_ids))
    alerts_df = live.stream_inactivity_alerts(spark, setup)
    assert collect_tuples(alerts_df) == [
        (user, day(1), day(16), day(21), "resumed") for user in user_ids
    ]


def test_late_rows_join_to_evicted_connections_and_orders(spark, setup, monkeypatch):
    job = ConnectionOrders(spark, setup)
    tracked_channel = {"name": "Alpha", "type": "oauth2"}

    def write_batch(connections, orders):
        connection_rows = [
            tracked_channel | {"user_id": user, "created_at": f"{day(offset)}T23:00:00"}
            for user, offset in connections
        ]
        order_rows = [
            {"user_id": user, "amount": 5, "ordered_at": f"{day(offset)}T01:00:00"}
            for user, offset in orders
        ]
        for name, rows in (("connections", connection_rows), ("purchases", order_rows)):
            table(spark, name, rows).write.mode("append").parquet(
                f"{setup.inbox}/{name}"
            )

    write_batch([(1, 0), (3, 0), (4, 0)], [(2, 10), (3, 20)])
    job.run()
    write_batch([(5, 87), (6, 86)], [(4, 31)])
    run_with_injected_failure(job, monkeypatch, "replace", "working", after=False)
    job.run()
    write_batch([(2, 10)], [(1, 30), (3, 25)])
    job.run()
    expected = [
        (1, 30, "ordered"),
        (2, 0, "ordered"),
        (3, 20, "ordered"),
        (4, None, "lapsed"),
        (5, None, "waiting"),
    ]
    assert collect_tuples(job.result(), "user_id", "days_to_order", "status") == [
        *expected,
        (6, None, "lapsed"),
    ]
    assert collect_tuples(get_state_log(spark, setup.output_dir).read()) == [
        (0, 5, 0),
        (1, 2, 6),
        (2, 2, 3),
    ]

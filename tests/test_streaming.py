"""Streaming and incremental loads match a full batch run despite late data, duplicates and failures."""

from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.plans import channels_sql, live
from tallyworks.session import configured
from tallyworks.sources.filesystem import FileSystemPath
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.publishing import get_current_output_dir
from tallyworks.sources.warehouse import read_table
from tallyworks.streaming import jobs, send_rollup, send_rollup_sql
from tallyworks.streaming.runner import StreamConfig
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    max_shuffle_rows_per_task,
    table,
    collect_tuples,
)


@pytest.fixture
def setup(tmp_path):
    (tmp_path / "inbox").mkdir()
    dirs = (f"{tmp_path}/{name}" for name in ("inbox", "table", "state"))
    return StreamConfig(*dirs, files_per_batch=1, state_partitions=3)


def write_to_inbox(spark, config, table_name, *rows):
    table(spark, table_name, rows).write.mode("append").parquet(config.inbox)


def order(order_id, day, amount):
    return {
        "order_id": order_id,
        "ordered_at": day and datetime(2026, 1, day, 12),
        "amount": amount,
    }


def inject_publish_failure(monkeypatch, after_publishing: bool):
    """Make publishing fail just before or just after its commit marker is written."""
    create_marker = FileSystemPath.create_marker

    def failing_create_marker(path, *args):
        if after_publishing:
            create_marker(path, *args)
        raise OSError("simulated outage")

    monkeypatch.setattr(FileSystemPath, "create_marker", failing_create_marker)


def test_daily_connections_across_micro_batches_match_batch_query(
    spark, awkward_dir, setup
):
    connections = pq.read_table(f"{awkward_dir}/connections.parquet")
    for part, (start, end) in enumerate([(0, 5), (5, 150), (150, None)]):
        pq.write_table(connections[start:end], f"{setup.inbox}/{part}.parquet")
    assert_matches_sql(
        live.stream_daily_connections(spark, setup),
        awkward_dir,
        channels_sql.DAILY_CONNECTIONS,
    )
    assert KeyedTable(spark, setup.output_dir, []).last_version() == 2
    published_df = spark.read.parquet(
        get_current_output_dir(spark, setup.output_dir)
    ).drop("_version")
    assert_matches_sql(published_df, awkward_dir, channels_sql.DAILY_CONNECTIONS)
    assert collect_tuples(
        spark.read.format("state-metadata").load(setup.state_dir), "numPartitions"
    ) == [(3,)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_arriving_send_updates_first_send_date(spark, setup):
    def make_send(day, product="txn", sent=1):
        return {
            "user_id": 1,
            "product": product,
            "sent": sent,
            "send_date": day and date(2026, 1, day),
        }

    write_to_inbox(
        spark,
        setup,
        "message_sends",
        make_send(10),
        make_send(20),
        make_send(30, sent=0),
        make_send(9, "automation"),
    )
    assert collect_tuples(live.stream_first_sends(spark, setup))[1] == (
        1,
        "txn",
        date(2026, 1, 10),
        date(2026, 1, 20),
    )
    write_to_inbox(
        spark,
        setup,
        "message_sends",
        make_send(2),
        make_send(20),
        make_send(None),
        make_send(1, "sms"),
    )
    assert collect_tuples(live.stream_first_sends(spark, setup)) == [
        (1, "automation", date(2026, 1, 9), date(2026, 1, 9)),
        (1, "txn", date(2026, 1, 2), date(2026, 1, 20)),
    ]


def test_retention_ignores_duplicate_weeks_and_connections_added_after_snapshot(
    spark, setup, tmp_path
):
    def user_week(user_id, day, wau=True):
        return {"user_id": user_id, "week": date(2026, 1, day), "wau": wau}

    connection = {"name": "Alpha", "type": "oauth2", "created_at": datetime(2026, 1, 6)}
    connections = [connection | {"user_id": user_id} for user_id in (1, 1, 2, 3)]
    table(spark, "connections", connections).write.parquet(
        f"{tmp_path}/connections.parquet"
    )
    write_to_inbox(
        spark,
        setup,
        "user_week",
        user_week(1, 11),
        user_week(1, 11),
        user_week(2, 12),
        user_week(2, 25),
        user_week(9, 11),
    )
    live.stream_weekly_retention(spark, setup, str(tmp_path))
    write_to_inbox(
        spark,
        setup,
        "user_week",
        user_week(1, 11),
        user_week(1, 11, wau=False),
        user_week(2, 11),
        user_week(3, 4),
    )
    write_to_inbox(spark, setup, "user_week", user_week(9, 11), user_week(9, 4))
    updated_connections_df = table(
        spark, "connections", [*connections, connection | {"user_id": 9}]
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        resumed_df = jobs.weekly_retention(updated_connections_df, setup.state_dir).run(
            spark, setup
        )
    assert collect_tuples(resumed_df) == [
        ("alpha", date(2026, 1, 4), 0, 3, 1),
        ("alpha", date(2026, 1, 4), 1, 3, 2),
    ]


@pytest.mark.parametrize("after_publishing", [False, True])
def test_orders_are_counted_exactly_once_after_mid_batch_failure(
    spark, setup, monkeypatch, after_publishing
):
    write_to_inbox(
        spark,
        setup,
        "purchases",
        order(1, 5, 63),
        order(1, 5, 63),
        order(2, 30, None),
        order(3, None, 9),
    )
    initial_df = live.stream_revenue_kpis(spark, setup)
    assert collect_tuples(initial_df, "orders", "revenue", "alert") == [
        (1, None, False),
        (1, 63, False),
    ]

    write_to_inbox(spark, setup, "purchases", order(4, 5, 62))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated outage"
    ):
        inject_publish_failure(patch, after_publishing)
        live.stream_revenue_kpis(spark, setup)

    write_to_inbox(
        spark, setup, "purchases", order(1, 5, 63), order(4, 5, 62), order(5, 5, -5)
    )
    assert collect_tuples(live.stream_revenue_kpis(spark, setup)) == [
        (date(2026, 1, 5), 3, 0, 120, 40, True),
        (date(2026, 1, 30), 1, 0, None, None, False),
    ]


def test_duplicate_orders_are_removed_before_shuffle(spark, setup):
    duplicates_df = table(spark, "purchases", [order(1, 5, 70)]).selectExpr(
        "*", "explode(sequence(1, 50000)) AS copy"
    )
    duplicates_df.drop("copy").write.mode("append").parquet(setup.inbox)
    job = jobs.revenue_kpis_job()
    query = job.start(spark, setup)
    query.awaitTermination()
    assert collect_tuples(job.result(spark, setup.output_dir), "orders") == [(1,)]
    assert max_shuffle_rows_per_task(spark, query.runId) == 1


@pytest.mark.parametrize("activity", ["awkward_dir", "empty_dir"])
def test_retention_without_any_cohort_is_empty(
    request, spark, empty_dir, setup, activity
):
    for _ in range(2):
        read_table(spark, request.getfixturevalue(activity), "user_week").write.mode(
            "append"
        ).parquet(setup.inbox)
    assert live.stream_weekly_retention(spark, setup, empty_dir).isEmpty()


def test_running_stream_output_is_readable_between_micro_batches(spark, setup):
    job = jobs.revenue_kpis_job()
    query = job.start(spark, replace(setup, interval="1 second"))
    try:
        for order_count in (1, 2):
            write_to_inbox(spark, setup, "purchases", order(order_count, 5, 70))
            query.processAllAvailable()
            assert collect_tuples(job.result(spark, setup.output_dir), "orders") == [
                (order_count,)
            ]
    finally:
        query.stop()


def test_stream_rejects_mismatched_checkpoint_and_output_table(spark, setup, tmp_path):
    write_to_inbox(spark, setup, "purchases", order(1, 5, 70))
    live.stream_revenue_kpis(spark, setup)
    write_to_inbox(spark, setup, "purchases", order(2, 5, 70))
    with pytest.raises(StreamingQueryException, match="another state folder"):
        live.stream_revenue_kpis(
            spark, replace(setup, state_dir=f"{tmp_path}/new-state", files_per_batch=9)
        )
    with pytest.raises(
        StreamingQueryException, match="does not fit a stream at batch 1"
    ):
        live.stream_revenue_kpis(
            spark, replace(setup, output_dir=f"{tmp_path}/new-table")
        )


def test_repeated_and_interrupted_loads_are_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    sends_df = read_table(spark, awkward_dir, "message_sends")
    rollup_dir = str(tmp_path)
    for cutoff_date in (
        date(2020, 1, 1),
        date(2025, 12, 1),
        date(2025, 12, 1),
        date(2025, 10, 1),
    ):
        send_rollup.merge_new_loads(sends_df, rollup_dir, cutoff_date)
    expected_df = send_rollup.weekly_email_totals(
        sends_df.filter("loaded_on <= '2025-12-01'")
    )
    assert collect_tuples(
        send_rollup.read_send_rollup(spark, rollup_dir)
    ) == collect_tuples(expected_df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_publish_failure(patch, after_publishing=False)
        send_rollup.merge_new_loads(sends_df, rollup_dir, date(2026, 2, 1))
    backfilled_df = send_rollup.backfill_send_rollup(
        spark, awkward_dir, loads=4, output_dir=rollup_dir
    )
    assert_matches_sql(backfilled_df, awkward_dir, send_rollup_sql.WEEKLY_EMAIL_TOTALS)


def test_incremental_load_rewrites_only_affected_weeks(spark, tmp_path):
    def make_send(user_id, send_day, load_day):
        dates = {
            "send_date": date(2026, 1, send_day),
            "loaded_on": date(2026, 1, load_day),
        }
        return {
            "user_id": user_id,
            "product": "email",
            "sends": {"delivered": 5},
        } | dates

    sends_df = table(
        spark,
        "message_sends",
        [
            make_send(1, 5, 5),
            make_send(2, 5, 5),
            make_send(1, 12, 12),
            make_send(1, 6, 30),
        ],
    )
    for day in (20, 30):
        send_rollup.merge_new_loads(sends_df, str(tmp_path), date(2026, 1, day))
    latest_version = KeyedTable(spark, str(tmp_path), []).live_versions()[0]
    rewritten_df = spark.read.parquet(latest_version.path)
    assert collect_tuples(rewritten_df, "user_id", "week", "batches", "delivered") == [
        (1, date(2026, 1, 4), 2, 10)
    ]
    assert send_rollup.read_send_rollup(spark, str(tmp_path)).count() == 3


def test_late_rows_for_last_merged_date_are_counted_once(spark, tmp_path):
    def append_and_merge(*rows):
        sends = [
            {
                "user_id": user_id,
                "product": "email",
                "send_date": date(2026, 1, 5),
                "loaded_on": date(2026, 1, day),
            }
            for user_id, day in rows
        ]
        table(spark, "message_sends", sends).write.mode("append").parquet(
            f"{tmp_path}/message_sends.parquet"
        )
        return collect_tuples(
            send_rollup.backfill_send_rollup(spark, str(tmp_path), 1, rollup_dir),
            "user_id",
            "batches",
        )

    rollup_dir = f"{tmp_path}/rollup"
    assert append_and_merge((1, 5), (1, 9)) == [(1, 2)]
    assert append_and_merge((1, 9), (2, 9)) == append_and_merge() == [(1, 3), (2, 1)]
    assert append_and_merge((2, 9), (1, 10)) == [(1, 4), (2, 2)]
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        rerun_plan = get_executed_plan(
            send_rollup.get_unmerged_sends(
                read_table(spark, str(tmp_path), "message_sends"), rollup_dir
            )
        )
    assert "GreaterThanOrEqual(loaded_on,2026-01-10)" in rerun_plan

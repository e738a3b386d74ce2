"""Send volumes per product in daily sliding windows, computed over an unbounded stream with bounded state.

Lateness is determined by comparing each row's ``loaded_on`` with its ``send_date``, so it does not depend on batch
boundaries. Two streams read the same input directory. One aggregates on-time rows with a watermark, which evicts a
window once no on-time row can update it. The other is stateless: it counts all rows, quarantines late and invalid
ones, and aggregates the late ones. Loads must arrive in ``loaded_on`` order.
"""

import logging
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, create_literal_df, union_all
from tallyworks.session import map_concurrently
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.publishing import publish_json
from tallyworks.sources.warehouse import SCHEMAS
from tallyworks.streaming.progress import BatchLog, get_state_log, monitor_state_metrics
from tallyworks.streaming.runner import (
    StreamConfig,
    arrivals,
    make_idempotent_writer,
    start_stream,
)

logger = logging.getLogger(__name__)

_KEYS = ("product", "window_start")
_QUARANTINE_SCHEMA = f"{SCHEMAS['message_sends']}, reason string"
_MESSAGE_COUNT_SQL = """
    CASE product WHEN 'email' THEN sends.delivered WHEN 'sms' THEN metrics.message.outbound.delivered
                 WHEN 'txn' THEN sent WHEN 'chat' THEN if(is_chat, delivery.delivered, NULL) END"""


@dataclass(frozen=True)
class SlidingSends:
    """Aggregates sends over windows of ``window_days`` that slide by one day.

    A row is late if it was loaded more than ``lateness_days`` after its send date.
    """

    spark: SparkSession
    setup: StreamConfig
    window_days: int = 7
    lateness_days: int = 3

    def run(self) -> None:
        """Start or resume both streams and block until they terminate. If one fails, the other is stopped too."""
        sends = arrivals(self.spark, self.setup, "message_sends").selectExpr(
            "*",
            f"""CASE WHEN NOT coalesce(send_date <= loaded_on, false) THEN 'invalid'
                     WHEN datediff(loaded_on, send_date) > {self.lateness_days:d} THEN 'late' END AS reason""",
        )
        on_time_table = self._table("on_time")
        write_windows = make_idempotent_writer(on_time_table, on_time_table.upsert)
        window_query = start_stream(
            self._on_time_windows(sends),
            self._part("windows"),
            write_windows,
            count_state=True,
        )
        quarantine_query = start_stream(
            sends,
            self._part("triage"),
            make_idempotent_writer(self._table("late"), self._set_aside),
        )

        def await_query(is_window_query: bool) -> None:
            try:
                if is_window_query:
                    monitor_state_metrics(
                        window_query, get_state_log(self.spark, self.setup.output_dir)
                    )
                else:
                    quarantine_query.awaitTermination()
            except Exception:
                (quarantine_query if is_window_query else window_query).stop()
                raise

        map_concurrently(self.spark, await_query, [True, False])

    def result(self) -> DataFrame:
        """Return on-time ``batches`` and ``messages``, plus ``late_batches``, per product and window."""
        combined = union_all(self._table(name).read() for name in ("on_time", "late"))
        sum_exprs = {
            name: f"coalesce(sum({name}), 0)"
            for name in ("batches", "late_batches", "messages")
        }
        return aggregate(combined, _KEYS, **sum_exprs)

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows with all source columns and a ``reason``: ``late`` or ``invalid``."""
        paths = [
            self._aside(entry.folder)
            for entry in self._ledger.read().select("folder").collect()
        ]
        if not paths:
            return create_literal_df(self.spark, [], _QUARANTINE_SCHEMA)
        return self.spark.read.schema(_QUARANTINE_SCHEMA).parquet(*paths)

    def reconcile(self) -> DataFrame:
        """Check that on-time and quarantined rows add up to the rows read, and publish ``pass`` or ``warn``.

        The two streams count independently, so the counts only match once both have caught up with the input.
        """
        counts = aggregate(
            union_all(
                [
                    self._ledger.read(),
                    self._table("on_time").read(),
                    self.set_aside().select("reason"),
                ]
            ),
            [],
            rows_read="coalesce(sum(rows_read), 0)",
            on_time=f"coalesce(sum(batches), 0) DIV {self.window_days:d}",
            late="count_if(reason = 'late')",
            invalid="count_if(reason = 'invalid')",
        ).selectExpr(
            "*", "if(on_time + late + invalid = rows_read, 'pass', 'warn') AS status"
        )
        report_dir = publish_json(
            self.spark, f"{self.setup.output_dir}/reconciliation", {"rows": counts}
        )
        report = self.spark.read.json(f"{report_dir}/rows", counts.schema)
        if (summary := report.first()).status != "pass":
            logger.warning(
                "The sliding windows do not account for all rows: %s", summary.asDict()
            )
        return report

    def _on_time_windows(self, sends: DataFrame) -> DataFrame:
        """Aggregate on-time sends per product and sliding window.

        The watermark is safe because no later load can contain an on-time row more than ``lateness_days`` older
        than the latest on-time send date so far.
        """
        event_time_expr = "timestamp_seconds(unix_date(send_date) * 86400L) AS sent_at"
        on_time_sends = sends.filter("reason IS NULL").selectExpr(
            "product", event_time_expr, f"{_MESSAGE_COUNT_SQL} AS messages"
        )
        windows = aggregate(
            on_time_sends.withWatermark("sent_at", f"{self.lateness_days:d} days"),
            ["product", F.window("sent_at", f"{self.window_days:d} days", "1 day")],
            batches="count(*)",
            messages="sum(messages)",
        )
        window_start_expr = "date_from_unix_date(int(unix_seconds(window.start) DIV 86400)) AS window_start"
        return windows.selectExpr("product", window_start_expr, "batches", "messages")

    def _set_aside(self, sends: DataFrame, batch_id: int) -> None:
        if self._ledger.entry(batch_id) is None:
            folder = f"{batch_id:010d}-{uuid.uuid4().hex[:8]}"
            sends.filter("reason IS NOT NULL").write.parquet(self._aside(folder))
            self._ledger.record(batch_id, folder=folder, rows_read=sends.count())
        quarantined = self.spark.read.schema(_QUARANTINE_SCHEMA).parquet(
            self._aside(self._ledger.entry(batch_id)["folder"])
        )
        daily_late_counts = aggregate(
            quarantined.filter("reason = 'late'"),
            ["product", "send_date"],
            late_batches="count(*)",
        )
        window_start_expr = f"explode(sequence(send_date - {self.window_days - 1:d}, send_date)) AS window_start"
        increments = daily_late_counts.selectExpr(
            "product", window_start_expr, "late_batches"
        )
        self._table("late").add(
            increments, batch_id, {"late_batches": "sum(late_batches)"}
        )

    @property
    def _ledger(self) -> BatchLog:
        return BatchLog(
            self.spark,
            f"{self.setup.output_dir}/ledger",
            "folder string, rows_read bigint",
        )

    def _aside(self, folder: str) -> str:
        return f"{self.setup.output_dir}/set_aside/{folder}"

    def _table(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.setup.output_dir}/{name}", _KEYS)

    def _part(self, name: str) -> StreamConfig:
        return replace(self.setup, state_dir=f"{self.setup.state_dir}/{name}")

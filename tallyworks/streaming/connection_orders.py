"""Outer interval join of two streams, matching each connection to the user's first order in the following days.

Spark's built-in stream-stream join bounds its state by dropping late rows, and shuffles all of a user's rows to one
task. This job instead keeps a state table of the distinct user-days from both streams whose window is still open, and
on-time rows join only against that table. Evicted rows stay on disk, sorted by day: order days in a history table and
connections in the result table. Late rows read back only the days they need, so they match just like on-time rows.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, union_all
from tallyworks.functions.quoting import sql_literal
from tallyworks.operators.asof import asof_join
from tallyworks.operators.joins import prefilter_by_keys
from tallyworks.operators.population import filter_tracked_connections
from tallyworks.scratch import store
from tallyworks.settings import DEFAULT_SETTINGS, ReportSettings
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.streaming.progress import BatchLog, get_state_log
from tallyworks.streaming.runner import (
    StreamConfig,
    arrivals,
    make_idempotent_writer,
    start_stream,
)

# Both streams are normalized to ``day`` (days since the epoch), ``user_id`` and ``channel`` (null for orders).
_IS_ORDER = "channel IS NULL"
_IS_CONNECTION = "channel IS NOT NULL"
_CONNECTION_COLUMNS = ("unix_date(connected_on) AS day", "user_id", "channel")
_MIN_HORIZON_DAY = -(2**31)


@dataclass(frozen=True)
class ConnectionOrders:
    """Streaming job that matches each connection to the first order placed 0 to ``days`` days later, inclusive.

    The input directory has ``connections`` and ``purchases`` subdirectories, whose files may arrive out of order.
    """

    spark: SparkSession
    setup: StreamConfig
    settings: ReportSettings = DEFAULT_SETTINGS
    days: int = 30

    def run(self) -> None:
        """Start or resume the streaming query and block until it terminates."""
        connections_df, purchases_df = (
            arrivals(
                self.spark,
                replace(self.setup, inbox=f"{self.setup.inbox}/{name}"),
                name,
            )
            for name in ("connections", "purchases")
        )
        connection_days_df = filter_tracked_connections(
            connections_df, self.settings
        ).selectExpr(*_CONNECTION_COLUMNS)
        order_days_df = purchases_df.filter("amount > 0").selectExpr(
            "unix_date(date(ordered_at)) AS day", "user_id"
        )
        events_df = union_all([connection_days_df.dropna(), order_days_df.dropna()])
        start_stream(
            events_df, self.setup, make_idempotent_writer(self._working, self._take_in)
        ).awaitTermination()

    def result(self) -> DataFrame:
        """Return one row per user, channel and day: ``ordered``, else ``lapsed`` or ``waiting`` at the report date."""
        is_expired = f"datediff({sql_literal(self.settings.report_date)}, connected_on) > {self.days:d}"
        return self._matches.read().selectExpr(
            "user_id",
            "channel",
            "connected_on",
            "first_order_on",
            "datediff(first_order_on, connected_on) AS days_to_order",
            f"CASE WHEN days_to_order >= 0 THEN 'ordered' WHEN {is_expired} THEN 'lapsed' ELSE 'waiting' END AS status",
        )

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. The state table holds exactly the rows on or after the eviction ``horizon`` day."""
        incoming_df = store(batch_df.distinct(), "arrivals")
        state_df = self._working.read() if batch_id else incoming_df.limit(0)
        horizon = (
            self._log.entry(batch_id - 1)["horizon"] if batch_id else _MIN_HORIZON_DAY
        )
        bounds = aggregate(
            incoming_df,
            [],
            first_connection=f"min(if({_IS_CONNECTION}, day, NULL))",
            first_served=f"min(if({_IS_ORDER}, day - {self.days:d}, NULL))",
            # Unlike the maximum, the 99th percentile is robust to a few far-future outliers.
            horizon=f"coalesce(percentile_approx(day, 0.99) - {self.days:d}, {_MIN_HORIZON_DAY})",
        ).first()
        existing_df = prefilter_by_keys(
            union_all([state_df, *self._recalled(bounds, horizon)]),
            incoming_df,
            "user_id",
        )
        self._match(incoming_df.unionByName(existing_df), bounds, batch_id)
        self._release(
            incoming_df.unionByName(state_df), max(horizon, bounds.horizon), batch_id
        )

    def _recalled(self, bounds: Row, horizon: int) -> list[DataFrame]:
        """Load the evicted rows that could match late-arriving rows in the batch."""
        evicted_dfs = []
        if bounds.first_connection is not None and bounds.first_connection < horizon:
            evicted_dfs.append(
                self._history.read().filter(F.col("day") >= bounds.first_connection)
            )
        if bounds.first_served is not None and bounds.first_served < horizon:
            is_in_range = F.col("connected_on").between(
                _epoch_day_to_date(bounds.first_served), _epoch_day_to_date(horizon - 1)
            )
            evicted_dfs.append(
                self._matches.read()
                .filter(is_in_range)
                .selectExpr(*_CONNECTION_COLUMNS)
            )
        return evicted_dfs

    def _match(self, events_df: DataFrame, bounds: Row, batch_id: int) -> None:
        """Upsert each connection's first order date: the earlier of the stored date and its match in ``events_df``."""
        events_df = store(events_df, "user-days")
        connections_df = events_df.filter(_IS_CONNECTION)
        orders_df = events_df.filter(_IS_ORDER).selectExpr("user_id", "day AS paid")
        joined_df = asof_join(
            connections_df,
            orders_df,
            ["user_id"],
            "day",
            "paid",
            direction="forward",
            tolerance=self.days,
        )
        candidates_df = joined_df.selectExpr(
            "date_from_unix_date(day) AS connected_on",
            "user_id",
            "channel",
            "date_from_unix_date(paid) AS first_order_on",
        )
        is_affected = F.col("connected_on") >= F.least(
            _epoch_day_to_date(bounds.first_connection),
            _epoch_day_to_date(bounds.first_served),
        )
        self._matches.add(
            candidates_df.filter(is_affected),
            batch_id,
            {"first_order_on": "min(first_order_on)"},
            among=is_affected,
        )

    def _release(self, events_df: DataFrame, horizon: int, batch_id: int) -> None:
        """Evict rows older than ``horizon`` from the state table, archiving order days to the history table.

        State is committed last, so a failed batch retries from the previous state and reuses any horizon it logged.
        """
        horizon = (self._log.entry(batch_id) or {}).get("horizon", horizon)
        state_df = store(events_df.distinct(), "user-days")
        is_open = F.col("day") >= horizon
        retained_count, evicted_count = state_df.agg(
            F.count_if(is_open), F.count_if(~is_open)
        ).first()
        self._log.record(
            batch_id,
            state_rows=retained_count,
            released_rows=evicted_count,
            horizon=horizon,
        )
        self._history.upsert(
            state_df.filter(~is_open).filter(_IS_ORDER).drop("channel"), batch_id
        )
        self._working.replace(state_df.filter(is_open), batch_id)

    @property
    def _log(self) -> BatchLog:
        return get_state_log(self.spark, self.setup.output_dir)

    @property
    def _matches(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.setup.output_dir}/connections",
            ("connected_on", "user_id", "channel"),
        )

    @property
    def _working(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.setup.output_dir}/working",
            ("day", "user_id", "channel"),
        )

    @property
    def _history(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.setup.output_dir}/order_days",
            ("day", "user_id"),
            compact_every=50,
        )


def _epoch_day_to_date(day: int | None) -> Column:
    return F.date_from_unix_date(F.lit(day).cast("int"))

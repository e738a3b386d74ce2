"""Range-partition hot keys into consecutive time slices so that no task holds a hot key's entire history.

As-of joins, interval joins and sessionization all sort each key's rows by time. They share these columns: ``_key``
(a struct of the grouping columns), ``_tick`` (the time as an integer) and ``_slice`` (added by this module).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from tallyworks.frames import aggregate, get_salt_bucket_count, union_all
from tallyworks.functions.quoting import identifier
from tallyworks.operators.joins import HotKeys, detect_hot_keys

# Sentinels for an unbounded start and end time.
FIRST_TICK, LAST_TICK = -(2**63), 2**63 - 1


def build_key_column(key_cols: Sequence[str], reference_df: DataFrame) -> Column:
    """Build ``_key``, casting to the types in ``reference_df`` so equal keys hash identically across a join."""
    fields = (
        F.col(identifier(name)).try_cast(reference_df.schema[name].dataType).alias(name)
        for name in key_cols
    )
    return (F.struct(*fields) if key_cols else F.lit(0)).alias("_key")


def has_non_null_key(key_cols: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return F.expr(
        " AND ".join(
            ["true", *(f"{identifier(name)} IS NOT NULL" for name in key_cols)]
        )
    )


def to_ticks(df: DataFrame, time_col: str) -> Column:
    """Convert a time column to integer ticks, independent of the session time zone.

    Dates become epoch days, timestamps become epoch microseconds, and integers keep their value.
    """
    data_type = df.schema[time_col].dataType
    column = F.col(identifier(time_col))
    if isinstance(data_type, DateType):
        return F.unix_date(column).cast("bigint")
    if isinstance(data_type, TimestampType):
        return F.unix_micros(column)
    if isinstance(data_type, TimestampNTZType):
        seconds = (column - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast("decimal(18, 6)")
        return (seconds * 1_000_000).cast("bigint")
    if isinstance(data_type, IntegralType):
        return column.cast("bigint")
    raise ValueError(f"{time_col} is neither a date, a timestamp nor a whole number")


def duration_to_ticks(duration: timedelta | int, df: DataFrame, time_col: str) -> int:
    """Convert a duration to the unit used by :func:`to_ticks`, rounding down."""
    data_type = df.schema[time_col].dataType
    if isinstance(duration, timedelta) == isinstance(data_type, IntegralType):
        raise ValueError(f"{duration!r} is no length of time for the column {time_col}")
    if isinstance(duration, timedelta):
        duration //= (
            timedelta(days=1)
            if isinstance(data_type, DateType)
            else timedelta(microseconds=1)
        )
    if duration < 0:
        raise ValueError("A length of time cannot be negative")
    return duration


def require_same_time_unit(*columns: tuple[DataFrame, str]) -> None:
    """Raise ``ValueError`` unless the time columns have the same type, treating all integral types as equal."""
    data_types = [df.schema[name].dataType for df, name in columns]
    if (
        len(
            {
                IntegralType if isinstance(data_type, IntegralType) else type(data_type)
                for data_type in data_types
            }
        )
        > 1
    ):
        raise ValueError(
            f"The columns {', '.join(name for _, name in columns)} must have one type"
        )


@dataclass(frozen=True)
class TimeSlices:
    """The detected hot keys and the slice boundaries, in ticks, for hot keys and for all other keys.

    Boundaries are estimated once and then fixed, so task retries are deterministic. They do not affect results.
    """

    hot: HotKeys
    hot_cuts: Sequence[int]
    other_cuts: Sequence[int] = ()

    @classmethod
    def measure(cls, df: DataFrame, num_other_slices: int = 1) -> "TimeSlices":
        """Eagerly scan ``_key`` and ``_tick`` to detect hot keys and estimate slice boundaries.

        Hot-key rows are split into slices of roughly equal size, several per task.
        """
        hot_keys = detect_hot_keys(df, "_key")
        hot_cuts = (
            _approx_tick_quantiles(
                df.filter(hot_keys.include("_key")), get_salt_bucket_count(df)
            )
            if hot_keys.pieces
            else []
        )
        return cls(hot_keys, hot_cuts, _approx_tick_quantiles(df, num_other_slices))

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is hot."""
        return self.hot.include("_key")

    def with_bounds(
        self, df: DataFrame, start: str = "_tick", end: str = "_tick"
    ) -> DataFrame:
        """Add the ``_first_slice`` that can contain tick ``start`` and the ``_last_slice`` that can contain ``end``."""
        hot_sql, other_sql = (
            f"from_json('{list(cuts)}', 'array<bigint>')"
            for cuts in (self.hot_cuts, self.other_cuts)
        )
        predicates = {"_first_slice": f"< {start}", "_last_slice": f"<= {end}"}
        df = df.withColumns(
            dict.fromkeys(predicates, F.lit(0)) | {"_is_hot": self.is_hot}
        )
        # Binary search for the number of boundaries matching each predicate, unrolled to stay within codegen.
        for level in reversed(
            range(max(len(self.hot_cuts), len(self.other_cuts)).bit_length())
        ):
            step_template = f"{{0}} + if(get(if(_is_hot, {hot_sql}, {other_sql}), {{0}} + {2**level - 1}) {{1}}, {2**level}, 0)"
            df = df.withColumns(
                {
                    name: F.expr(step_template.format(name, predicate))
                    for name, predicate in predicates.items()
                }
            )
        return df.drop("_is_hot")

    def with_slice(self, df: DataFrame, spread_by: Column) -> DataFrame:
        """Add a ``_slice`` index that is non-decreasing with ``_tick`` within each key.

        A skewed tick that equals one or more boundaries spans several slices. Its rows are salted across them by
        the hash of ``spread_by``; rows where ``spread_by`` is null go to the first of those slices.
        """
        first_slice = F.col("_first_slice")
        num_slices = F.expr("_last_slice - _first_slice + 1")
        salt = F.when(
            (num_slices > 1) & spread_by.isNotNull(),
            F.pmod(F.hash(spread_by.cast("string")), num_slices),
        )
        sliced_df = self.with_bounds(df).withColumn(
            "_slice", first_slice + F.coalesce(salt, F.lit(0))
        )
        return sliced_df.drop("_first_slice", "_last_slice")

    def with_seeds(self, sliced_df: DataFrame, /, **aggregations: str) -> DataFrame:
        """Add a seed row to each hot-key slice with the aggregates of all preceding slices.

        Seed rows have a null ``_tick``, so they sort first. Each keyword maps a column to the aggregate function,
        such as ``sum`` or ``max``, to carry forward across slices.
        """
        if not self.hot_cuts:
            return sliced_df
        agg_exprs = {
            name: f"{function}({name})" for name, function in aggregations.items()
        }
        window_sql = "OVER (PARTITION BY _key ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        totals_df = aggregate(
            sliced_df.filter(self.is_hot), ["_key", "_slice"], **agg_exprs
        )
        seeds_df = totals_df.selectExpr(
            "_key",
            "_slice",
            *(f"{expr} {window_sql} AS {name}" for name, expr in agg_exprs.items()),
        )
        return union_all([sliced_df, seeds_df])


def _approx_tick_quantiles(df: DataFrame, num_slices: int) -> list[int]:
    if num_slices < 2:
        return []
    probabilities = ", ".join(f"{i / num_slices}D" for i in range(1, num_slices))
    return sorted(
        df.selectExpr(
            f"percentile_approx(_tick, array({probabilities}), {4 * num_slices})"
        ).first()[0]
        or []
    )

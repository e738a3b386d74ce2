"""Feature engineering for numeric, timestamp and categorical columns."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate
from tallyworks.functions.binning import right_closed_bin_sql
from tallyworks.functions.quoting import sql_literal
from tallyworks.operators.joins import detect_hot_keys, salted_join


def with_numeric_features(df: DataFrame, column: str, num_bins: int = 5) -> DataFrame:
    """Add ``<column>_log`` (log1p), ``_sqrt`` (0 for negative values), ``_squared`` and ``_bin``."""
    bounds = aggregate(
        df, [], bounds=f"struct(min({column}) AS low, max({column}) AS high)"
    )
    value_sql = f"double({column})"
    return df.withColumn("_bounds", bounds.scalar()).selectExpr(
        "* EXCEPT (_bounds)",
        f"log1p({value_sql}) AS {column}_log",
        f"sqrt(if({value_sql} < 0, 0, {value_sql})) AS {column}_sqrt",
        f"{value_sql} * {value_sql} AS {column}_squared",
        f"{right_closed_bin_sql(column, '_bounds.low', '_bounds.high', num_bins)} AS {column}_bin",
    )


def with_time_features(df: DataFrame, column: str, prefix: str = "") -> DataFrame:
    """Add the hour, weekday (Monday is 0), month, a weekend flag, and a cyclical sine/cosine encoding of the hour."""
    cyclical_lookups = {
        name: ", ".join(
            sql_literal(round(trig_fn(math.tau * hour / 24), 10) + 0.0)
            for hour in range(24)
        )
        for name, trig_fn in (("hour_sin", math.sin), ("hour_cos", math.cos))
    }
    return df.selectExpr(
        "*",
        f"hour({column}) AS {prefix}hour",
        f"weekday({column}) AS {prefix}weekday",
        f"month({column}) AS {prefix}month",
        f"if(weekday({column}) >= 5, 1, 0) AS {prefix}is_weekend",
        *(
            f"get(array({values}), hour({column})) AS {prefix}{name}"
            for name, values in cyclical_lookups.items()
        ),
    )


def with_category_statistics(
    df: DataFrame, column: str, label_col: str, row_id_col: str, smoothing: float = 20.0
) -> DataFrame:
    """Add frequency and target encodings for a categorical column of any cardinality, treating null as a category.

    ``<column>_frequency`` is the category's share of all rows. ``<column>_target`` is the category's leave-one-out
    mean of ``label_col``, so a row's own label never leaks into it. It is smoothed towards the global leave-one-out
    mean with a prior weight of ``smoothing`` rows. ``df`` is read several times and should be materialized.
    """
    keyed = df.selectExpr("*", f"coalesce(concat('=', {column}), '') AS _category")
    aggs = {
        "_rows": "count(*)",
        "_labelled": f"count({label_col})",
        "_sum": f"coalesce(sum({label_col}), 0)",
    }
    global_stats = aggregate(df, [], **aggs).select(F.struct(*aggs)).scalar()
    category_stats = aggregate(keyed, ["_category"], **aggs)
    joined = salted_join(
        keyed,
        category_stats,
        "_category",
        detect_hot_keys(keyed, "_category"),
        spread_by=row_id_col,
    )
    row_label = f"coalesce({label_col}, 0)"
    has_label = f"int({label_col} IS NOT NULL)"
    prior_weight = sql_literal(smoothing)
    prior = f"try_divide(_all._sum - {row_label}, _all._labelled - {has_label})"
    return joined.withColumn("_all", global_stats).selectExpr(
        *df.columns,
        f"_rows / _all._rows AS {column}_frequency",
        f"try_divide(_sum - {row_label} + {prior_weight} * {prior}, _labelled - {has_label} + {prior_weight}) AS {column}_target",
    )

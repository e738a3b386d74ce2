"""Exact order statistics for groups of any size.

``percentile`` and a window over a whole group both shuffle the entire group to a single task. This module instead
range-partitions the values into slices of similar size. Each slice is sorted independently, and only one summary
row per slice is combined at the group level.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, get_salt_bucket_count
from tallyworks.functions.quoting import sql_literal


def with_slice(df: DataFrame, column: str) -> DataFrame:
    """Add a ``slice`` index that buckets ``column`` into ascending ranges of similar row count, at least one per task.

    The split points are estimated in one pass and then fixed, so task retries are deterministic. They only
    affect load balancing, not the results.
    """
    num_slices = get_salt_bucket_count(df)
    splits = df.approxQuantile(
        column,
        [index / num_slices for index in range(1, num_slices)],
        0.25 / num_slices,
    )
    finite_splits = sorted({split for split in splits if math.isfinite(split)}) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *finite_splits, math.inf],
        inputCol=column,
        outputCol="slice",
        handleInvalid="keep",
    )
    return bucketizer.transform(df).withColumn("slice", F.expr("int(slice)"))


def exact_quantiles(
    counts_df: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per group, interpolating linearly at the zero-based position ``(n - 1) * probability``.

    Args:
        counts_df: Value counts with the ``by`` columns, ``number`` and ``occurrences``. It is read three times, so
            it should be materialized. Null numbers are excluded.
        by: Grouping columns.
        probabilities: Maps each output column name to its quantile probability, from 0 to 1.
    """
    non_null_df = counts_df.filter("number IS NOT NULL").select(
        *by, "number", "occurrences"
    )
    return exact_quantiles_from_slices(
        with_slice(non_null_df, "number"), by, probabilities
    )


def exact_quantiles_from_slices(
    counts_df: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute :func:`exact_quantiles` from counts of non-null numbers already bucketed by :func:`with_slice`."""
    sliced_df = counts_df.select(
        F.struct(*by).alias("group"), "number", "occurrences", "slice"
    )
    positions = {
        name: f"((n - 1) * {sql_literal(probability)})"
        for name, probability in probabilities.items()
    }

    required_slices_df = (
        aggregate(sliced_df, ["group", "slice"], size="sum(occurrences)")
        .selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY group ORDER BY slice) - size AS before",
            "sum(size) OVER (PARTITION BY group) AS n",
        )
        .filter(
            " OR ".join(
                f"(ceil({pos}) >= before AND floor({pos}) < before + size)"
                for pos in positions.values()
            )
        )
    )
    ranked_df = sliced_df.join(required_slices_df, ["group", "slice"]).selectExpr(
        "group",
        "n",
        "double(number) AS value",
        "before + sum(occurrences) OVER (PARTITION BY group, slice ORDER BY number) AS reached",
    )
    quantile_exprs = {
        name: _interpolate_sql(position) for name, position in positions.items()
    }
    return aggregate(ranked_df, ["group", "n"], **quantile_exprs).select(
        "group.*", *probabilities
    )


def _interpolate_sql(position: str) -> str:
    lower = f"min(if(reached > floor({position}), value, NULL))"
    upper = f"min(if(reached > ceil({position}), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"

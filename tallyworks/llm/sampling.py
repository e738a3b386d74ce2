"""Deterministic, bounded-size sampling for model fitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_by_hash(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest 64-bit hash, added as ``draw``, regardless of partitioning.

    Rows well above the expected cutoff are filtered out first, so the sort does not grow with the number of tasks.
    """
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    candidates = df.withColumn("draw", hash_col).filter(
        F.col("draw") <= (2 * fraction - 1) * 2.0**63
    )
    return candidates.orderBy("draw").limit(limit)

"""Joins for nullable or heavily skewed keys."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import (
    aggregate,
    get_salt_bucket_count,
    create_literal_df,
    get_shuffle_partitions,
)


def null_safe_join(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on grouping columns, treating null keys as equal."""
    join_key = F.struct(*by)
    keyed_right = right.withColumn("_group", join_key).drop(*by)
    return (
        left.withColumn("_group", join_key)
        .join(keyed_right, "_group", how)
        .drop("_group")
    )


@dataclass(frozen=True)
class HotKeys:
    """Key skew summary: ``buckets`` is the hash bucket count, and ``pieces`` maps each hot bucket to its salt count."""

    buckets: int
    pieces: Mapping[int, int]

    def include(self, key: str) -> Column:
        """Return a predicate that is true when a row's key hashes to a hot bucket."""
        return _hash_bucket(key, self.buckets).isin(list(self.pieces))

    def with_pieces(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``_pieces``, the number of salt values for each row's key (1 for non-hot keys)."""
        salt_rows = [
            {"_bucket": bucket, "_pieces": num_salts}
            for bucket, num_salts in self.pieces.items()
        ]
        salt_counts = F.broadcast(
            create_literal_df(df.sparkSession, salt_rows, "_bucket bigint, _pieces int")
        )
        joined = df.join(
            salt_counts, _hash_bucket(key, self.buckets) == F.col("_bucket"), "left"
        )
        return joined.withColumn("_pieces", F.expr("coalesce(_pieces, 1)")).drop(
            "_bucket"
        )


def detect_hot_keys(df: DataFrame, key: str, at_least: int = 500) -> HotKeys:
    """Eagerly scan for keys that exceed one shuffle partition's share of rows and have ``at_least`` rows or more.

    Rows are counted exactly per hash bucket, with 16 buckets per salt value, so the summary size is bounded
    regardless of the data. A hot bucket's salt count is proportional to its row count and reaches the maximum
    at one third of all rows. Null is treated as a regular key.
    """
    max_salts = get_salt_bucket_count(df)
    num_buckets = 16 * max_salts
    counts = dict(df.groupBy(_hash_bucket(key, num_buckets)).count().collect())
    total_rows = sum(counts.values())
    threshold = max(
        total_rows * min(1 / get_shuffle_partitions(df), 0.05), at_least - 1
    )
    shares = {
        bucket: count / total_rows
        for bucket, count in counts.items()
        if count > threshold
    }
    return HotKeys(
        num_buckets,
        {
            bucket: math.ceil(min(3 * share, 1) * max_salts)
            for bucket, share in shares.items()
        },
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    hot: HotKeys,
    spread_by: str,
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``key``, salting ``hot`` keys to distribute them across tasks.

    The salt is a hash of ``spread_by``, which should have high cardinality. Only the rows of ``lookup`` in
    hot buckets are replicated. ``key`` must have the same type on both sides, and matches must also satisfy
    ``condition``. The result does not depend on which keys are marked hot.
    """
    lookup = lookup.dropna(subset=[key]).withColumnRenamed(key, "_lookup_key")
    keys_match = F.col(key) == F.col("_lookup_key")
    if hot.pieces:
        fact_salt = F.pmod(F.hash(spread_by), "_pieces")
        lookup_salts = F.expr("explode(sequence(0, _pieces - 1))")
        facts = (
            hot.with_pieces(facts, key).withColumn("_salt", fact_salt).drop("_pieces")
        )
        lookup = (
            hot.with_pieces(lookup, "_lookup_key")
            .withColumn("_lookup_salt", lookup_salts)
            .drop("_pieces")
        )
        keys_match &= F.col("_salt") == F.col("_lookup_salt")
    joined = facts.join(
        lookup, keys_match if condition is None else keys_match & condition, how
    )
    return joined.drop("_lookup_key", "_salt", "_lookup_salt")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, bits: int = 26
) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df``, with no false negatives and without shuffling ``df``.

    The keys are hashed into a bitmap of ``2 ** bits`` bits, which is broadcast as at most ``2 ** bits / 64`` words
    regardless of key count. False positives increase as the bitmap fills, so an exact filter or join must follow.
    ``key`` must have the same type on both sides.
    """
    return filter_by_bitmap(df, build_key_bitmap(keys_df, key, bits), key, bits)


def build_key_bitmap(keys_df: DataFrame, key: str, bits: int = 26) -> DataFrame:
    """Build the key bitmap used by :func:`prefilter_by_keys`, so that it can be stored and reused."""
    word_index, bit_mask = _bitmap_index_and_mask(key, bits)
    return aggregate(
        keys_df, [F.expr(f"{word_index} AS _word")], _bits=f"bit_or({bit_mask})"
    )


def filter_by_bitmap(
    df: DataFrame, bitmap: DataFrame, key: str, bits: int = 26, how: str = "semi"
) -> DataFrame:
    """Filter by a prebuilt bitmap, as in :func:`prefilter_by_keys`; ``how="anti"`` returns the rejected rows."""
    word_index, bit_mask = _bitmap_index_and_mask(key, bits)
    return df.join(
        F.broadcast(bitmap),
        F.expr(f"{word_index} = _word AND _bits & {bit_mask} != 0"),
        how,
    )


def _bitmap_index_and_mask(key: str, bits: int) -> tuple[str, str]:
    return (
        f"shiftrightunsigned(xxhash64({key}), {70 - bits:d})",
        f"shiftleft(1L, int(xxhash64({key}) & 63))",
    )


def _hash_bucket(key: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))

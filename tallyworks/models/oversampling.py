"""SMOTE (Chawla et al., 2002): balance two classes by interpolating between neighbours in the minority class."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.quoting import identifier
from tallyworks.models.neighbours import find_nearest_neighbours, standardized_point
from tallyworks.operators.joins import detect_hot_keys, salted_join
from tallyworks.scratch import store

_SAMPLING_BUCKETS = 4096


def count_by_class(df: DataFrame, label: str) -> dict[int, int]:
    """Return the record counts for labels 0 and 1."""
    counts = df.select(
        *(F.count_if(F.col(identifier(label)) == value) for value in (0, 1))
    ).first()
    return dict(enumerate(counts))


def smote(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    k: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return the synthetic records needed to balance the classes, or none if the minority has fewer than two records.

    ``df`` must have a unique integer ``key``, a ``label`` of 0 or 1 and finite ``features``. Each synthetic record is
    interpolated at a random fraction ``gap``, from 0 to 1, between a minority record and ``neighbor_id``, one of its
    ``k`` nearest minority neighbours. Distances are Euclidean after standardising over all records. A synthetic record
    has its source record's ``key`` and a 1-based ``copy`` number; counts per source record differ by at most one.
    Random draws are hashes of the key and ``seed``, so they are stable across reruns, task retries and partitionings.
    """
    counts = count_by_class(df, label)
    minority_label = min(counts, key=counts.get)
    base_copies, remainder = (
        divmod(
            counts[1 - minority_label] - counts[minority_label], counts[minority_label]
        )
        if counts[minority_label] > 1
        else (0, 0)
    )
    minority = df.filter(
        (F.col(identifier(label)) == minority_label)
        & F.lit(base_copies + remainder > 0)
    ).select(
        F.col(identifier(key)).cast("bigint").alias("id"),
        standardized_point(df, features).alias("point"),
        F.array(*(F.col(identifier(name)).cast("double") for name in features)).alias(
            "own"
        ),
    )
    source_records = store(minority, "seeds")

    num_copies = base_copies + _exact_sample_mask(source_records, remainder, seed).cast(
        "int"
    )
    neighbour_idx = F.pmod(
        F.xxhash64(F.lit(seed), F.lit("neighbour"), "id", "copy"), F.size("neighbours")
    ).cast("int")
    gap = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("gap"), "id", "copy"), 11)
        / 2.0**53
    )
    samples = (
        find_nearest_neighbours(source_records, k)
        .filter(num_copies > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), num_copies)))
        .select(
            "id",
            "copy",
            F.get("neighbours", neighbour_idx).alias("neighbor_id"),
            gap.alias("gap"),
            "own",
        )
    )
    samples = store(samples, "draws")
    neighbours = source_records.selectExpr("id AS neighbor_id", "own AS other")
    paired = salted_join(
        samples,
        neighbours,
        "neighbor_id",
        detect_hot_keys(samples, "neighbor_id"),
        spread_by="gap",
    )
    return paired.select(
        F.col("id").alias(key),
        "copy",
        "neighbor_id",
        "gap",
        F.lit(minority_label).alias(label),
        *(
            F.expr(f"own[{i}] + gap * (other[{i}] - own[{i}])").alias(name)
            for i, name in enumerate(features)
        ),
    )


def _exact_sample_mask(df: DataFrame, sample_size: int, seed: int) -> Column:
    """Flag exactly ``sample_size`` random rows. Rows are counted per hash bucket; only the cutoff bucket is sorted."""
    if not sample_size:
        return F.lit(False)
    row_hash = F.xxhash64(F.lit(seed), F.lit("extra"), "id")
    bucket = F.pmod(row_hash, F.lit(_SAMPLING_BUCKETS))
    counts = dict(df.groupBy(bucket).count().collect())
    sort_key = F.array(bucket, row_hash, "id")
    cumulative = list(
        accumulate(counts.get(bucket_id, 0) for bucket_id in range(_SAMPLING_BUCKETS))
    )
    cutoff = next(
        bucket_id for bucket_id, total in enumerate(cumulative) if total >= sample_size
    )
    selected = (
        df.filter(bucket == cutoff)
        .orderBy(sort_key)
        .limit(counts[cutoff] - (cumulative[cutoff] - sample_size))
    )
    return sort_key <= F.lit(selected.select(F.max(sort_key)).first()[0]).cast(
        "array<bigint>"
    )

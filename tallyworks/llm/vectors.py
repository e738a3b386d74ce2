"""Shared vector search utilities: input cleaning, block-wise search, and top-k merging of the results."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, get_shuffle_partitions, union_all
from tallyworks.llm.tasks import slice_by_key
from tallyworks.shipping import ship_library

# Takes a batch of queries and returns the query id, vector id and score of each hit.
SearchFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows where both are non-null and all components are finite.

    Rows are deduplicated by id, keeping the smallest valid embedding. Other columns are ignored.
    """
    is_valid = "vec_id IS NOT NULL AND forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    return aggregate(
        vectors.filter(is_valid),
        [F.expr("bigint(vec_id) AS vec_id")],
        embedding="min(embedding)",
    )


def as_matrix(embeddings: pa.Array, width: int, dtype: type) -> np.ndarray:
    """Convert embeddings to a matrix with one row per vector, truncated or zero-padded to ``width``."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=0))), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :width]


def to_unit_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """L2-normalise the vectors, scaling by a power of two first to avoid overflow or underflow when squaring."""
    matrix = as_matrix(
        embeddings,
        max(width, embeddings.value_lengths().to_numpy().max(initial=0)),
        np.float64,
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return (matrix / np.sqrt(np.cumsum(matrix * matrix, axis=1)[:, -1:]))[:, :width]


def search_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    num_blocks: int,
    build_index: Callable[[pa.RecordBatch], SearchFn],
    score_type: str,
) -> DataFrame:
    """Search the ``vectors`` of each ``block`` with that block's ``queries``, returning ``query_id, vec_id, score``.

    A task buffers one block's vectors at a time, sorted by ``vec_id``. Queries are streamed, so there can be any
    number of them.
    """
    ship_library(vectors.sparkSession)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block = None
        vector_batches = []
        search_fn = None
        for batch in batches:
            for key_slice in slice_by_key(
                2 * batch["block"].to_numpy() + batch["is_query"].to_numpy()
            ):
                group = batch[key_slice]
                if group["block"][0] != current_block:
                    current_block = group["block"][0]
                    vector_batches = []
                    search_fn = None
                if not group["is_query"][0].as_py():
                    vector_batches.append(group)
                elif vector_batches:
                    search_fn = search_fn or build_index(
                        pa.concat_batches(vector_batches)
                    )
                    yield pa.record_batch(
                        list(search_fn(group)), ["query_id", "vec_id", "score"]
                    )

    num_partitions = min(num_blocks, get_shuffle_partitions(vectors))
    combined_df = union_all(
        [
            vectors.withColumn("is_query", F.lit(0)),
            queries.withColumn("is_query", F.lit(1)),
        ]
    )
    partitioned_df = combined_df.repartitionById(
        num_partitions, F.expr(f"int(block % {num_partitions:d})")
    )
    sorted_df = partitioned_df.sortWithinPartitions("block", "is_query", "vec_id")
    return sorted_df.mapInArrow(
        search_partition, f"query_id long, vec_id long, score {score_type}"
    )


def top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring hits per query with their ``rank``, breaking ties by the smaller id.

    Spark also applies the limit within each task before the shuffle.
    """
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return hits.selectExpr("query_id", rank_expr, "* EXCEPT (query_id)").filter(
        f"rank <= {k:d}"
    )

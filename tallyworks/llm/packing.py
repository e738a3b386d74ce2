"""Pack documents into training sequences with little padding, splitting only those that exceed the capacity.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit decreasing. A lower
bound from dual-feasible functions then identifies partitions whose sequence count is provably optimal. Partitions
with an optimality gap reshuffle and repack the pieces of their underfilled sequences in exchange rounds.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate, union_all
from tallyworks.llm.tokenizing import token_ids
from tallyworks.scratch import store
from tallyworks.shipping import ship_library

_PLACEMENT_SCHEMA = "row long, tie long, length long, sequence_id long, offset long, padding long, gap long"
_REPACK_CONDITION = "gap > 0 AND padding > 0"
# Sequence id layout, from high to low bits: exchange round, partition, sequence index within the partition.
_EXCHANGE_SHIFT, _PARTITION_SHIFT = 56, 24
_ROUNDING_STEPS = 20


def tokenize_and_split(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split only documents longer than ``capacity``.

    Returns one row per piece: ``doc_id``, the ``piece`` index, its ``start`` in the document, ``length`` and ``ids``.
    A null text is treated as empty and yields only the end id. Rows with null or duplicate ids are processed
    normally; other columns are ignored. Splitting takes linear time regardless of text length.
    """
    tokens_df = docs.select(
        "doc_id", token_ids("text", tokenizer_path, end_id).alias("ids")
    )
    piece_bytes = 4 * capacity
    starts_df = tokens_df.selectExpr(
        "*", f"posexplode(sequence(1, length(ids), {piece_bytes:d})) AS (piece, at)"
    )
    return starts_df.selectExpr(
        "doc_id", "piece", f"substring(ids, at, {piece_bytes:d}) AS ids"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity:d}L AS start",
        "bigint(length(ids) DIV 4) AS length",
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, partition_pieces: int = 16_384, exchanges: int = 3
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each of ``pieces`` (``doc_id``, ``piece``, ``length``, any payload).

    ``gap`` is an upper bound on how many sequences the piece's final partition uses beyond its optimum, so 0 proves
    optimality. Existing columns with those three names are replaced. An exchange round never adds sequences, and
    the rounds stop early once no gap remains or a round saves no sequence. Raises ``ValueError`` if a length is null
    or outside the range 1 to ``capacity``.
    """
    ship_library(pieces.sparkSession)
    payload = F.struct(
        *(pieces[name] for name in pieces.drop("sequence_id", "offset", "gap").columns)
    )
    # Generated row ids are only stable once materialized.
    indexed_df = store(
        pieces.select(
            payload.alias("piece"), F.monotonically_increasing_id().alias("row")
        ),
        "pieces",
    )
    unplaced_df = indexed_df.selectExpr(
        "row",
        "xxhash64(piece.doc_id, piece.piece, piece.length) AS tie",
        "bigint(piece.length) AS length",
        "row AS sequence_id",
        "0L AS offset",
    )
    valid_count_sql = f"count_if(length BETWEEN 1 AND {capacity:d})"
    num_pending, num_valid = aggregate(
        unplaced_df, [], waiting="count(*)", valid=valid_count_sql
    ).first()
    if num_valid < num_pending:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")

    def partition_and_pack(
        df: DataFrame, num_pieces: int, key_col: str, exchange: int
    ) -> DataFrame:
        partition = F.pmod(
            F.xxhash64(key_col), F.lit(math.ceil(num_pieces / partition_pieces) or 1)
        )
        grouped = df.withColumn("partition", partition).groupBy("partition")
        return store(
            grouped.applyInArrow(
                lambda table: _pack_partition(table, capacity, exchange),
                _PLACEMENT_SCHEMA,
            ),
            "places",
        )

    final_dfs = []
    placed_df = partition_and_pack(unplaced_df, num_pending, "tie", 0)
    prev_sequences = math.inf
    for exchange in range(1, exchanges + 1):
        num_sequences, num_pending, num_reopened = aggregate(
            placed_df,
            [],
            sequences="count_if(offset = 0)",
            waiting=f"count_if({_REPACK_CONDITION})",
            reopened=f"count_if(offset = 0 AND {_REPACK_CONDITION})",
        ).first()
        if not num_pending or num_sequences == prev_sequences:
            break
        final_dfs.append(placed_df.filter(f"NOT ({_REPACK_CONDITION})"))
        placed_df = partition_and_pack(
            placed_df.filter(_REPACK_CONDITION), num_pending, "sequence_id", exchange
        )
        prev_sequences = num_reopened
    return indexed_df.join(union_all([*final_dfs, placed_df]), "row").select(
        "piece.*", "sequence_id", "offset", "gap"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    grouped_df = aggregate(
        packed,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items longest first into the fullest bin that fits them."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_space = defaultdict(list)
    space_mask = 0
    num_bins = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        # Bit r of ``space_mask`` is set while some bin has exactly r free slots.
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_space[free_space - length].append(bin_id)
        space_mask |= 1 << (free_space - length)
    return bins, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual-feasible function rescales items so that any set that fit in a bin still fits, so the rescaled volume is
    also a lower bound. This takes the maximum over all compositions of Fekete and Schepers' roundings to multiples
    of ``1 / k`` with the threshold functions, which drop items smaller than a threshold and round items larger than
    ``capacity - threshold`` up to a full bin.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = sizes[: capacity // 2 + 1]
    num_large = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    roundings = [sizes]
    for k in range(1, _ROUNDING_STEPS + 1):
        quotient, remainder = np.divmod((k + 1) * sizes, capacity)
        roundings.append(quotient * np.where(remainder == 0, k, k + 1))
    lower_bound = 0
    for rescaled in roundings:
        cum_volume = np.append(0, np.cumsum(rescaled * counts))
        medium_volume = cum_volume[capacity - thresholds + 1] - cum_volume[thresholds]
        lower_bound = max(
            lower_bound, int((num_large - (-medium_volume // rescaled[capacity])).max())
        )
    return lower_bound


def _pack_partition(items: pa.Table, capacity: int, exchange: int) -> pa.Table:
    """Pack a partition of whole sequences. Exchange rounds keep the current placement unless repacking saves one."""
    items = items.sort_by([("tie", "ascending"), ("row", "ascending")])
    lengths = items["length"].to_numpy()
    bins, offsets = best_fit_decreasing(lengths, capacity)
    current_bins = np.unique(items["sequence_id"].to_numpy(), return_inverse=True)[1]
    if exchange and current_bins.max() <= bins.max():
        bins = current_bins
        offsets = items["offset"].to_numpy()
    base_id = (
        exchange << _EXCHANGE_SHIFT | items["partition"][0].as_py() << _PARTITION_SHIFT
    )
    placement = {
        "sequence_id": base_id + bins,
        "offset": offsets,
        "padding": capacity - np.bincount(bins, lengths).astype(np.int64)[bins],
        "gap": np.full(
            len(bins), bins.max() + 1 - bin_count_lower_bound(lengths, capacity)
        ),
    }
    return pa.table(
        {name: items[name] for name in ("row", "tie", "length")} | placement
    )

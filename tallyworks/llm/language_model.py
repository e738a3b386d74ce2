"""Document scoring with a recurrent language model trained on the corpus itself.

The most frequent words get dedicated symbols. Every other word, including unseen ones, is hashed to an input
embedding and an output class. The network predicts the class, whose probability is split among its words by their
add-one smoothed counts. All words therefore provide and depend on context, and the vocabulary can grow with the
corpus while the network size stays fixed.

Training runs for a single epoch. Texts are hash-partitioned across replicas of bounded size. In each round (wave),
the replicas start from the same weights, train in parallel, and are then averaged. Larger corpora take more rounds.
"""

import math
import typing
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyworks.frames import aggregate, get_shuffle_partitions
from tallyworks.llm.gru import Network
from tallyworks.llm.tasks import (
    Words,
    build_binary_array,
    get_binary_buffers,
    clean_text,
    slice_by_bytes,
)
from tallyworks.operators.joins import detect_hot_keys, salted_join
from tallyworks.scratch import store
from tallyworks.shipping import broadcast_value, ship_library

_SYMBOL_DTYPE = np.dtype("<u2")
_MAX_COMMON_WORD_LENGTH = 64
# Weights are quantized to integer multiples of this step before averaging, so the sum is order-independent.
_WEIGHT_QUANTIZATION_STEP = 2.0**-16
_WEIGHTS_PER_ROW = 1 << 13
# Must match the seed of Spark's ``xxhash64``.
_HASH_SEED = 42


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    Attributes:
        hidden: Size of the hidden state and the word embeddings.
        shortlist: Number of words with dedicated symbols.
        hashed_inputs: Number of input hash buckets for the remaining words. Must be a power of two.
        hashed_classes: Number of output classes for those words. Must be a power of two, at most ``hashed_inputs``.
        common_words: Maximum number of words whose counts are broadcast. Other counts are looked up with a join.
        replica_tokens: Approximate number of training tokens per replica.
        wave_growth: Factor by which the replica count grows each round. The first round has a single replica.
        rate: Initial learning rate of each replica.
    """

    hidden: int = 24
    shortlist: int = 4094
    hashed_inputs: int = 4096
    hashed_classes: int = 64
    common_words: int = 1 << 18
    replica_tokens: int = 2_000_000
    wave_growth: int = 3
    rate: float = 0.02

    def __post_init__(self) -> None:
        if 2**16 % self.hashed_inputs or self.hashed_inputs % self.hashed_classes:
            raise ValueError(
                "The hashed inputs and classes must be powers of two, with no more classes than inputs"
            )
        if self.shortlist + self.hashed_inputs + self.hashed_classes >= 2**16:
            raise ValueError("There can be at most 65,535 symbols")


@dataclass(frozen=True)
class _Vocabulary:
    """The ``common`` words in descending order of ``counts``, their ``symbols``, and totals over all words.

    ``symbol_weights`` covers the output symbols. Hashed input symbols are numbered after them, and ``classes`` maps
    each hashed input to its output class.
    """

    common: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    end: int
    symbol_weights: np.ndarray
    classes: np.ndarray
    texts: int
    tokens: int
    distinct: int


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score the full ``text`` of every row.

    Text is split on ASCII whitespace, ASCII letters are lowercased, and an end-of-text token is appended.
    Each output row contains:

    - ``doc_id``, ``held_out``, ``n_tokens``, and ``n_known``, the number of its tokens seen in training;
    - ``train_tokens``, the total number of training tokens;
    - ``base_score``, the log10 probability under an add-one smoothed unigram baseline;
    - ``score``, the log10 probability under the trained model.

    Null text is treated as empty and has only the end-of-text token. Rows with null or duplicate ids are processed
    normally, and other columns are ignored. With no training rows, every token is unknown and the base score is 0.
    """
    ship_library(docs.sparkSession)
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        clean_text("text").alias("text"),
    )
    training_df = texts_df.filter("NOT held_out").select("text")
    counts_df = store(
        aggregate(
            training_df.mapInArrow(_count_words, "word string, n long"),
            ["word"],
            n="sum(n)",
        ),
        "word-counts",
    )
    vocabulary = _build_vocabulary(counts_df, training_df.count(), settings)
    encoded_df = store(
        _encode_texts(texts_df, vocabulary).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "symbols",
    )
    network_bc = broadcast_value(
        docs.sparkSession,
        _train_network(encoded_df.filter("NOT held_out"), vocabulary, settings),
    )

    def compute_log_likelihoods(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            data, offsets = get_binary_buffers(batch)
            yield pa.array(
                network_bc.value.log_likelihoods(data.view(_SYMBOL_DTYPE), offsets // 2)
                / math.log(10)
            )

    uncommon_df = encoded_df.selectExpr("row", "explode(uncommon) AS word")
    uncommon_counts_df = salted_join(
        uncommon_df,
        counts_df,
        "word",
        detect_hot_keys(uncommon_df, "word"),
        spread_by="row",
    )
    uncommon_stats_df = aggregate(
        uncommon_counts_df,
        ["row"],
        more_known="count(*)",
        more_logs="sum(log10(n + 1))",
    )
    scored_df = encoded_df.withColumn(
        "predicted", F.arrow_udf(compute_log_likelihoods, "double")("symbols")
    )
    smoothed_total = vocabulary.tokens + vocabulary.distinct + 1
    return scored_df.join(uncommon_stats_df, "row", "left").selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        f"n_common + coalesce(more_known, 0) + {min(vocabulary.texts, 1)} AS n_known",
        f"{vocabulary.tokens}L AS train_tokens",
        f"logs + coalesce(more_logs, 0) + log10({vocabulary.texts + 1}) - n_tokens * log10({smoothed_total}) AS base_score",
        "predicted + share_logs + coalesce(more_logs, 0) AS score",
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            words = Words.of(pc.ascii_lower(batch["text"][chunk]))
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            yield pa.record_batch({"word": words.vocabulary, "n": counts}).filter(
                counts > 0
            )


def _build_vocabulary(
    counts_df: DataFrame, num_texts: int, settings: ModelSettings
) -> _Vocabulary:
    """Build the vocabulary using the lowest frequency cutoff that collects at most ``settings.common_words`` words."""
    slot_sql = f"pmod(xxhash64(word), {settings.hashed_inputs:d}) AS slot"
    binned_df = counts_df.selectExpr(
        "*",
        "floor(8 * log2(n)) AS level",
        slot_sql,
        f"slot % {settings.hashed_classes:d} AS kin",
    )
    histogram = aggregate(
        binned_df, ["level", "kin"], words="count(*)", tokens="sum(n)"
    ).toArrow()
    levels, class_ids, word_counts, token_counts = (
        column.to_numpy() for column in histogram.columns
    )
    words_at_or_above_level = np.cumsum(np.bincount(levels, word_counts)[::-1])[::-1]
    cutoff_sql = f"level >= {np.sum(words_at_or_above_level > settings.common_words)}"
    common = binned_df.filter(
        f"{cutoff_sql} AND octet_length(word) <= {_MAX_COMMON_WORD_LENGTH}"
    ).select("word", "n", "slot")
    common = common.toArrow().sort_by([("n", "descending"), ("word", "ascending")])

    slots = common["slot"].to_numpy()
    shortlist_weights = common["n"].to_numpy()[: settings.shortlist] + 1
    # Reserve one pseudocount per class for unseen words.
    class_weights = np.ones(settings.hashed_classes, np.int64)
    np.add.at(class_weights, class_ids, token_counts + word_counts)
    np.subtract.at(
        class_weights,
        slots[: len(shortlist_weights)] % settings.hashed_classes,
        shortlist_weights,
    )
    weights = np.concatenate([shortlist_weights, [num_texts + 1], class_weights])
    order = np.argsort(-weights, kind="stable")
    shortlist_symbols, (end_symbol,), class_symbols = np.split(
        np.argsort(order), [len(shortlist_weights), len(shortlist_weights) + 1]
    )
    return _Vocabulary(
        common=common["word"].combine_chunks(),
        counts=common["n"].to_numpy(),
        symbols=np.append(
            shortlist_symbols, len(weights) + slots[len(shortlist_weights) :]
        ).astype(_SYMBOL_DTYPE),
        end=int(end_symbol),
        symbol_weights=weights[order],
        classes=np.resize(class_symbols, settings.hashed_inputs),
        texts=num_texts,
        tokens=int(token_counts.sum()) + num_texts,
        distinct=int(word_counts.sum()) + min(num_texts, 1),
    )


def _encode_texts(texts_df: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Encode each text as symbols, with log-count sums for its common words and a list of its uncommon words."""
    vocabulary_bc = broadcast_value(texts_df.sparkSession, vocabulary)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary_bc.value
        symbol_by_rank = np.pad(vocab.symbols, (0, 1))
        hashed_offset = len(vocab.symbol_weights)
        log_class_weights = np.pad(
            np.log10(vocab.symbol_weights[vocab.classes]), (hashed_offset, 0)
        )
        log_count_by_rank = np.log10(np.append(vocab.counts, 0) + 1)
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
        ):
            words = Words.of(pc.ascii_lower(rows["text"]))
            ranks = (
                pc.index_in(words.vocabulary, vocab.common)
                .fill_null(len(vocab.common))
                .to_numpy()
            )
            symbols = symbol_by_rank[ranks]
            log_counts = log_count_by_rank[ranks]
            is_uncommon = ranks == len(vocab.common)
            symbols[is_uncommon] = hashed_offset + _hash_words(
                words.vocabulary.filter(is_uncommon)
            ) % len(vocab.classes)
            in_class_log_probs = (
                log_counts * (symbols >= hashed_offset) - log_class_weights[symbols]
            )
            uncommon_positions = np.flatnonzero(is_uncommon[words.codes])
            uncommon_offsets = np.searchsorted(uncommon_positions, words.offsets)
            uncommon_words = words.vocabulary.take(words.codes[uncommon_positions])
            symbols_with_end = np.insert(
                symbols[words.codes], words.offsets[1:], vocab.end
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "held_out": rows["held_out"],
                    "symbols": build_binary_array(
                        symbols_with_end, words.offsets + np.arange(len(words.offsets))
                    ),
                    "n_tokens": words.counts + 1,
                    "n_common": words.counts - np.diff(uncommon_offsets),
                    "logs": words.sums(log_counts[words.codes]),
                    "share_logs": words.sums(in_class_log_probs[words.codes]),
                    "uncommon": pa.ListArray.from_arrays(
                        uncommon_offsets, uncommon_words
                    ),
                }
            )

    schema = """doc_id long, held_out boolean, symbols binary, n_tokens long, n_common long, logs double,
                share_logs double, uncommon array<string>"""
    return texts_df.mapInArrow(encode_partition, schema)


def _hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, word_bytes, repeat(_HASH_SEED)), np.uint64, len(word_bytes)
    )


def _train_network(
    encoded_df: DataFrame, vocabulary: _Vocabulary, settings: ModelSettings
) -> Network:
    network = Network.untrained(
        vocabulary.symbol_weights, vocabulary.end, settings.hidden, vocabulary.classes
    )
    num_replicas = math.ceil(vocabulary.tokens / settings.replica_tokens)
    if not num_replicas:
        return network
    shuffle_key_sql = "xxhash64(doc_id, symbols) AS draw"
    sharded_df = encoded_df.selectExpr(
        "symbols", shuffle_key_sql, f"int(pmod(draw, {num_replicas})) AS replica"
    )
    first_replica, round_size = 0, 1
    while first_replica < num_replicas:
        round_df = sharded_df.filter(
            F.col("replica").between(first_replica, first_replica + round_size - 1)
        )
        num_partitions = min(
            round_size, num_replicas - first_replica, get_shuffle_partitions(round_df)
        )
        network = _train_and_average_replicas(
            network, round_df, num_partitions, settings.rate
        )
        first_replica = first_replica + round_size
        round_size = round_size * settings.wave_growth
    return network


def _train_and_average_replicas(
    network: Network, round_df: DataFrame, num_partitions: int, learning_rate: float
) -> Network:
    network_bc = broadcast_value(round_df.sparkSession, network)

    def train_replica(texts: pa.Table) -> pa.Table:
        symbols = get_binary_buffers(texts.sort_by("draw")["symbols"].combine_chunks())[
            0
        ].view(_SYMBOL_DTYPE)
        quantized = np.rint(
            network_bc.value.trained(symbols, learning_rate).flat()
            / _WEIGHT_QUANTIZATION_STEP
        ).astype(np.int64)
        offsets = np.append(
            np.arange(0, len(quantized), _WEIGHTS_PER_ROW), len(quantized)
        )
        return pa.table(
            {"position": offsets[:-1], "steps": build_binary_array(quantized, offsets)}
        )

    # Spark only streams a group in batches if the function is annotated with ``typing.Iterator`` specifically.
    def average_weights(
        batches: typing.Iterator[pa.RecordBatch],
    ) -> typing.Iterator[pa.RecordBatch]:
        total, count = 0, 0
        for batch in batches:
            total = total + get_binary_buffers(batch["steps"])[0].view(
                np.int64
            ).reshape(len(batch), -1).sum(axis=0)
            count = count + len(batch)
            position = batch["position"][:1]
        yield pa.record_batch(
            {"position": position, "mean": [total / count * _WEIGHT_QUANTIZATION_STEP]}
        )

    replica_groups = round_df.repartitionById(num_partitions, F.col("replica")).groupBy(
        "replica"
    )
    weight_groups = replica_groups.applyInArrow(
        train_replica, "position long, steps binary"
    ).groupBy("position")
    means = (
        weight_groups.applyInArrow(average_weights, "position long, mean array<double>")
        .toArrow()
        .sort_by("position")
    )
    return (
        network.with_flat(pc.list_flatten(means["mean"]).to_numpy().astype(np.float32))
        if len(means)
        else network
    )

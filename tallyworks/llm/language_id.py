"""Language identification using hyperdimensional computing.

Each letter maps to a fixed random vector of +1 and -1. An n-gram vector binds (multiplies) its letter vectors,
each rotated by its position to encode order. A profile bundles (sums) the vectors of all n-grams in a text or
language, and each text is assigned the language whose profile has the highest cosine similarity to its own. The
profile size is independent of the alphabet and the amount of text.

N-grams are weighted by the square root of their count so that a heavily repeated word cannot dominate a profile.
Weights are rounded to integers, which makes every sum exact and therefore independent of partitioning.
"""

import hashlib
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.tasks import (
    clean_text,
    map_texts,
    release_memory,
    slice_by_key,
    slice_by_bytes,
)
from tallyworks.shipping import broadcast_value, ship_library

UNDETERMINED = "und"
_SPACE = ord(" ")
_LETTERS_PER_BATCH = 1 << 20
_NGRAMS_PER_BATCH = 1024
_TEXTS_PER_BATCH = 256
_PREDICTION_SCHEMA = "struct<lang: string, score: double>"


@dataclass(frozen=True)
class ProfileSpace:
    """Random vector space defined by ``dimensions`` (a multiple of 8), the n-gram ``order`` and a ``seed``."""

    dimensions: int = 2048
    order: int = 3
    seed: int = 0

    def count_ngrams(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Count the character n-grams in each text.

        Returns the distinct n-grams as rows of code points, followed by the n-gram index, text index and count of
        each observed (n-gram, text) pair. Text is lowercased, characters other than letters and combining marks
        are treated as spaces, and one n-gram is centred on each letter.
        """
        padding = " " * (self.order - 1)
        padded = [unicodedata.normalize("NFC", text) + " " + padding for text in texts]
        code_points = _build_lowercase_table()[
            np.frombuffer("".join([padding, *padded]).encode("utf-32-le"), np.uint32)
        ]
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32), [len(text) for text in padded]
        )
        windows = np.lib.stride_tricks.sliding_window_view(code_points, self.order)
        chunks = (
            slice(start, start + _LETTERS_PER_BATCH)
            for start in range(0, len(windows), _LETTERS_PER_BATCH)
        )
        partial_counts = [
            self._tally(windows[chunk], text_ids[chunk], len(texts)) for chunk in chunks
        ]
        if len(partial_counts) == 1:
            return partial_counts[0]
        ngrams, text_ids, counts = map(
            np.concatenate,
            zip(*((vocab[ids], *rest) for vocab, ids, *rest in partial_counts)),
        )
        return self._tally(ngrams, text_ids, len(texts), counts)

    def _tally(
        self,
        windows: np.ndarray,
        text_ids: np.ndarray,
        num_texts: int,
        counts: np.ndarray | None = None,
    ):
        positions = np.flatnonzero(windows[:, self.order // 2] != _SPACE)
        keys = np.zeros(len(windows), np.uint64)
        for column in windows.T:
            keys *= np.uint64(sys.maxunicode + 2)
            keys += column
        encoded = pa.array(keys[positions]).dictionary_encode()
        codes = encoded.indices.to_numpy()
        ngram_positions = np.empty(len(encoded.dictionary), np.int64)
        ngram_positions[codes] = positions
        pair_keys = codes.astype(np.int64) * num_texts + text_ids[positions]
        distinct_keys, totals = np.unique(pair_keys, return_counts=True)
        if counts is not None:
            totals = np.bincount(
                np.searchsorted(distinct_keys, pair_keys), counts
            ).astype(np.int64)
        return windows[ngram_positions], *np.divmod(distinct_keys, num_texts), totals

    def bundle(
        self,
        ngrams: np.ndarray,
        ngram_ids: np.ndarray,
        text_ids: np.ndarray,
        counts: np.ndarray,
        num_texts: int,
    ):
        """Build one profile per text as the weighted sum of its n-gram vectors.

        ``ngram_ids`` indexes into ``ngrams`` and must be sorted in ascending order.
        """
        weights = np.rint(4 * np.sqrt(counts))
        negative_sums = np.zeros((num_texts, self.dimensions))
        for chunk in slice_by_key(ngram_ids // _NGRAMS_PER_BATCH):
            first = ngram_ids[chunk.start]
            last = ngram_ids[chunk.stop - 1]
            exact_dtype = (
                np.float32
                if weights[chunk].max() * _NGRAMS_PER_BATCH < 2**24
                else np.float64
            )
            weight_matrix = np.zeros((num_texts, last - first + 1), exact_dtype)
            weight_matrix[text_ids[chunk], ngram_ids[chunk] - first] = weights[chunk]
            negative_sums += weight_matrix @ self.bind(ngrams[first : last + 1]).astype(
                exact_dtype
            )
        return np.bincount(text_ids, weights, num_texts)[:, None] - 2 * negative_sums

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the n-gram vectors as bits. A set bit represents -1, so multiplication reduces to XOR."""
        alphabet, letter_ids = np.unique(ngrams, return_inverse=True)
        num_bytes = self.dimensions // 8
        random_bytes = b"".join(
            hashlib.shake_128(f"{self.seed} {letter}".encode()).digest(num_bytes)
            for letter in alphabet
        )
        letter_vectors = np.frombuffer(random_bytes, np.uint8).reshape(-1, num_bytes)
        ngram_vectors = np.zeros((len(ngrams), num_bytes), np.uint8)
        for position, column in enumerate(letter_ids.reshape(ngrams.shape).T):
            ngram_vectors ^= np.roll(letter_vectors, position, axis=1)[column]
        return np.unpackbits(ngram_vectors, axis=1)


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector per language, aligned with the alphabetically sorted ``languages``."""

    space: ProfileSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with the predicted ``lang`` and its cosine similarity ``score`` (0 to 1).

        Texts may be of any length. Null texts and texts without letters yield ``und`` with score 0, as do all
        texts if no languages were fitted. Ties resolve to the first language.
        """
        profiles_bc = broadcast_value(SparkSession.active(), self)
        return map_texts(
            text, lambda texts: profiles_bc.value.guess(texts), _PREDICTION_SCHEMA
        )

    def guess(self, texts: pa.Array) -> pa.StructArray:
        """Predict languages for an in-memory Arrow array. See :meth:`identify`."""
        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        for start in range(
            0, len(valid_indices) if self.languages else 0, _TEXTS_PER_BATCH
        ):
            indices = valid_indices[start : start + _TEXTS_PER_BATCH]
            profiles = self.space.bundle(
                *self.space.count_ngrams(texts.take(indices).to_pylist()), len(indices)
            )
            norms = np.outer(
                np.linalg.norm(profiles, axis=1),
                np.linalg.norm(self.prototypes, axis=1),
            )
            similarities = profiles @ self.prototypes.T / np.maximum(norms, 1)
            lang_ids[indices], scores[indices] = similarities.argmax(
                axis=1
            ), similarities.max(axis=1).clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])


def fit_language_profiles(
    training_df: DataFrame,
    space: ProfileSpace = ProfileSpace(),
    max_languages: int = 2000,
) -> LanguageProfiles:
    """Eagerly fit one prototype per ``lang`` from the full ``text`` of every row in ``training_df``.

    Rows with a null language or no letters are skipped, duplicate rows each count, and other columns are ignored.
    N-gram counts are pre-aggregated before the shuffle, so a dominant language does not become a hot key.
    ``max_languages`` bounds the data collected to the driver; exceeding it raises ``ValueError``.
    """
    ship_library(training_df.sparkSession)

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            for lang, rows in _group_by_language(batch):
                for chunk in slice_by_bytes(rows["text"], 1 << 20):
                    joined_text = (" " * space.order).join(
                        rows["text"][chunk].to_pylist()
                    )
                    ngrams, _, _, counts = space.count_ngrams([joined_text])
                    ngram_strings = pa.array(
                        ngrams.view(f"<U{space.order}").ravel(), pa.string()
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "ngram": ngram_strings,
                            "n": counts,
                        }
                    )
        release_memory()

    def build_partial_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, rows in _group_by_language(batch):
                ngram_strings = np.array(rows["ngram"].to_pylist(), f"<U{space.order}")
                ngrams = ngram_strings.view(np.uint32).reshape(-1, space.order)
                ngram_ids = np.arange(len(rows))
                profile = space.bundle(
                    ngrams, ngram_ids, np.zeros_like(ngram_ids), rows["n"].to_numpy(), 1
                )
                yield pa.record_batch(
                    {"lang": [lang.as_py()], "profile": list(profile.astype(np.int64))}
                )

    labelled_df = training_df.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), clean_text("text").alias("text")
    )
    profile_table = (
        labelled_df.mapInArrow(
            count_partition_ngrams, "lang string, ngram string, n long"
        )
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(build_partial_profiles, "lang string, profile array<long>")
        .select("lang", F.posexplode("profile").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit((max_languages + 1) * space.dimensions)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    if len(profile_table) > max_languages * space.dimensions:
        raise ValueError(f"The examples name more than {max_languages} languages")
    prototypes = (
        profile_table["value"]
        .to_numpy()
        .reshape(-1, space.dimensions)
        .astype(np.float64)
    )
    return LanguageProfiles(
        space, tuple(profile_table["lang"].unique().to_pylist()), prototypes
    )


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.0
) -> DataFrame:
    """Return the rows whose ``text`` has a language score above ``min_score``, without modifying them."""
    return docs.filter(profiles.identify("text")["score"] > min_score)


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for lang in batch["lang"].unique():
        yield lang, batch.filter(pc.equal(batch["lang"], lang))


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and combining marks and maps the rest to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for code_point in range(0x40000):
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table

"""Document quality scoring with a Bradley-Terry ranking model.

A document's strength is a weighted sum of language-agnostic text features, and the probability that one document is
preferred to another is the logistic function of the difference in their strengths. The weights are learned from
preference pairs. Pairs only determine relative strength, so the acceptance threshold is a quantile of all strengths.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import aggregate
from tallyworks.llm.sampling import sample_by_hash
from tallyworks.llm.tasks import Words, get_binary_buffers, map_texts
from tallyworks.operators.joins import build_key_bitmap, filter_by_bitmap
from tallyworks.scratch import store

# Score of a document whose strength is exactly at the threshold.
ACCEPT_THRESHOLD = 0.3
# Strengths are clipped to this range and binned at this step, which bounds the size of their histogram.
_STRENGTH_LIMIT, _STEP = 64.0, 2.0**-10
_PAIRS_PER_BATCH = 2048

# Character classes and word patterns whose ratios are used as features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+=@^_|~\\/<>[]{}",
    "\n",
)
_WORD_PATTERNS = (
    r"^\PL+$",
    r"^\p{Ll}{1,3}$",
    r"^\p{Lu}{2}",
    r"[^\pL\pN]{2}",
    r"^\pL+[.,]?$",
    r"^.{25}",
)
_NUM_RATIO_FEATURES = len(_CHARACTER_CLASSES) + len(_WORD_PATTERNS) + 5
NUM_FEATURES = 2 + 2 * _NUM_RATIO_FEATURES


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: log word count, log mean word length, and the ratios (and their square roots)
    of character classes, word patterns, and repeated words, trigrams and lines. An empty text yields all zeros.
    """
    data, offsets = get_binary_buffers(texts)
    byte_counts = np.array(
        [
            np.bincount(data[start:stop], minlength=256)
            for start, stop in zip(offsets, offsets[1:])
        ]
    )
    words = Words.of(texts)
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    num_bytes = np.maximum(np.diff(offsets), 1)
    num_words = np.maximum(words.counts, 1)
    ratios = [
        byte_counts[:, list(chars.encode())].sum(axis=1) / num_bytes
        for chars in _CHARACTER_CLASSES
    ]
    for pattern in _WORD_PATTERNS:
        is_match = pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        ratios.append(words.sums(is_match[words.codes]) / num_words)
    ratios += [
        *(_count_repetitions(words).T / num_words),
        _count_repetitions(lines)[:, 0] / np.maximum(lines.counts, 1),
    ]
    log_lengths = [np.log1p(words.counts), np.log1p(np.diff(offsets) / num_words)]
    return np.column_stack([*log_lengths, *ratios, *np.sqrt(ratios)])


def _count_repetitions(words: Words) -> np.ndarray:
    """Count, per text, the repeats of any word, of the most frequent word, of the preceding word, and of trigrams."""
    repetitions = np.zeros((len(words.counts), 4))
    for index in np.flatnonzero(words.counts > 1):
        codes = words.codes[words.offsets[index] : words.offsets[index + 1]].astype(
            np.int64
        )
        trigrams = np.sort(
            (codes[:-2] * len(words.vocabulary) + codes[1:-1]) * len(words.vocabulary)
            + codes[2:]
        )
        frequencies = np.unique(codes, return_counts=True)[1]
        adjacent_repeats = np.count_nonzero(codes[1:] == codes[:-1])
        trigram_repeats = np.count_nonzero(trigrams[1:] == trigrams[:-1])
        repetitions[index] = (
            len(codes) - len(frequencies),
            frequencies.max() - 1,
            adjacent_repeats,
            trigram_repeats,
        )
    return repetitions


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model that computes strength as ``(features - centre) @ weights``.

    Features are first clipped to the ``limits`` seen in training, so that outliers cannot inflate the strength.
    """

    limits: np.ndarray
    centre: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, better: np.ndarray, worse: np.ndarray, penalty: float = 1e-3
    ) -> "Ranker":
        """Call :meth:`fit_pairs` on pairs given as two row-aligned feature matrices."""
        return cls.fit_pairs(
            np.concatenate([better, worse]),
            np.arange(2 * len(better)).reshape(2, -1).T,
            penalty,
        )

    @classmethod
    def fit_pairs(
        cls, features: np.ndarray, pairs: np.ndarray, penalty: float = 1e-3
    ) -> "Ranker":
        """Minimize the L2-regularized mean logistic loss on pairwise feature differences using Newton's method.

        Each pair holds two row indices into ``features``, the preferred one first. Differences are computed in
        batches, so a document's features are stored once regardless of how many pairs it appears in.
        """
        if not len(pairs):
            return cls(
                np.zeros((2, NUM_FEATURES)),
                np.zeros(NUM_FEATURES),
                np.zeros(NUM_FEATURES),
            )

        def iter_differences() -> Iterator[np.ndarray]:
            for start in range(0, len(pairs), _PAIRS_PER_BATCH):
                better, worse = pairs[start : start + _PAIRS_PER_BATCH].T
                yield features[better] - features[worse]

        scale = (
            np.sqrt(
                sum((batch**2).sum(axis=0) for batch in iter_differences()) / len(pairs)
            )
            + 0.01
        )
        weights = np.zeros(features.shape[1])
        for _ in range(100):
            hessian = penalty * np.eye(len(weights))
            neg_gradient = -penalty * weights
            for batch in iter_differences():
                scaled_diffs = batch / scale
                error_prob = 0.5 - 0.5 * np.tanh(scaled_diffs @ weights / 2)
                hessian += (
                    (scaled_diffs.T * (error_prob * (1 - error_prob)))
                    @ scaled_diffs
                    / len(pairs)
                )
                neg_gradient += error_prob @ scaled_diffs / len(pairs)
            step = np.linalg.solve(hessian, neg_gradient)
            weights += step
            if np.abs(step).max() < 1e-9:
                break
        row_indices, pair_counts = np.unique(pairs, return_counts=True)
        train_features = features[row_indices]
        return cls(
            np.stack([train_features.min(axis=0), train_features.max(axis=0)]),
            pair_counts @ train_features / pairs.size,
            weights / scale,
        )

    def strength(self, text: Column | str) -> Column:
        """Return the strength of the full text. Null is treated as empty, and identical texts get equal strengths."""

        def compute_strengths(texts: pa.Array) -> pa.Array:
            raw_strengths = (
                (extract_text_features(texts).clip(*self.limits) - self.centre)
                * self.weights
            ).sum(axis=1)
            return pa.array(raw_strengths.clip(-_STRENGTH_LIMIT, _STRENGTH_LIMIT))

        return map_texts(text, compute_strengths, "double")

    def rate(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the ``strength`` of its ``text``."""
        return docs.select("doc_id", self.strength("text").alias("strength"))


@dataclass(frozen=True)
class QualityThreshold:
    """The minimum accepted ``strength`` and the fraction of the corpus below it (``quantile``)."""

    strength: float
    quantile: float

    def score(self, strength: Column) -> Column:
        """Map a strength monotonically to a score from 0 to 1 that reaches ``ACCEPT_THRESHOLD`` at the threshold."""
        log_odds = (
            strength
            - self.strength
            + math.log(ACCEPT_THRESHOLD / (1 - ACCEPT_THRESHOLD))
            + 1e-12
        )
        return 1 / (1 + F.exp(-log_odds))

    def accepts(self, strength: Column) -> Column:
        """Return whether a strength meets the threshold."""
        return self.score(strength) >= ACCEPT_THRESHOLD


def fit_ranker_from_preferences(
    preferences: DataFrame, max_pairs: int = 100_000
) -> Ranker:
    """Fit a ranker on (``better``, ``worse``) text pairs, sampling the ``max_pairs`` with the lowest hashes.

    Null is treated as empty, and duplicate pairs count each time. If there are no pairs, all strengths are 0.
    """
    sampled_pairs = sample_by_hash(
        preferences.select("better", "worse"), F.xxhash64("better", "worse"), max_pairs
    )
    return Ranker.fit(
        *(
            _collect_features(sampled_pairs, text_col)
            for text_col in ("better", "worse")
        )
    )


def fit_ranker_from_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, rivals: int = 8
) -> Ranker:
    """Fit a ranker on binary ``labels`` (``doc_id``, ``quality``), preferring documents labelled 1 over 0.

    At most ``max_examples`` documents per class are sampled by id hash, and each is paired with the other class at
    least ``rivals`` times. Null or non-binary labels, ids with conflicting labels, and labels with no matching
    document are ignored. If either class is missing, all strengths are 0.
    """
    valid_labels = store(
        _clean_labels(labels).join(docs.select("doc_id").distinct(), "doc_id", "semi"),
        "marks",
    )
    samples = [
        sample_by_hash(
            valid_labels.filter(f"quality = {label}"),
            F.xxhash64("doc_id"),
            max_examples,
        )
        for label in (0, 1)
    ]
    examples = docs.select("doc_id", "text").join(
        F.broadcast(samples[0].union(samples[1])), "doc_id"
    )
    featurized = examples.select(
        "draw", "quality", _features_column("text").alias("features")
    )
    table = (
        aggregate(featurized, ["draw", "quality"], features="min(features)")
        .toArrow()
        .sort_by("draw")
    )
    features = _to_feature_matrix(table["features"])
    is_positive = table["quality"].to_numpy() == 1
    class_indices = (np.flatnonzero(is_positive), np.flatnonzero(~is_positive))
    rng = np.random.default_rng(0)
    num_pairs = (
        rivals * max(map(len, class_indices)) if min(map(len, class_indices)) else 0
    )
    pair_indices = [
        indices[rng.permutation(num_pairs) % max(len(indices), 1)]
        for indices in class_indices
    ]
    return Ranker.fit_pairs(features, np.column_stack(pair_indices))


def threshold_at_quantile(rated_docs: DataFrame, quantile: float) -> QualityThreshold:
    """Return the threshold that rejects the lowest ``quantile`` of rows by ``strength``. Ties at it are accepted."""
    thresholds, quantiles, _ = _get_candidate_thresholds(
        rated_docs.selectExpr("strength", "int(NULL) AS quality")
    )
    index = np.searchsorted(quantiles, quantile, "right") - 1
    return QualityThreshold(float(thresholds[index]), float(quantiles[index]))


def fit_threshold_from_labels(
    rated_docs: DataFrame, labels: DataFrame
) -> QualityThreshold:
    """Return the threshold over all rows (``doc_id``, ``strength``) that misclassifies the fewest ``labels``.

    Ties go to the candidate closest to the midpoint of their range. If either class is missing, nothing is rejected.
    """
    thresholds, quantiles, errors = _get_candidate_thresholds(
        rated_docs.select("doc_id", "strength").join(
            _clean_labels(labels), "doc_id", "left"
        )
    )
    best_indices = np.flatnonzero(errors == errors.min())
    index = (
        best_indices[
            np.abs(
                thresholds[best_indices] - thresholds[best_indices[[0, -1]]].mean()
            ).argmin()
        ]
        if errors[0] and errors[-1]
        else 0
    )
    return QualityThreshold(float(thresholds[index]), float(quantiles[index]))


def filter_by_quality(docs: DataFrame, ranker: Ranker, labels: DataFrame) -> DataFrame:
    """Return the rows, unchanged, that meet the threshold from :func:`fit_threshold_from_labels`.

    Every text is rated once. Only those that match a fixed-size bitmap of rejected texts are rated a second time,
    to recover false positives.
    """
    keyed_rows = docs.selectExpr("struct(*) AS row", "xxhash64(text) AS text_key")
    rated_docs = store(
        keyed_rows.select(
            "row.doc_id", "text_key", ranker.strength("row.text").alias("strength")
        ),
        "strengths",
    )
    threshold = fit_threshold_from_labels(rated_docs, labels)
    rejected_bitmap = build_key_bitmap(
        rated_docs.filter(~threshold.accepts(F.col("strength"))), "text_key"
    )
    # Materialize first, or Spark would rate all texts again before applying the bitmap filter.
    maybe_rejected = store(
        filter_by_bitmap(keyed_rows, rejected_bitmap, "text_key"), "doubtful"
    )
    false_positives = maybe_rejected.filter(
        threshold.accepts(ranker.strength("row.text"))
    )
    return (
        filter_by_bitmap(keyed_rows, rejected_bitmap, "text_key", how="anti")
        .union(false_positives)
        .select("row.*")
    )


def _get_candidate_thresholds(
    rated_docs: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a threshold per gap between non-empty histogram bins, with its quantile and misclassification count."""
    bin_index = F.floor(F.col("strength") / _STEP).alias("cell")
    counts = aggregate(
        rated_docs,
        [bin_index],
        n="count(*)",
        good="count_if(quality = 1)",
        bad="count_if(quality = 0)",
    )
    histogram = counts.toArrow().sort_by("cell")
    bin_centres = np.concatenate(
        [[-3 * _STRENGTH_LIMIT], (histogram["cell"].to_numpy() + 0.5) * _STEP]
    )
    thresholds = (bin_centres + np.append(bin_centres[1:], 3 * _STRENGTH_LIMIT)) / 2
    thresholds[0] = -_STRENGTH_LIMIT
    cum_rows, cum_positives, cum_negatives = (
        np.append(0, histogram[name].to_numpy().cumsum())
        for name in ("n", "good", "bad")
    )
    return (
        thresholds,
        cum_rows / max(cum_rows[-1], 1),
        cum_positives + cum_negatives[-1] - cum_negatives,
    )


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    label_ranges = aggregate(
        valid_labels, ["doc_id"], quality="int(min(quality))", highest="max(quality)"
    )
    return label_ranges.filter("quality = highest").drop("highest")


def _features_column(text_col: str) -> Column:
    return map_texts(
        text_col,
        lambda texts: pa.array(list(extract_text_features(texts))),
        "array<double>",
    )


def _collect_features(sample: DataFrame, text_col: str) -> np.ndarray:
    return _to_feature_matrix(
        sample.select("draw", _features_column(text_col).alias("features"))
        .toArrow()
        .sort_by("draw")["features"]
    )


def _to_feature_matrix(feature_lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(feature_lists).to_numpy().reshape(-1, NUM_FEATURES)

"""Duplicate and near-duplicate line removal with an exact set-similarity join, using only DataFrame operations.

Each line is represented as the set of its lowercased words. Under a global word ordering, two sets with a Jaccard
similarity of at least ``t`` must share a word in their prefixes (prefix filter). Ordering the rarest words first
keeps the number of candidate pairs small. Candidates must also have similar sizes (length filter), enough words
remaining from the shared one onwards (positional filter) and similar bitmaps before their words are compared.
None of the filters produce false negatives.

A line is removed as soon as one earlier match is found, so the pairs in a large duplicate cluster are never
enumerated. Identical sets are deduplicated to their first line. For hot tokens, the prefix words of a cluster of
similar sets, lines are first compared with only the earliest few, which resolves nearly all of them. The rest are
joined to earlier lines that share two words of a prefix extended by one word. This yields few candidates even when
no word is rare, as in logs and tables.
"""

import re
from dataclasses import dataclass
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.frames import (
    aggregate,
    get_shuffle_partitions,
    repartition_if_small,
    union_all,
)
from tallyworks.operators.joins import (
    HotKeys,
    detect_hot_keys,
    build_key_bitmap,
    prefilter_by_keys,
    salted_join,
    filter_by_bitmap,
)
from tallyworks.scratch import materialize, store
from tallyworks.session import (
    configured,
    rebind_to_session,
    release_native_memory,
    clone_session,
)

_RARITY_BITS = 18
# One byte per bucket keeps the frequency table small enough for the CPU cache.
_LEVEL_BITS = 7
_PARTS_COUNTED_TOGETHER = 8
# A 64-bit bitmap is selective enough for sets up to this size.
_SMALL_SET_SIZE = 64
_CROWD_SIZE = 32
_EARLIEST = 4
# Longer prefixes produce too many word pairs, so they are always joined on single words.
_MAX_PAIRED_PREFIX_LENGTH = 12
_LOCATION_SQL = "struct(doc_id, text_key, line) AS place"
# Sorting is much faster with a numeric leading key than a struct. Wrapping the id in a struct makes it null-safe.
_DOCUMENT_KEYS = ["text_key", "document"]
_OTHER_IS_SMALLER = "(other_size < size OR other_size = size AND other_set_id < set_id)"
_HAS_OTHER_WHITESPACE = " OR ".join(
    f"contains(content, char({code}))" for code in (9, 11, 12, 13)
)
_NORMALIZED_CONTENT_SQL = (
    rf"lower(if({_HAS_OTHER_WHITESPACE}, regexp_replace(content, r'\s', ' '), content))"
)
# The JVM's built-in lowercasing is several times faster than ICU's.
_SESSION_CONF = {"spark.sql.icu.caseMappings.enabled": "false"}
# Fit all word buckets in the hash aggregate's fast first-level map, which is smaller in its columnar layout.
_AGGREGATION_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
}


@dataclass(frozen=True)
class _JaccardBounds:
    """SQL expressions for the Jaccard threshold ``p / q``, using integer arithmetic so boundary cases are exact."""

    p: int
    q: int

    @property
    def probing_prefix(self) -> str:
        """Length of the prefix that is guaranteed to share a word with any matching set."""
        return f"int(size - ({self.p}L * size + {self.q - 1}) DIV {self.q} + 1)"

    @property
    def paired(self) -> str:
        """Whether a set is small enough to be joined on word pairs."""
        return f"{self.q - self.p}L * size < {_MAX_PAIRED_PREFIX_LENGTH * self.q}"

    @property
    def unpaired(self) -> str:
        """Whether a set can match one that is too large for word pairs, or match on a single shared word."""
        return f"({self.q - self.p}L * size >= {_MAX_PAIRED_PREFIX_LENGTH * self.p} OR {self.p}L * size <= {self.q})"

    @property
    def indexed(self) -> str:
        """Whether an entry is in the shorter index prefix, which is sufficient for the smaller set of a pair."""
        return self.suffices("remaining", "size + size")

    @property
    def filters(self) -> str:
        """The combined bitmap, length and positional filters. Each differing bit implies an unshared word."""
        total_size = "size + other_size"
        half_xor = "coalesce(half_bits ^ other_half_bits, 0L)"
        hamming_distance = (
            f"bit_count({half_xor}) + bit_count(bits ^ other_bits ^ {half_xor})"
        )
        return f"""{self.p + self.q}L * ({hamming_distance}) <= {self.q - self.p}L * ({total_size})
            AND {self.q}L * least(size, other_size) >= {self.p}L * greatest(size, other_size)
            AND {self.suffices("least(remaining, other_remaining)", total_size)}"""

    def suffices(self, overlap: str, total_size: str) -> str:
        """Return a SQL predicate that checks whether ``overlap`` shared words meet the threshold."""
        return f"{self.p + self.q}L * {overlap} >= {self.p}L * ({total_size})"


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    report: str | None = None,
    drop_blank: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` that have a Jaccard similarity of at least ``threshold`` to any earlier line.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by position. The earlier line may be
    in the same text and may itself be removed. Words are split on ASCII whitespace. Blank lines are kept, so a null
    or empty text is unchanged, while a text that loses every line becomes empty. Rows with the same id and text are
    treated as one document and get the same result; other rows that share an id are ordered by a hash of their text.

    All columns and rows are preserved, except that ``drop_blank`` drops rows left with no words. If ``report`` is
    set, it names an output column holding the zero-based indices of the removed lines. ``docs`` is scanned several
    times, so it is materialized first if its plan is nondeterministic or performs case conversion.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    bounds = _JaccardBounds(
        *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    if _may_be_nondeterministic(docs):
        docs = _materialize_step(docs, "documents")
    lines = docs.selectExpr("doc_id", "xxhash64(text) AS text_key", "text").selectExpr(
        "doc_id", "text_key", r"posexplode(split(text, '\n')) AS (line, content)"
    )
    word_hashes_sql = (
        f"transform(split({_NORMALIZED_CONTENT_SQL}, ' '), word -> xxhash64(word))"
    )
    distinct_hashes_sql = (
        f"array_except({word_hashes_sql}, array(xxhash64(''))) AS hashes"
    )
    lines = rebind_to_session(clone_session(docs.sparkSession, _SESSION_CONF), lines)
    # Unlike a checkpoint, a cache keeps its lineage, so lost partitions can be recomputed.
    hashed_lines = lines.selectExpr(_LOCATION_SQL, distinct_hashes_sql).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        sets = _materialize_step(
            _build_distinct_word_sets(hashed_lines, bounds), "line-sets"
        )
    finally:
        hashed_lines.unpersist(blocking=True)
    sets, duplicates = (
        rebind_to_session(docs.sparkSession, df)
        for df in (sets, _find_sets_with_earlier_match(sets, lines, bounds))
    )
    return _rewrite_documents(
        docs, sets, duplicates, report, "inner" if drop_blank else "left"
    )


def _materialize_step(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a result and release the native memory used to plan it, which accumulates across large plans."""
    materialized = store(rows, label)
    release_native_memory(rows.sparkSession)
    return materialized


def _may_be_nondeterministic(docs: DataFrame) -> bool:
    """Check whether the rows could differ between scans or under the cloned session's case mapping."""
    plan = docs._jdf.queryExecution().analyzed()
    with configured(
        docs.sparkSession, {"spark.sql.debug.maxToStringFields": str(2**31 - 1)}
    ):
        uses_case_mapping = re.search(
            r"\b(lower|lcase|upper|ucase|initcap)\(|\bilike\b",
            plan.toString(),
            re.IGNORECASE,
        )
    return bool(uses_case_mapping) or not plan.deterministic()


def _build_distinct_word_sets(
    hashed_lines: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Return one row per distinct word set with its first location, size, prefix tokens and parity bitmaps.

    ``bits`` covers all words. Large sets also get ``half_bits``, which covers half of the hash space and effectively
    extends the bitmap to 128 bits.
    """

    def build_parity_sql(num_buckets: int) -> str:
        masks = ", ".join(
            f"shiftleft(1L, {bit})" if bit < 64 else "0L" for bit in range(num_buckets)
        )
        return f"aggregate(hashes, 0L, (bits, h) -> bits ^ array({masks})[h & {num_buckets - 1}L])"

    high_bit_masks = ", ".join(
        f"shiftleft({mask}L, {64 - _LEVEL_BITS})" for mask in range(1 << _LEVEL_BITS)
    )
    # The coalesce makes the array elements non-nullable, so Spark can sort them without boxing.
    rank_sql = f"coalesce(array({high_bit_masks})[frequencies[shiftrightunsigned(h, {64 - _RARITY_BITS})]] ^ h, 0L)"
    signatures = (
        hashed_lines.filter("size(hashes) > 0")
        .withColumn("frequencies", _build_frequency_masks(hashed_lines))
        .selectExpr(
            "place",
            "hashes",
            "size(hashes) AS size",
            f"sort_array(transform(hashes, h -> {rank_sql})) AS ranked",
        )
        .selectExpr(
            "place",
            "xxhash64(ranked) AS digest",
            "size",
            f"{build_parity_sql(64)} AS bits",
            f"if(size > {_SMALL_SET_SIZE}, {build_parity_sql(128)}, NULL) AS half_bits",
            f"transform(slice(ranked, 1, {bounds.probing_prefix} + 1), r -> hash(r)) AS prefix",
        )
    )
    distinct_sets = aggregate(
        signatures,
        ["digest", "size", "bits", "half_bits", "prefix"],
        place="min(place)",
    )
    return distinct_sets.drop("digest").withColumn(
        "set_id", F.monotonically_increasing_id()
    )


def _build_frequency_masks(hashed_lines: DataFrame) -> Column:
    """Build one XOR mask per hash bucket that replaces a hash's highest bits with the bucket's frequency level.

    Hashes are bucketed by their leading bits, and the level is the logarithm of the number of lines containing a
    word in the bucket. Collisions overestimate word frequency, which weakens pruning but never loses a match.
    """
    spark = hashed_lines.sparkSession
    num_levels = 1 << _LEVEL_BITS
    # Limit the partition count: each task emits a count for nearly every bucket, regardless of its input size.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        get_shuffle_partitions(hashed_lines) // _PARTS_COUNTED_TOGETHER,
    )
    word_hashes = (
        hashed_lines.select("hashes")
        .coalesce(num_partitions)
        .selectExpr("explode(hashes) AS h")
    )
    observed_buckets = word_hashes.selectExpr(
        f"int(shiftrightunsigned(h, {64 - _RARITY_BITS})) AS id"
    )
    all_buckets = spark.range(1 << _RARITY_BITS, numPartitions=1).selectExpr("int(id)")
    signed_level_sql = (
        f"least(floor(4 * log2(count(*))), {num_levels - 1}) - {num_levels // 2}"
    )
    bucket_levels = aggregate(
        observed_buckets.union(all_buckets), ["id"], level=signed_level_sql
    )
    mask_sql = (
        f"(level ^ shiftright(id, {_RARITY_BITS - _LEVEL_BITS})) & {num_levels - 1}"
    )
    mask_array_sql = f"transform(sort_array(collect_list(id * {num_levels} + ({mask_sql}))), entry -> tinyint(entry % {num_levels}))"
    with configured(spark, _AGGREGATION_CONF):
        return materialize(
            aggregate(bucket_levels, [], frequencies=mask_array_sql)
        ).scalar()


def _find_sets_with_earlier_match(
    sets: DataFrame, lines: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Return the distinct ``set_id`` and ``place`` of each set with a verified earlier match."""
    probe_prefix_sql = f"slice(prefix, 1, {bounds.probing_prefix})"
    hot_token_bitmap = materialize(
        build_key_bitmap(
            _find_hot_tokens(sets.selectExpr("size", f"{probe_prefix_sql} AS prefix")),
            "token",
        )
    )

    def explode_prefixes(rows: DataFrame, how: str) -> DataFrame:
        exploded = rows.selectExpr(
            "*", f"posexplode({probe_prefix_sql}) AS (position, token)"
        )
        return filter_by_bitmap(
            exploded, hot_token_bitmap, "token", how=how
        ).selectExpr("*", "size - position AS remaining")

    def build_banded_entries(min_match_size: str) -> DataFrame:
        """Emit non-hot entries with a separate token for each power-of-two size band a smaller match could fall in."""
        bands_sql = f"explode(sequence(int(log2({min_match_size} + 0.5D)), int(log2(size + 0.5D)))) AS band"
        banded = explode_prefixes(sets.selectExpr("*", bands_sql), "anti").withColumn(
            "token", F.expr("token ^ band")
        )
        return banded.filter(bounds.suffices("remaining", "size + shiftleft(1, band)"))

    next_tokens_sql = f"if({bounds.paired}, slice(prefix, position + 2, {_MAX_PAIRED_PREFIX_LENGTH}), NULL) AS following"
    hot_entries = _materialize_step(
        explode_prefixes(sets, "semi").selectExpr("* EXCEPT (prefix)", next_tokens_sql),
        "crowds",
    )
    hot_keys = detect_hot_keys(hot_entries, "token")

    earliest = hot_entries.withColumn(
        "rank", F.expr("row_number() OVER (PARTITION BY token ORDER BY place)")
    )
    earliest = _add_other_prefix(earliest.filter(f"rank <= {_EARLIEST}"))
    probes = build_banded_entries(f"size + 1 - {bounds.probing_prefix}")
    index = build_banded_entries("size").filter(bounds.indexed)
    first_pass_pairs = [
        _join_candidate_pairs(
            probes, _add_other_prefix(index), HotKeys(1, {}), _OTHER_IS_SMALLER, bounds
        ),
        _join_candidate_pairs(
            hot_entries, earliest, hot_keys, "other_place < place", bounds
        ),
    ]
    pairs = _materialize_step(union_all(first_pass_pairs).distinct(), "line-pairs")
    candidate_ids = _explode_set_ids(pairs).union(hot_entries.select("set_id"))
    words = _attach_words(
        prefilter_by_keys(sets, candidate_ids, "set_id").select(
            "set_id", "place", "size"
        ),
        lines,
    )
    duplicates = _find_verified_duplicates(pairs, words, bounds)
    return duplicates.union(
        _verify_candidates(
            _find_unresolved_pairs(hot_entries, duplicates, bounds), words, bounds
        )
    )


def _find_unresolved_pairs(
    hot_entries: DataFrame, duplicates: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Pair each unmatched set that has a hot token with every earlier such set that passes the filters."""
    pending = _materialize_step(
        _build_token_pair_entries(
            repartition_if_small(
                materialize(hot_entries.join(duplicates, "set_id", "anti"))
            ),
            bounds,
        ),
        "pending",
    )
    candidates = _materialize_step(
        prefilter_by_keys(
            _build_token_pair_entries(hot_entries, bounds), pending, "token"
        ),
        "crowds",
    )
    candidate_hot_keys = detect_hot_keys(candidates, "token")
    pending_hot_keys = detect_hot_keys(pending, "token")
    pairs = []
    for later, earlier, size_condition in (
        (pending, candidates.filter(bounds.indexed), _OTHER_IS_SMALLER),
        (pending.filter(bounds.indexed), candidates, f"NOT {_OTHER_IS_SMALLER}"),
    ):
        # For each token, salt whichever side of the join is skewed.
        condition = f"{size_condition} AND other_place < place"
        pairs.append(
            _join_candidate_pairs(
                _add_other_prefix(earlier),
                later.filter(~pending_hot_keys.include("token")),
                candidate_hot_keys,
                condition,
                bounds,
            )
        )
        pairs.append(
            _join_candidate_pairs(
                later.filter(pending_hot_keys.include("token")),
                _add_other_prefix(earlier),
                pending_hot_keys,
                condition,
                bounds,
            )
        )
    return _materialize_step(union_all(pairs).distinct(), "line-pairs")


def _build_token_pair_entries(entries: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Build entries keyed on the first two words a match could share, plus any single-word entries still needed."""
    set_columns = ("set_id", "place", "size", "bits", "half_bits")
    pair_entries = entries.selectExpr(
        "*", "posexplode(following) AS (skipped, second)"
    ).selectExpr(
        *set_columns, "hash(token, second) AS token", "remaining - skipped AS remaining"
    )
    return pair_entries.union(
        entries.filter(bounds.unpaired).select(*set_columns, "token", "remaining")
    )


def _join_candidate_pairs(
    salted: DataFrame,
    replicated: DataFrame,
    hot_keys: HotKeys,
    condition: str,
    bounds: _JaccardBounds,
) -> DataFrame:
    """Join entries on ``token`` and return the set id pairs that pass all filters and satisfy ``condition``."""
    salt_column = "set_id" if "set_id" in salted.columns else "other_set_id"
    join_condition = F.expr(f"{bounds.filters} AND {condition}")
    joined = salted_join(
        salted, replicated, "token", hot_keys, salt_column, "inner", join_condition
    )
    return joined.select("set_id", "other_set_id")


def _find_hot_tokens(sets: DataFrame) -> DataFrame:
    """Return the prefix tokens of sets that share a size and last prefix token with many others, as near-duplicates do."""
    keyed = sets.selectExpr("prefix", "xxhash64(size, element_at(prefix, -1)) AS look")
    large_clusters = keyed.groupBy("look").count().filter(f"count >= {_CROWD_SIZE}")
    return prefilter_by_keys(keyed, large_clusters, "look").selectExpr(
        "explode(prefix) AS token"
    )


def _attach_words(sets: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the normalized text at each ``place`` as ``words``, so near-duplicates are verified on words, not hashes."""
    sets = _materialize_step(sets, "line-places")
    candidate_lines = prefilter_by_keys(
        lines, sets.select("place.text_key"), "text_key"
    ).selectExpr(_LOCATION_SQL, "content")
    join_keys = [*_DOCUMENT_KEYS, "line"]
    joined = (
        _select_line_keys(prefilter_by_keys(candidate_lines, sets, "place"), "content")
        .dropDuplicates(join_keys)
        .join(_select_line_keys(sets, "*"), join_keys)
    )
    return _materialize_step(
        joined.selectExpr(
            "set_id", "place", "size", f"{_NORMALIZED_CONTENT_SQL} AS words"
        ),
        "line-words",
    )


def _find_verified_duplicates(
    pairs: DataFrame, words: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Verify each set against one earlier candidate, falling back to all candidates only if that one does not match."""
    ordered_pairs = _join_pair_sets(pairs, words.select("set_id", "place")).selectExpr(
        "if(other_place < place, set_id, other_set_id) AS set_id",
        "if(other_place < place, other_set_id, set_id) AS other_set_id",
    )
    candidates = _materialize_step(ordered_pairs, "line-pairs")
    first_candidates = _materialize_step(
        aggregate(candidates, ["set_id"], other_set_id="min(other_set_id)"),
        "line-pairs",
    )
    verified = _verify_candidates(first_candidates, words, bounds)
    hot_keys = detect_hot_keys(candidates, "set_id")
    unresolved = salted_join(
        candidates,
        verified.select("set_id"),
        "set_id",
        hot_keys,
        "other_set_id",
        "anti",
    )
    return verified.union(
        _verify_candidates(_materialize_step(unresolved, "line-pairs"), words, bounds)
    )


def _verify_candidates(
    ordered_pairs: DataFrame, words: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Return the distinct ``set_id`` and ``place`` of each set that meets the threshold with an earlier candidate.

    In ``ordered_pairs``, ``set_id`` must be the later set and ``other_set_id`` the earlier one.
    """
    # The appended space adds the empty string to the other set, so it is never counted as an unshared word.
    difference_sql = (
        "array_except(split(words, ' '), split(concat(other_words, ' '), ' '))"
    )
    is_similar = bounds.suffices(
        f"(size - size({difference_sql}))", "size + other_size"
    )
    return _materialize_step(
        _join_pair_sets(ordered_pairs, words)
        .filter(is_similar)
        .select("set_id", "place")
        .distinct(),
        "line-matches",
    )


def _join_pair_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    left_sets = prefilter_by_keys(sets, pairs, "set_id")
    right_sets = prefilter_by_keys(_add_other_prefix(sets), pairs, "other_set_id")
    pairs_with_left = salted_join(
        pairs, left_sets, "set_id", detect_hot_keys(pairs, "set_id"), "other_set_id"
    )
    return salted_join(
        pairs_with_left,
        right_sets,
        "other_set_id",
        detect_hot_keys(pairs, "other_set_id"),
        "set_id",
    )


def _rewrite_documents(
    docs: DataFrame,
    sets: DataFrame,
    duplicates: DataFrame,
    report: str | None,
    how: str,
) -> DataFrame:
    """Rebuild each text, keeping a non-blank line only if it is the first of its set and has no earlier match."""
    line_flags = (
        _select_line_keys(sets, "true AS is_first")
        .union(_select_line_keys(duplicates, "false"))
        .repartition(*_DOCUMENT_KEYS)
    )
    retained_lines_sql = "array_except(collect_list(if(is_first, line, NULL)), collect_list(if(is_first, NULL, line)))"
    retained_lines = aggregate(
        line_flags, _DOCUMENT_KEYS, kept=retained_lines_sql
    ).filter("size(kept) > 0")
    keyed_docs = docs.selectExpr(
        "struct(*) AS row", "xxhash64(text) AS text_key", "struct(doc_id) AS document"
    )
    annotated_docs = (
        keyed_docs.join(retained_lines, _DOCUMENT_KEYS, how)
        .selectExpr(
            "row", "coalesce(kept, array()) AS kept", r"split(row.text, '\n') AS lines"
        )
        .selectExpr("*", "sequence(0, size(lines) - 1) AS numbers")
        .selectExpr(
            "*",
            r"filter(array_except(numbers, kept), n -> lines[n] RLIKE r'\S') AS removed",
        )
    )
    deduplicated_text_sql = (
        r"array_join(transform(array_except(numbers, removed), n -> lines[n]), '\n')"
    )
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns["text"] = F.expr(
        f"if(size(removed) > 0, {deduplicated_text_sql}, row.text)"
    )
    if report:
        columns[report] = F.expr("coalesce(removed, array())")
    return annotated_docs.select(
        *(column.alias(name) for name, column in columns.items())
    )


def _select_line_keys(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.selectExpr(
        "place.text_key", "struct(place.doc_id) AS document", "place.line", *columns
    )


def _explode_set_ids(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(set_id, other_set_id)) AS set_id")


def _add_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(
        *(name if name == "token" else f"other_{name}" for name in rows.columns)
    )

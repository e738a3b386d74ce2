"""Near-duplicate document detection using SimHash and meet-in-the-middle ball hashing.

Two fingerprints within Hamming distance ``r`` share a variant halfway between them. Each distinct fingerprint
therefore emits all its variants within half that distance, and only fingerprints that collide on a variant are
compared. Bucket size is bounded by the size of the Hamming ball, regardless of the size of the corpus.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyworks.frames import aggregate
from tallyworks.llm.tasks import map_texts
from tallyworks.operators.components import connected_components
from tallyworks.operators.joins import (
    detect_hot_keys,
    build_key_bitmap,
    salted_join,
    filter_by_bitmap,
)
from tallyworks.scratch import store

HASH_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash as a signed long. A bit is set if over half of the shingles' XXH64 hashes have it set.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Duplicate shingles count each time. A text
    shorter than ``shingle_words`` words forms a single shingle, and a null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        majority_bits = [
            _compute_majority_bits(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.packbits(majority_bits).view(np.int64))

    return map_texts(text, compute_fingerprints, "long")


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return edges ``(id, other_id)`` that connect any two rows (``id``, ``fingerprint``) within ``max_distance``.

    Fingerprints that collide on a variant are linked to a single anchor rather than to each other. The anchor is the
    smallest fingerprint within ``max_distance // 2`` bits of the variant. This yields the same connected components
    with far fewer edges.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_bits in range(outer_radius + 1)
        for bits in combinations(range(64), num_bits)
    ]
    masks_col = F.from_json(
        F.lit(str(np.array(flip_masks, np.uint64).view(np.int64).tolist())),
        "array<long>",
    )
    variants = distinct_fingerprints.select(
        "fingerprint", F.explode(masks_col).alias("flip")
    ).selectExpr("fingerprint ^ flip AS variant", "flip")
    anchor_expr = f"min(if(bit_count(flip) <= {inner_radius:d}, variant ^ flip, NULL)) OVER (PARTITION BY variant)"
    collisions = variants.selectExpr(
        "variant ^ flip AS fingerprint", f"{anchor_expr} AS anchor"
    )
    candidate_pairs = collisions.filter("fingerprint != anchor").distinct()
    verified_pairs = candidate_pairs.filter(
        f"bit_count(fingerprint ^ anchor) <= {max_distance:d}"
    )
    anchors = distinct_fingerprints.selectExpr(
        "fingerprint AS anchor", "id AS other_id"
    )
    return (
        verified_pairs.join(distinct_fingerprints, "fingerprint")
        .join(anchors, "anchor")
        .select("id", "other_id")
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are linked, and links are transitive. Blank texts are
    grouped like any others. Rows with duplicate ids are all retained, and components with the same smallest id are
    merged. A row with a null id creates no links and has a null component. Other columns are ignored.
    """
    fingerprints = store(
        docs.select(
            "doc_id", simhash_fingerprint("text", shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    distinct_fingerprints = store(
        aggregate(fingerprints.dropna(), ["fingerprint"], id="min(doc_id)"),
        "fingerprint-classes",
    )
    components = connected_components(
        link_similar_fingerprints(distinct_fingerprints, max_distance)
    )
    fingerprint_roots = distinct_fingerprints.join(
        components, F.expr("id = node"), "left"
    ).selectExpr("fingerprint", "coalesce(root, id) AS root")
    doc_roots = salted_join(
        fingerprints,
        fingerprint_roots,
        "fingerprint",
        detect_hot_keys(fingerprints, "fingerprint"),
        "doc_id",
        "left",
    )
    return doc_roots.selectExpr(
        "doc_id", "fingerprint", "if(doc_id IS NULL, NULL, root) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, unchanged, per near-duplicate group: the one with the smallest id, breaking ties by smallest text.

    Rows with a null id cannot be identified and are dropped. Texts are only shuffled if their id matches a fixed-size
    bitmap of the ids that are repeated or are not the smallest in their group.
    """
    groups = store(
        group_near_duplicates(docs, shingle_words, max_distance).dropna(), "groups"
    )
    keep_flags = aggregate(
        groups, ["doc_id"], stays="count(*) = 1 AND max(component_id) = doc_id"
    )
    duplicate_bitmap = build_key_bitmap(keep_flags.filter("NOT stays"), "doc_id")
    keyed_rows = docs.selectExpr("doc_id", "struct(*) AS row").filter(
        "doc_id IS NOT NULL"
    )
    representatives = filter_by_bitmap(keyed_rows, duplicate_bitmap, "doc_id").join(
        groups.filter("doc_id = component_id"), "doc_id", "semi"
    )
    ranked = representatives.withColumn(
        "copy", F.expr("row_number() OVER (PARTITION BY doc_id ORDER BY row.text)")
    )
    passthrough_rows = filter_by_bitmap(
        keyed_rows, duplicate_bitmap, "doc_id", how="anti"
    )
    return passthrough_rows.union(ranked.filter("copy = 1").drop("copy")).select(
        "row.*"
    )


def _compute_majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return 2 * bit_counts > num_shingles

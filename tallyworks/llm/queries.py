"""Queries that apply each corpus operator to the full ``documents``, ``embeddings`` or ``pages`` table of a directory.

Trained operators hold out a fixed fold of the documents, so their results show how well they generalize.
Token ids are reported as checksums; call the operators directly to get the ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.frames import repartition_if_small
from tallyworks.llm import (
    language_id,
    language_model,
    line_dedup,
    packing,
    quality,
    simhash,
    streaming_bpe,
    warc,
)
from tallyworks.llm.periodic_runs import longest_run, find_periodic_runs
from tallyworks.llm.projection_forest import nearest_neighbours
from tallyworks.llm.spelling import count_words, group_variants
from tallyworks.llm.threshold_search import top_inner_products
from tallyworks.llm.token_store import read_documents, write_token_store
from tallyworks.scratch import new_scratch_path, store
from tallyworks.sources.warehouse import read_table

SEQUENCE_TOKENS = 2048
SEQUENCE_END_ID = 0
STORE_END_ID = 2


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of a row's ``doc_id``, cast to string, equals ``fold`` modulo ``num_folds``."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's predicted language and score, training on three quarters of the documents."""
    docs = _read_documents(spark, corpus_dir)
    held_out = in_fold(2, 4)
    prediction = language_id.fit_language_profiles(docs.filter(~held_out)).identify(
        "text"
    )
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def stored_token_checksums(
    spark: SparkSession, corpus_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read them back, and return each one's offset, length and checksum."""
    store_dir = store_dir or new_scratch_path(spark, "token-store")
    write_token_store(
        read_table(spark, corpus_dir, "documents"), store_dir, STORE_END_ID
    )
    stored_docs = read_documents(spark, store_dir)
    return stored_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score and whether it is accepted, training on four fifths of the labels."""
    docs = _read_documents(spark, corpus_dir)
    held_out = in_fold(0, 5)
    labels = read_table(spark, corpus_dir, "labels").filter(~held_out)
    rated_docs = store(
        quality.fit_ranker_from_labels(docs, labels).rate(docs), "strengths"
    )
    threshold = quality.fit_threshold_from_labels(rated_docs, labels)
    return rated_docs.select(
        "doc_id",
        held_out.alias("held_out"),
        threshold.score(F.col("strength")).alias("score"),
        threshold.accepts(F.col("strength")).cast("int").alias("predicted"),
        F.lit(threshold.quantile).alias("cut_quantile"),
    )


def exact_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top ten neighbours by quantized inner product for every hundredth vector."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return top_inner_products(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10, scale=1024
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document, and report the removed line numbers."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    deduplicated = line_dedup.remove_similar_lines(
        docs, threshold=0.8, report="removed_lines"
    )
    return deduplicated.withColumn("n_removed", F.size("removed_lines"))


def approximate_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return five approximate cosine nearest neighbours for every fiftieth vector, using the projection forest."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def document_likelihoods(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log probability under the count-based and neural models, training on six of 7 folds."""
    return language_model.score_documents(
        _read_documents(spark, corpus_dir), held_out=in_fold(2, 7)
    )


def token_round_trips(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    round_trips = _read_documents(spark, corpus_dir).select(
        "doc_id", streaming_bpe.encode_and_decode("text").alias("coded")
    )
    return round_trips.selectExpr(
        "doc_id",
        "length(coded.ids) DIV 4 AS n_tokens",
        "sha2(coded.ids, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 2."""
    groups = simhash.group_near_duplicates(
        _read_documents(spark, corpus_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack document pieces into sequences, and return each piece's sequence, offset and token id checksum."""
    pieces = packing.tokenize_and_split(
        _read_documents(spark, corpus_dir), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    return packing.pack_pieces(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), SEQUENCE_TOKENS
    )


def archive_round_trip(
    spark: SparkSession, corpus_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and summarize each record's payload and type."""
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    warc.archive_pages(
        repartition_if_small(read_table(spark, corpus_dir, "pages")),
        archive_dir,
        revisit_bytes=1000,
    )
    return warc.summarize_archived_pages(warc.read_chunks(spark, archive_dir)).drop(
        "url"
    )


def repetition_report(docs: DataFrame) -> DataFrame:
    """Summarize each document's periodic runs of 12+ words: count, longest, and digests of runs and collapsed text."""
    doc_runs = docs.select(
        "doc_id", find_periodic_runs("text", min_length=12).alias("found")
    )
    run_lines_expr = r"transform(found.runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return doc_runs.withColumn("longest", longest_run("found.runs")).selectExpr(
        "doc_id",
        "bigint(size(found.runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
        "sha2(found.collapsed, 256) AS collapsed_sha256",
    )


def spelling_report(occurrences: DataFrame) -> DataFrame:
    """Return the preferred form and root of each ``word`` with at least five code points and three occurrences."""
    return group_variants(
        count_words(occurrences, min_length=5, min_count=3), dominance=2
    )


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, corpus_dir, "documents"))

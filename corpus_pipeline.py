"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns. ``corpus_dir``
contains the Parquet tables ``documents`` and ``labels``. See the operators in ``tallyworks.llm`` for how nulls, ties
and duplicate rows are handled. Texts are never truncated, and an empty input produces an empty output. Extra columns
may have any name: the filter stages pass them through unchanged, and packing ignores them.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks import build_session
from tallyworks.frames import repartition_if_small
from tallyworks.llm import language_id, line_dedup, packing, quality, simhash
from tallyworks.llm.queries import SEQUENCE_END_ID, SEQUENCE_TOKENS
from tallyworks.scratch import store
from tallyworks.sources.warehouse import read_table

logger = logging.getLogger(__name__)

# Cosine similarity between profiles of unrelated texts is around 0, with a standard deviation of about 0.02.
MIN_LANGUAGE_SCORE = 0.05


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Fit language profiles from ``lang`` and drop texts that are null, have no letters or match no profile.

    If there is no training data because ``lang`` is missing or all null, log a warning and keep all rows.
    """
    docs = repartition_if_small(docs)
    if (
        "lang" in docs.columns
        and (profiles := language_id.fit_language_profiles(docs)).languages
    ):
        return language_id.filter_by_language_score(docs, profiles, MIN_LANGUAGE_SCORE)
    logger.warning(
        "No document with letters has a lang, so none is dropped for its language"
    )
    return docs


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Train a quality ranker on the labelled documents and drop rows below the quantile that best fits the labels.

    All rows are kept unless the labels include both good and bad documents.
    """
    labels_df = read_table(spark, corpus_dir, "labels")
    return quality.filter_by_quality(
        docs, quality.fit_ranker_from_labels(docs, labels_df), labels_df
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line, and drop documents with no words left.

    The ``n_chars`` column is recomputed if present.
    """
    deduped = line_dedup.remove_similar_lines(docs, threshold=0.8, drop_blank=True)
    return deduped.withColumns(
        {
            name: F.length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each group. Rows with a null id are dropped."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a packed sequence."""
    chunks_df = packing.tokenize_and_split(docs, SEQUENCE_TOKENS, SEQUENCE_END_ID)
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, corpus_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, corpus_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir", help="a new folder for the sequences, as Parquet")
    options = parser.parse_args()
    packed = run(build_session("corpus pipeline"), options.corpus_dir)
    packing.assemble_sequences(packed).write.parquet(options.output_dir)

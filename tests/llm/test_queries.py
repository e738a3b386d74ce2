"""Test the built-in corpus queries and pipeline on the sample corpus and synthetic edge cases."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyworks.llm import queries, queries_sql
from tallyworks.llm.tokenizing import ids_to_bytes
from tests.llm.corpora import (
    make_documents_df,
    library_ids,
    library_tokenizer,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    run_sql,
    collect_tuples,
)


def get_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_language_detection_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(run_sql(sample_dir, "SELECT doc_id, lang FROM documents")[1])
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: get_fold(doc_id, 4) == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_quality_prediction_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(run_sql(sample_dir, "SELECT doc_id, quality FROM labels")[1])
    predictions = queries.document_quality(spark, sample_dir).collect()
    assert all(
        (row.held_out, row.predicted)
        == (get_fold(row.doc_id, 5) == 0, row.score >= 0.3)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in predictions
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.97
    )


def test_exact_neighbours_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_neighbours(spark, sample_dir),
        sample_dir,
        queries_sql.EXACT_NEIGHBOURS_SQL,
    )


def test_token_checksums_and_fingerprints(spark, tmp_path):
    make_documents_df(spark, [(1, None), (2, "Hello, world")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    data_dir = str(tmp_path)
    ids = library_ids("Hello, world")
    digests = [
        hashlib.sha256(data).hexdigest()
        for data in (ids_to_bytes(ids), library_tokenizer().decode(ids).encode())
    ]
    assert collect_tuples(queries.token_round_trips(spark, data_dir))[1] == (
        2,
        3,
        *digests,
    )
    assert collect_tuples(queries.stored_token_checksums(spark, data_dir))[1] == (
        2,
        1,
        4,
        zlib.crc32(ids_to_bytes([*ids, 2])),
    )
    packed = collect_tuples(
        queries.packed_pieces(spark, data_dir),
        "doc_id",
        "length",
        "ids_crc32",
        "offset",
        "gap",
    )
    assert packed == [
        (1, 1, zlib.crc32(ids_to_bytes([0])), 4, 0),
        (2, 4, zlib.crc32(ids_to_bytes([*ids, 0])), 0, 0),
    ]
    assert collect_tuples(queries.near_duplicate_documents(spark, data_dir))[0] == (
        1,
        "0" * 16,
        1,
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write 40 clean documents, 10 synthetic low-quality documents, and one targeting each remaining filter."""
    rng = random.Random(14)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [f"{generate_text(rng, 40)}\n{generate_text(rng, 30)}" for _ in range(50)]
    texts[40:] = [text.upper().replace(" ", "!! ") for text in texts[40:]]
    texts += ["12345", texts[0], texts[1].replace("\n", " ")]
    make_documents_df(
        spark, [(*row, "aa") for row in enumerate(texts)], "lang"
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(0, 50, 2)]
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_packs_only_clean_documents_without_splitting(spark, corpus_dir):
    clean_rows = collect_tuples(
        spark.read.parquet(f"{corpus_dir}/documents.parquet").filter("doc_id < 40"),
        "doc_id",
        "text",
    )
    packed = collect_tuples(corpus_pipeline.run(spark, corpus_dir), "doc_id", "ids")
    assert packed == [
        (doc_id, ids_to_bytes([*library_ids(text), 0])) for doc_id, text in clean_rows
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, name, stage, rows
):
    docs = make_documents_df(
        spark,
        [(*row, "aa" if index % 2 else None) for index, row in enumerate(rows)],
        "lang",
    )
    result_df = stage(spark, docs, corpus_dir)
    output_ids = {row.doc_id for row in result_df.collect()}
    assert output_ids <= {doc_id for doc_id, _ in rows} and bool(output_ids) == bool(
        rows
    )
    assert result_df.columns == docs.columns or name == corpus_pipeline.STAGES[-1][0]


def test_each_stage_retains_expected_edge_case_rows(spark, corpus_dir):
    rows = make_edge_case_rows()
    docs, (duplicate_row, same_id_row, null_id_row) = (
        make_documents_df(spark, [(*row, "aa") for row in rows], "lang"),
        rows[-3:],
    )

    def run_stage(stage, df=docs):
        return stage(spark, df, corpus_dir).select("doc_id", "text").collect()

    assert_same_rows(run_stage(corpus_pipeline.keep_good_quality), rows)
    assert_same_rows(
        run_stage(corpus_pipeline.remove_repeated_lines),
        [row for row in rows if split_words(row[1])],
    )
    assert_same_rows(
        run_stage(corpus_pipeline.keep_one_of_each_group),
        [rows[0], *rows[3:-4], min(duplicate_row, same_id_row)],
    )
    non_alpha_or_prose_df = docs.filter("doc_id IS NULL OR doc_id NOT BETWEEN 1 AND 7")
    assert_same_rows(
        run_stage(corpus_pipeline.keep_known_languages, non_alpha_or_prose_df),
        [*rows[-5:-1], null_id_row],
    )
    total_length_df = corpus_pipeline.pack_sequences(spark, docs, corpus_dir).agg(
        F.sum("length")
    )
    assert collect_tuples(total_length_df) == [
        (sum(len(library_ids(text)) + 1 for _, text in rows),)
    ]


def test_language_filter_is_skipped_when_lang_is_missing_or_all_null(
    spark, corpus_dir, caplog
):
    no_lang_df = make_documents_df(spark, make_edge_case_rows())
    for docs in (no_lang_df, no_lang_df.withColumn("lang", F.lit(None).cast("string"))):
        assert collect_tuples(
            corpus_pipeline.keep_known_languages(spark, docs, corpus_dir)
        ) == collect_tuples(docs)
    assert caplog.text.count("none is dropped") == 2


def test_approximate_neighbours_recall_at_5_for_every_fiftieth_vector(
    spark, sample_dir
):
    ids, embeddings = map(
        np.array,
        zip(*run_sql(sample_dir, "SELECT vec_id, embedding FROM embeddings")[1]),
    )
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(len(ids))
    expected = {
        (ids[i], vec_id)
        for i in np.flatnonzero(ids % 50 == 0)
        for vec_id in ids[np.argsort(-similarities[i])[:5]]
    }
    actual = collect_tuples(
        queries.approximate_neighbours(spark, sample_dir), "query_id", "vec_id"
    )
    assert [query_id for query_id, _ in actual] == sorted(
        query_id for query_id, _ in expected
    )
    assert len(expected & set(actual)) >= 0.9 * len(expected)


def test_language_model_held_out_fold_and_line_deduplication_threshold(spark, tmp_path):
    rows = [(doc_id, f"a b c d\na b c d e\na b c x{doc_id}") for doc_id in range(30)]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    held_out = [get_fold(doc_id, 7) == 2 for doc_id, _ in rows]
    scored = collect_tuples(
        queries.document_likelihoods(spark, str(tmp_path)),
        "doc_id",
        "held_out",
        "train_tokens",
    )
    assert scored == [
        (doc_id, is_held_out, 14 * held_out.count(False))
        for doc_id, is_held_out in enumerate(held_out)
    ]
    removed = collect_tuples(
        queries.deduplicated_lines(spark, str(tmp_path)), "doc_id", "removed_lines"
    )
    assert removed == [(0, [1]), *((doc_id, [0, 1]) for doc_id in range(1, 30))]

"""Test WARC round trips of synthetic pages, format compliance, corruption handling and memory bounds."""

import gzip
import hashlib
import tracemalloc
import zlib
from collections import defaultdict

import pytest
from pyspark.errors import PythonException

from tallyworks.llm import queries, queries_sql, warc
from tests.support import assert_matches_sql, make_df, collect_tuples

BIG = "<p>größer</p>" * 900
EDGE = "é" * 500
SMALL = "x" * 999
# Synthetic payload that mimics the boundary between two WARC records.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", BIG)
        for page_id in (1, 9, 4, 4, None)
    ),
    (10, "http://example.org/a\r\nWARC-Type: revisit", EDGE),
    (11, None, EDGE),
    (12, "", SMALL),
    (13, "http://example.org/ü", SMALL),
    (14, None, None),
    (15, "http://example.org/empty", ""),
    (16, "http://example.org/decoy", FAKE_WARC_HEADER),
    (17, "http://example.org/long", "long page " * 300_000),
]
REFERS_TO = {1: 9, 4: 9, None: 9, 10: 11}


def make_pages_df(spark, rows):
    conflicting_cols = (
        f"'extra' AS {name}"
        for name in ("payload", "size", "chunk", "original", "identity")
    )
    return (
        make_df(spark, "page_id bigint, url string, html string", rows)
        .repartition(3)
        .selectExpr("*", *conflicting_cols)
    )


def reassemble_payloads(chunks_df):
    payloads = defaultdict(bytes)
    for row in sorted(chunks_df.collect(), key=lambda row: row.chunk):
        record_key = (row.record_id, row.archive, row.position)
        payloads[record_key] += row.data
        assert row.payload_bytes == len(payloads[record_key])
        assert row.payload_digest == hashlib.sha1(payloads[record_key]).hexdigest()
    return {record_id: payload for (record_id, *_), payload in payloads.items()}


def make_resource_record(payload, content_length=None):
    header = "WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x>\r\nNote: a\r\n  b\r\nNote: c\r\n"
    header += f"Content-Length: {len(payload) if content_length is None else content_length}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "web archives 100%"
    warc.archive_pages(make_pages_df(spark, PAGES), str(archive_dir), chunk_bytes=1000)
    return archive_dir


def test_pages_round_trip_with_payload_size_and_digest(spark, archives):
    summary_df = warc.summarize_archived_pages(
        warc.read_chunks(spark, str(archives), chunk_bytes=4096)
    )
    expected = [
        (
            page_id,
            len(data),
            hashlib.sha1(data).hexdigest(),
            record_type,
            REFERS_TO.get(page_id),
        )
        for page_id, _, html in PAGES
        for data, record_type in [
            ((html or "").encode(), "revisit" if page_id in REFERS_TO else "response")
        ]
    ]
    assert sorted(collect_tuples(summary_df.drop("url")), key=repr) == sorted(
        expected, key=repr
    )
    urls = dict(collect_tuples(summary_df, "page_id", "url"))
    assert (urls[10], urls[11]) == (
        "http://example.org/a%0D%0AWARC-Type: revisit",
        "about:blank",
    )


def test_chunks_respect_size_limit_and_reassemble_with_running_digests(spark, archives):
    chunks_df = warc.read_chunks(spark, str(archives), chunk_bytes=100_000)
    assert chunks_df.filter("length(data) > 100000").isEmpty()
    assert set(reassemble_payloads(chunks_df).values()) == {
        (html or "").encode() for *_, html in PAGES
    }


def test_each_record_is_a_gzip_member_with_correct_content_length(archives):
    record_count = 0
    for file in archives.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header_bytes, _, block = decompressor.decompress(remaining).partition(
                b"\r\n\r\n"
            )
            version, *fields = header_bytes.decode().split("\r\n")
            headers = dict(field.split(": ", 1) for field in fields)
            assert (
                version == "WARC/1.1"
                and {"WARC-Type", "WARC-Record-ID", "WARC-Date"} <= headers.keys()
            )
            assert (
                block.startswith(b"HTTP/1.1 200")
                and block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
            )
            record_count = record_count + 1
            remaining = decompressor.unused_data
    assert record_count == len(PAGES)


def test_write_archives_reassembles_shuffled_chunks_and_detects_missing_chunk(
    spark, archives, tmp_path
):
    chunks_df = warc.read_chunks(spark, str(archives), chunk_bytes=100_000)
    warc.write_archives(chunks_df.repartition(5, "chunk"), f"{tmp_path}/copy")
    assert reassemble_payloads(
        warc.read_chunks(spark, f"{tmp_path}/copy")
    ) == reassemble_payloads(chunks_df)
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks_df, f"{tmp_path}/copy")
    with pytest.raises(PythonException, match="do not add up"):
        warc.write_archives(chunks_df.filter("chunk != 3"), f"{tmp_path}/holed")


def test_reads_external_archive_with_folded_and_repeated_headers(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(make_resource_record(b"\xff\x00abc") * 2)
    rows = warc.read_chunks(spark, str(tmp_path), chunk_bytes=3).collect()
    assert [(row.position, row.data, row.is_last) for row in rows] == [
        (position, *chunk)
        for position in (0, 1)
        for chunk in ((b"\xff\x00a", False), (b"bc", True))
    ]
    assert rows[0].headers["note"] == "a b, c"


# Deliberately malformed archives.
@pytest.mark.parametrize(
    "content",
    [
        make_resource_record(b"abc")[:-6],
        make_resource_record(b"abc", 2),
        make_resource_record(b"", -1),
        b"<html>",
    ],
)
def test_malformed_archive_raises_value_error(tmp_path, content):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(ValueError, match="record"):
        list(warc._read_archive(f"file:{tmp_path}/bad.warc", 1024))


def test_reads_oversized_record_with_bounded_memory(tmp_path):
    (tmp_path / "big.warc.gz").write_bytes(
        gzip.compress(make_resource_record(bytes(64 << 20)), 1)
    )
    tracemalloc.start()
    payload_bytes = max(
        row["payload_bytes"]
        for row in warc._read_archive(f"file:{tmp_path}/big.warc.gz", 1 << 18)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert payload_bytes == 64 << 20 and peak_bytes < 4 << 20


def test_handles_empty_input(spark, tmp_path):
    warc.archive_pages(make_pages_df(spark, []), f"{tmp_path}/none")
    assert (
        warc.summarize_archived_pages(
            warc.read_chunks(spark, f"{tmp_path}/none")
        ).collect()
        == []
    )


def test_archive_round_trip_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.archive_round_trip(spark, sample_dir),
        sample_dir,
        queries_sql.ARCHIVE_ROUND_TRIP_SQL,
    )

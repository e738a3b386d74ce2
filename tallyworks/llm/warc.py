"""Read and write web archives (WARC 1.1, ISO 28500) as a table of chunks, so no record has to fit in memory.

A record has one ``record_id, chunk, data`` row per payload chunk, numbered from 0; an empty payload is a single empty
chunk. Chunk 0 also carries the record's WARC ``headers`` and the ``http_head`` that precedes the payload of an HTTP
message. Reads and writes are both streamed one chunk at a time, with the SHA-1 computed incrementally.

Tasks open archives directly through PyArrow, so the folder must be on a shared mount, HDFS or an object store.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime
from functools import partial
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.frames import aggregate, union_all
from tallyworks.operators.joins import (
    detect_hot_keys,
    build_key_bitmap,
    prefilter_by_keys,
    salted_join,
    filter_by_bitmap,
)
from tallyworks.scratch import materialize, store
from tallyworks.shipping import ship_library
from tallyworks.sources.filesystem import FileSystemPath

CHUNK_BYTES = 1 << 20
_CHUNK_SCHEMA = """
    archive string, position bigint, record_id string, chunk int, headers map<string, string>, http_head binary,
    data binary, payload_bytes bigint, payload_digest string, is_last boolean"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_END_OF_RECORD = b"\r\n\r\n"
_MAX_HEAD_BYTES = 16 << 20
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4096
_GZIP_LEVEL = 4


def archive_pages(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    captured_at: datetime = datetime(1970, 1, 1),
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row to a new folder; other columns are ignored.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least ``revisit_bytes``
    are deduplicated: the page with the largest id (nulls sort lowest) becomes the ``response`` and the others become
    ``revisit`` records. Exact duplicate rows are written again with the same record id; other ties are broken by the
    larger record id. A null URL becomes ``about:blank``, and ``captured_at`` is in UTC. The page id is stored in the
    ``WARC-Page-ID`` header.

    Duplicates are detected by digest. A fixed-size bitmap of the revisits lets most payloads be written without
    a shuffle.
    """
    hashed_df = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).selectExpr(
        "*",
        "bigint(length(payload)) AS size",
        "sha1(payload) AS digest",
        # SHA-1 collisions can be forged, so duplicate payloads must also match on an independent hash.
        "struct(digest, size, xxhash64(payload) AS second_hash) AS content",
        "md5(to_json(struct(page_id, url, content))) AS identity",
    )
    revisits = _find_revisits(
        hashed_df.where(F.col("size") >= revisit_bytes).drop("payload")
    )
    bitmap = materialize(build_key_bitmap(revisits, "identity"))
    record_dfs = [hashed_df]
    if not bitmap.isEmpty():
        candidates = filter_by_bitmap(hashed_df, bitmap, "identity")
        false_positives = candidates.join(
            revisits.select("identity").distinct(), "identity", "anti"
        )
        record_dfs = [
            filter_by_bitmap(hashed_df, bitmap, "identity", how="anti"),
            false_positives,
            revisits,
        ]
    write_archives(
        union_all(
            _build_page_chunks(df, captured_at, chunk_bytes) for df in record_dfs
        ),
        folder,
        in_order=True,
    )


def write_archives(chunks: DataFrame, folder: str, in_order: bool = False) -> None:
    """Write a chunk table to a new folder, with one ``.warc.gz`` file per partition and one gzip member per record.

    Unless ``in_order`` is set, chunks are first repartitioned by ``record_id``, deduplicated and sorted.
    The job fails if a record's chunks do not match its declared length and SHA-1. Each file is written to a temporary
    path and renamed once complete, and a retried task overwrites its own file.
    """
    spark = chunks.sparkSession
    chunks = chunks.select("record_id", "chunk", "headers", "http_head", "data")
    output_path = FileSystemPath(spark, folder)
    if output_path.exists():
        raise FileExistsError(f"{folder} already exists")
    if not in_order:
        deduplicated_df = chunks.repartition("record_id").dropDuplicates(
            ["record_id", "chunk"]
        )
        chunks = deduplicated_df.sortWithinPartitions("record_id", "chunk")
    ship_library(spark)
    written_files = chunks.mapInArrow(
        partial(_write_partition, folder=output_path.address()), "archive string"
    )
    written_files.write.format("noop").mode("append").save()
    output_path.create_marker("_SUCCESS")


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a plain or gzipped archive, or all archives under a folder, into a chunk table.

    Each file is streamed by a single task. Header names are lower-cased, and the values of repeated headers are joined
    with commas. Every row includes its ``archive`` and the record's ``position`` in it. ``payload_bytes`` and
    ``payload_digest`` (hex SHA-1) are cumulative, so they cover the full payload where ``is_last`` is true.
    A corrupt or truncated archive fails the job.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk must hold at least one byte")
    ship_library(spark)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path")
    )
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))
    return files.mapInArrow(
        partial(_read_partition, chunk_bytes=chunk_bytes, schema=schema), _CHUNK_SCHEMA
    )


def summarize_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` for each response or revisit.

    Size and digest are the values computed on read. A revisit takes both, along with the ``refers_to`` page id, from
    the response it references; all three are null if that response is missing from ``chunks``.
    """
    header_by_column = {
        "record_type": "type",
        "page_id": "page-id",
        "url": "target-uri",
        "original": "refers-to",
    }
    agg_exprs = {
        name: f"max(headers['warc-{header}'])"
        for name, header in header_by_column.items()
    }
    agg_exprs |= {
        name: f"max(if(is_last, {name}, NULL))"
        for name in ("payload_bytes", "payload_digest")
    }
    summaries = aggregate(
        chunks.where("chunk = 0 OR is_last"),
        ["archive", "position", "record_id"],
        **agg_exprs,
    )
    records = store(
        summaries.withColumn("page_id", F.col("page_id").try_cast("bigint")).drop(
            "archive"
        ),
        "records",
    )

    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    originals = responses.selectExpr(
        "record_id AS original",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    originals = prefilter_by_keys(originals, revisits, "original").dropDuplicates(
        ["original"]
    )
    revisits = revisits.drop("payload_bytes", "payload_digest")
    resolved = salted_join(
        revisits,
        originals,
        "original",
        detect_hot_keys(revisits, "original"),
        "position",
        "left",
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )
    return union_all([resolved, responses]).select(*columns)


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return pages that duplicate another page's content, with the canonical page in ``original``."""
    pages = store(pages, "page-digests")
    groups = aggregate(
        pages,
        ["content"],
        copies="count(*)",
        original="max(struct(page_id, identity, url))",
    )
    originals = groups.where("copies > 1").drop("copies")
    duplicates = salted_join(
        pages,
        originals,
        "content",
        detect_hot_keys(pages, "content"),
        spread_by="identity",
    )
    return store(duplicates.where("identity != original.identity"), "revisits")


def _build_page_chunks(
    pages: DataFrame, captured_at: datetime, chunk_bytes: int
) -> DataFrame:
    """Build chunk rows for responses (with a ``payload`` column) or revisits (with an ``original`` column)."""
    is_revisit = "original" in pages.columns
    warc_date = F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}")
    payload = F.lit(b"") if is_revisit else F.col("payload")
    http_head = F.format_string(_HTTP_HEAD, "size").cast("binary")
    headers = {
        "WARC-Type": F.lit("revisit" if is_revisit else "response"),
        "WARC-Record-ID": _format_uuid_urn("identity"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.coalesce("url", F.lit("about:blank")),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head).cast("bigint") + F.length(payload),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": F.lit(_REVISIT_PROFILE),
            "WARC-Refers-To": _format_uuid_urn("original.identity"),
            "WARC-Refers-To-Target-URI": F.col("original.url"),
            "WARC-Refers-To-Date": warc_date,
        }
    header_map = F.create_map(
        *chain.from_iterable(
            (F.lit(name), value.cast("string")) for name, value in headers.items()
        )
    )
    last_chunk = ((F.greatest(F.length(payload), F.lit(1)) - 1) / chunk_bytes).cast(
        "int"
    )
    is_first = F.col("chunk") == 0
    return pages.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), last_chunk))
    ).select(
        _format_uuid_urn("identity").alias("record_id"),
        "chunk",
        F.when(is_first, header_map).alias("headers"),
        F.when(is_first, http_head).alias("http_head"),
        F.substring(payload, F.col("chunk") * chunk_bytes + 1, chunk_bytes).alias(
            "data"
        ),
    )


def _format_uuid_urn(hex_col: str) -> Column:
    return F.regexp_replace(
        hex_col, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


class _RecordWriter:
    """Streaming writer that compresses a single WARC record into its own gzip member."""

    def __init__(
        self,
        sink: BinaryIO,
        headers: Iterable[tuple[str, str | None]],
        http_head: bytes,
    ) -> None:
        fields = {
            name: _escape_header_value(value)
            for name, value in headers
            if value is not None
        }
        self._declared = {name.lower(): value for name, value in fields.items()}
        self._sink = sink
        self._packer = zlib.compressobj(_GZIP_LEVEL, wbits=31)
        self._digest = hashlib.sha1()
        self._length = len(http_head)
        lines = [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in fields.items()),
            "",
            "",
        ]
        sink.write(self._packer.compress("\r\n".join(lines).encode() + http_head))

    def add(self, data: bytes) -> None:
        self._digest.update(data)
        self._length += len(data)
        self._sink.write(self._packer.compress(data))

    def close(self) -> None:
        if str(self._length) != self._declared.get("content-length"):
            raise ValueError(
                f"The chunks of {self._declared.get('warc-record-id')} do not add up to its length"
            )
        _verify_digest(self._declared, self._digest.digest())
        self._sink.write(self._packer.compress(_END_OF_RECORD) + self._packer.flush())


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.drop_columns("record_id").columns)
    )
    if (first_row := next(rows, None)) is None:
        return
    fs, root = _resolve_path(folder)
    fs.create_dir(root)
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    final_path = f"{root}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as sink:
        writer = None
        for chunk_index, headers, http_head, data in chain([first_row], rows):
            if chunk_index.as_py() == 0:
                if writer:
                    writer.close()
                writer = _RecordWriter(sink, headers.as_py(), http_head.as_py() or b"")
            elif writer is None:
                raise ValueError("A record lacks its first chunk")
            writer.add(data.as_py() or b"")
        writer.close()
    fs.move(temp_path, final_path)
    yield pa.record_batch({"archive": [final_path]})


def _read_partition(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for row in _read_archive(path, chunk_bytes):
            rows.append(row)
            buffered_bytes += len(row["data"]) + len(row.get("http_head", b""))
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_archive(path: str, chunk_bytes: int) -> Iterator[dict]:
    fs, fs_path = _resolve_path(path)
    with io.BufferedReader(
        fs.open_input_stream(fs_path, compression=None), CHUNK_BYTES
    ) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(b"\x1f\x8b") else raw
        )
        for position in count():
            version = stream.readline(_MAX_HEAD_BYTES)
            if not version:
                return
            if not version.startswith(b"WARC/"):
                raise ValueError(
                    f"Record {position} of {path} does not start like a WARC record"
                )
            for row in _read_record(stream, chunk_bytes):
                yield row | {"archive": path, "position": position}


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    headers = _parse_headers(_read_head(stream, _MAX_HEAD_BYTES))
    record_id = headers.get("warc-record-id")
    content_length = headers.get("content-length", "")
    if not content_length.isdecimal():
        raise ValueError(f"The record {record_id} declares no length")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head = (
        _read_head(stream, min(int(content_length), _MAX_HEAD_BYTES))
        if is_http
        else b""
    )
    payload_size = int(content_length) - len(http_head)
    digest = hashlib.sha1()
    for chunk_index, start in enumerate(range(0, max(payload_size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, payload_size)
        data = stream.read(end - start)
        if len(data) < end - start or (
            end == payload_size and stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD
        ):
            raise ValueError(
                f"The record {record_id} does not have its declared length"
            )
        digest.update(data)
        running_stats = {
            "payload_bytes": end,
            "payload_digest": digest.hexdigest(),
            "is_last": end == payload_size,
        }
        header_fields = (
            {"headers": list(headers.items()), "http_head": http_head}
            if chunk_index == 0
            else {}
        )
        yield {
            "record_id": record_id,
            "chunk": chunk_index,
            "data": data,
        } | running_stats | header_fields


def _read_head(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read a header block up to and including the first blank line, capped at ``max_bytes``."""
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)


def _parse_headers(head: bytes) -> dict[str, str]:
    headers: dict[str, str] = {}
    for line in re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace")).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.lower(), value.strip(" \t\r")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _verify_digest(headers: Mapping[str, str], actual: bytes) -> None:
    """Verify the declared SHA-1 (hex or base32), skipping records that do not contain their full payload."""
    algorithm, _, declared = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    is_partial = (
        headers.get("warc-type") == "revisit"
        or {"warc-segment-number", "warc-truncated"} & headers.keys()
    )
    encoded_digests = (actual.hex(), base64.b32encode(actual).decode().lower())
    if algorithm == "sha1" and not is_partial and declared not in encoded_digests:
        raise ValueError(
            f"The chunks of {headers.get('warc-record-id')} do not have its digest"
        )


def _escape_header_value(value: str) -> str:
    return re.sub(r"[\x00-\x1f\x7f]|^ | $", lambda match: quote(match[0]), value)


def _resolve_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))

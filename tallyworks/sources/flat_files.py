"""Read CSV and JSON files as DataFrames of string columns.

Types are not inferred here: the operators detect numeric values, using the same rule for all formats.
A path is either a single file or a directory, read recursively, whose files share a format, layout and columns.
"""

import csv
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tallyworks.frames import aggregate
from tallyworks.functions.quoting import identifier
from tallyworks.scratch import store
from tallyworks.sources.filesystem import FileSystemPath

_FORMAT_BY_SUFFIX = {
    ".csv": "csv",
    ".json": "json",
    ".jsonl": "json",
    ".ndjson": "json",
}
_COMPRESSION_SUFFIXES = (".gz", ".bz2", ".deflate", ".snappy", ".lz4")
_NO_SEPARATOR = "\x01"
# Quotes are escaped by doubling. charToEscapeQuoteEscaping must also be a quote, or NUL characters are dropped.
_CSV_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)
_JSON_ARRAY_START_PATTERN = r"\A[\ufeff\s]*+\["
_MALFORMED_JSON_ERRORS = ("MALFORMED_RECORD", "INVALID_JSON", "Malformed records")
# Appended to a record to detect where the parser ends it. The value is random so it never collides with input data.
_END_SENTINEL = uuid.uuid4().hex


def read_records(spark: SparkSession, path: str, splittable: bool = False) -> DataFrame:
    """Eagerly parse CSV or JSON, detected by file extension, into a scratch table of string columns.

    Raises ``FileNotFoundError`` if there are no input files, and ``ValueError`` if the format is unsupported or
    a file cannot be fully parsed. See :func:`read_csv` for ``splittable``.
    """
    first_file = PurePosixPath(_find_first_file(spark, path).lower())
    suffix = (
        first_file.with_suffix("").suffix
        if first_file.suffix in _COMPRESSION_SUFFIXES
        else first_file.suffix
    )
    if suffix not in _FORMAT_BY_SUFFIX:
        raise ValueError(f"{path} is neither CSV nor JSON")
    if _FORMAT_BY_SUFFIX[suffix] == "csv":
        return read_csv(spark, path, splittable)
    with _translate_parse_errors(
        f"{path} holds something other than JSON objects", *_MALFORMED_JSON_ERRORS
    ):
        return store(read_json(spark, path), "records")


def read_csv(spark: SparkSession, path: str, splittable: bool = False) -> DataFrame:
    """Read CSV with a header, preserving whitespace. Empty or missing fields become empty strings.

    Files with multiline quoted fields cannot be split across tasks. Set ``splittable`` for files without them
    to read each file in parallel. To prevent silent data loss, raises ``ValueError`` on a non-empty field
    beyond the last column, an unclosed quote, or a multiline field in a splittable file.
    """
    _find_first_file(spark, path)
    options = _CSV_QUOTE_OPTIONS | {
        "header": True,
        "multiLine": not splittable,
        "enforceSchema": False,
    }
    columns = [
        identifier(name)
        for name in _create_reader(spark).options(**options).csv(path).columns
    ]
    if not columns:
        raise ValueError(f"{path} has no header")
    if unclosed := _find_files_with_unclosed_quotes(spark, path, splittable).first():
        raise ValueError(
            f"{unclosed.file} has a quote that is not closed"
            + " on its line" * splittable
        )

    corrupt_col = f"raw_{_END_SENTINEL}"
    reader = _create_reader(spark).options(
        **options,
        columnNameOfCorruptRecord=corrupt_col,
        unescapedQuoteHandling="RAISE_ERROR",
    )
    parsed_df = reader.csv(
        path, schema=", ".join(f"{name} string" for name in (*columns, corrupt_col))
    )
    column_exprs = (F.expr(f"coalesce({name}, '') AS {name}") for name in columns)
    with (
        _translate_parse_errors(
            f"{path} has a quote that is not closed at the end of its cell",
            "Unescaped quote",
        ),
        _translate_parse_errors(
            f"The files in {path} have different headers", "CSV header"
        ),
    ):
        records_df = store(
            parsed_df.select(
                *column_exprs,
                _has_extra_fields(corrupt_col, len(columns)).alias(corrupt_col),
            ),
            "records",
        )
    if malformed_count := records_df.filter(corrupt_col).count():
        raise ValueError(
            f"{path} has more cells than columns in {malformed_count} of its records"
        )
    return records_df.drop(corrupt_col)


def read_count_matrix(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Read a CSV count matrix of any width. Return its header and a DataFrame with one ``cells`` array per line."""
    _find_first_file(spark, path)
    lines_df = _create_reader(spark).csv(path, header=True, sep=_NO_SEPARATOR, quote="")
    if not lines_df.columns:
        raise ValueError(f"{path} has no header")
    unquote_expr = """regexp_replace(cell, '^"(.*)"$', '$1')"""
    cells_df = lines_df.toDF("line").selectExpr(
        f"transform(split(line, ','), cell -> {unquote_expr}) AS cells"
    )
    return next(csv.reader(lines_df.columns)), cells_df


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read objects from JSON Lines (an object or array per line) or one array per file. Only JSON Lines is splittable.

    Without a ``schema``, every key becomes a column and all values, including nested ones, are read as strings.
    Spark silently ignores anything after the first value in a line or file, so the layout of all files is validated
    on the executors first. Unsupported layouts and malformed input raise an error instead of being skipped.
    """
    _find_first_file(spark, path)
    error_message = f"{path} holds something other than JSON objects on lines of their own or in one array per file"
    lines_df = _read_lines(spark, path).filter(r"value RLIKE r'\S'")
    text = F.col("value")
    is_flat_object = text.rlike(r"\A\{[^}]*+\}\z")
    is_multiline = (
        lines_df.filter(~(is_flat_object | _is_single_json_value(text))).count() > 0
    )
    if is_multiline:
        # Check line by line first to avoid loading a large JSON Lines file as a single string.
        files_df = lines_df.groupBy("file").agg(
            F.bool_or(text.rlike(_JSON_ARRAY_START_PATTERN)).alias("has_array")
        )
        if (
            files_df.filter("NOT has_array").first()
            or read_json_arrays(spark, path).filter("items IS NULL").first()
        ):
            raise ValueError(error_message)
    reader = _create_reader(spark).options(multiLine=is_multiline, mode="FAILFAST")
    if schema is None:
        with _translate_parse_errors(error_message, *_MALFORMED_JSON_ERRORS):
            columns = reader.json(path, primitivesAsString=True).columns
        if not columns:
            raise ValueError(f"{path} holds no records")
        schema = ", ".join(f"{identifier(name)} string" for name in columns)
    return reader.json(path, schema=schema)


def read_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-blank file as an ``items`` array of strings, or null unless it is exactly one JSON array."""
    _find_first_file(spark, path)
    text = F.btrim("value", F.lit("\ufeff"))
    items = F.when(
        text.rlike(_JSON_ARRAY_START_PATTERN) & _is_single_json_value(text),
        F.from_json(text, "array<string>"),
    )
    return (
        _create_reader(spark)
        .text(path, wholetext=True)
        .filter(text.rlike(r"\S"))
        .select(items.alias("items"))
    )


def write_csv(records: DataFrame, path: str) -> None:
    """Write CSV to a new directory. Values round-trip through :func:`read_csv`, except nulls become empty strings."""
    records.write.csv(
        path,
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _create_reader(spark: SparkSession) -> DataFrameReader:
    """Create a recursive reader. By default, Spark silently skips subdirectories or infers partitions from them."""
    return spark.read.option("recursiveFileLookup", True)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as ``value``, with its source ``file`` and ``place``, a sort key within that file."""
    position_expr = (
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place"
    )
    return (
        _create_reader(spark)
        .text(path)
        .selectExpr("_metadata.file_path AS file", position_expr, "value")
    )


def _find_files_with_unclosed_quotes(
    spark: SparkSession, path: str, per_line: bool
) -> DataFrame:
    """Find CSV files with an unclosed quote at the end of the file, or at the end of any line if ``per_line``.

    Each line preserves the quote state, toggles it, or resets it to a value independent of the previous state.
    A file's final state is therefore the state at its last reset, with all subsequent toggles applied.
    """
    transitions_df = (
        _read_lines(spark, path)
        .filter(F.col("value").contains('"'))
        .select(
            "file",
            "place",
            F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN).alias("opens"),
            F.concat(F.lit('"'), "value")
            .rlike(_UNCLOSED_QUOTE_PATTERN)
            .alias("stays_open"),
        )
    )
    if per_line:
        return transitions_df.filter("opens").select("file").distinct()
    last_reset_expr = (
        "max(if(opens = stays_open, place, NULL)) OVER (PARTITION BY file) AS settled"
    )
    state_changes_df = transitions_df.filter("opens OR NOT stays_open").selectExpr(
        "*", last_reset_expr
    )
    toggle_counts_df = aggregate(
        state_changes_df.filter("settled IS NULL OR place >= settled"),
        ["file"],
        flips="count_if(opens)",
    )
    return toggle_counts_df.filter("flips % 2 = 1")


def _has_extra_fields(corrupt_col: str, width: int) -> Column:
    """Flag records with non-empty extra fields. Spark fills ``corrupt_col`` on any field count mismatch."""
    with_sentinel = F.concat(
        F.rtrim(corrupt_col, F.lit(",\r\n")), F.lit(f",{_END_SENTINEL}")
    )
    fields = F.from_csv(
        with_sentinel,
        ", ".join(f"c{index} string" for index in range(width + 1)),
        _CSV_QUOTE_OPTIONS,
    )
    return F.col(corrupt_col).isNotNull() & ~fields.cast("string").contains(
        _END_SENTINEL
    )


def _is_single_json_value(text: Column) -> Column:
    parsed_array = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')), "array<string>"
    )
    return F.get(parsed_array, 1).eqNullSafe(_END_SENTINEL)


@contextmanager
def _translate_parse_errors(complaint: str, *signs: str) -> Iterator[None]:
    """Re-raise a parser error as ``ValueError(complaint)`` if its message contains any substring in ``signs``."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if not any(substring in str(error) for substring in signs):
            raise
        raise ValueError(complaint) from error


def _files(spark: SparkSession, path: str) -> Iterator[str]:
    fs_path = FileSystemPath(spark, path)
    if not fs_path.exists():
        raise FileNotFoundError(f"{path} does not exist")
    if fs_path.is_folder():
        for name in fs_path.names():
            yield from _files(spark, f"{path}/{name}")
    else:
        yield str(path)


def _find_first_file(spark: SparkSession, path: str) -> str:
    for file in _files(spark, path):
        return file
    raise FileNotFoundError(f"{path} holds no files")

"""Tests for reading and writing CSV and JSON files."""

import gzip
import json
import random

import pytest

from tallyworks.session import configured
from tallyworks.sources.flat_files import read_csv, read_records, write_csv
from tallyworks.sources.kpi_definitions import read_kpi_definitions
from tallyworks.sources.publishing import write_json
from tests.support import make_df, collect_tuples

# Synthetic values that are hard to round-trip through a text format.
EDGE_CASE_CELLS = [
    "",
    " ",
    "\t",
    " x ",
    '"',
    '""',
    'a "b", c',
    "\\",
    'x\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
]
EDGE_CASE_CELLS += ["#1", "🙂", "null", None]
RECORDS = [{"name": "Ann", "seats": 3, "paid": True}, {"name": None, "tags": ["a"]}]


@pytest.mark.parametrize("schema", ["a string", "a string, b string"])
def test_csv_round_trip_preserves_values_and_reads_null_as_empty(
    spark, tmp_path, schema
):
    num_columns = schema.count(",") + 1
    write_csv(
        make_df(
            spark, schema, [(cell,) * num_columns for cell in EDGE_CASE_CELLS]
        ).repartition(3),
        f"{tmp_path}/out",
    )
    assert collect_tuples(read_records(spark, f"{tmp_path}/out")) == sorted(
        (cell or "",) * num_columns for cell in EDGE_CASE_CELLS
    )


@pytest.mark.parametrize("write", [write_csv, write_json])
def test_round_trip_preserves_random_text(spark, tmp_path, write):
    # Generate random strings from characters that parsers treat specially.
    rng, alphabet = (
        random.Random(2),
        "a ,;\"'\\#\n\r\t\0\x1a\x1f\x85\u2028\ufeff\uffff🙂",
    )
    rows = [
        tuple("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in "abc")
        for _ in range(5000)
    ]
    write(
        make_df(spark, "a string, b string, c string", rows).repartition(8),
        f"{tmp_path}/out",
    )
    assert collect_tuples(read_records(spark, f"{tmp_path}/out")) == sorted(rows)


def test_json_round_trip_preserves_values_and_all_null_columns(spark, tmp_path):
    source_df = make_df(
        spark, "a string, never string", [(cell, None) for cell in EDGE_CASE_CELLS]
    )
    write_json(source_df.repartition(3), f"{tmp_path}/out")
    assert collect_tuples(read_records(spark, f"{tmp_path}/out")) == collect_tuples(
        source_df
    )


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("array.json", json.dumps(RECORDS).encode()),
        ("pretty.JSON", b"\n " + json.dumps(RECORDS, indent=2).encode()),
        ("lines.jsonl", "\n".join(map(json.dumps, RECORDS)).encode()),
        ("packed.json.gz", gzip.compress(json.dumps(RECORDS, indent=2).encode())),
    ],
    ids=["array", "pretty", "lines", "compressed"],
)
def test_json_layouts_parse_to_same_string_values(spark, tmp_path, name, content):
    (tmp_path / name).write_bytes(content)
    records_df = read_records(spark, str(tmp_path / name))
    assert collect_tuples(records_df, "name", "seats", "paid") == [
        (None, None, None),
        ("Ann", "3", "true"),
    ]
    assert [
        tags and json.loads(tags)
        for _, tags in collect_tuples(records_df, "name", "tags")
    ] == [["a"], None]


@pytest.mark.parametrize("splittable", [True, False])
def test_reads_spreadsheet_csv_with_bom_and_crlf(spark, tmp_path, splittable):
    (tmp_path / "sheet.csv").write_bytes(
        b"\xef\xbb\xbfid,net.amount\r\n007, 1.50\r\n8\r\n"
    )
    records_df = read_csv(spark, str(tmp_path / "sheet.csv"), splittable)
    assert records_df.columns == ["id", "net.amount"]
    assert collect_tuples(records_df) == [("007", " 1.50"), ("8", "")]


@pytest.mark.parametrize(
    ("name", "content", "complaint"),
    [
        ("table.xlsx", "a,b", "neither CSV nor JSON"),
        ("empty.csv", "", "no header"),
        ("empty.json", "", "no records"),
        ("none.json", "[]", "no records"),
        ("numbers.json", "[1, 2]", "other than JSON objects"),
        ("scalar.json", "42", "other than JSON objects"),
        ("cut.json", '{"a": 1}\n{"a": ', "other than JSON objects"),
        ("joined.json", '{"a": 1}{"a": 2}', "other than JSON objects"),
        ("listed.json", '{"a": {"b": 1}}, {"a": 2}', "other than JSON objects"),
        ("two.json", '[\n{"a": 1}\n]\n[\n{"a": 2}\n]', "other than JSON objects"),
        ("trailing.json", '[{"a": 1}]] {"a": 2}', "other than JSON objects"),
    ],
)
def test_rejects_invalid_files(spark, tmp_path, name, content, complaint):
    (tmp_path / name).write_text(content)
    with pytest.raises(ValueError, match=complaint):
        read_records(spark, str(tmp_path / name))


def test_rejects_directory_with_mixed_json_layouts(spark, tmp_path):
    for index, (array_name, lines_name) in enumerate(["ab", "ba"]):
        directory = tmp_path / str(index)
        directory.mkdir()
        (directory / f"{array_name}.json").write_text(json.dumps(RECORDS, indent=2))
        (directory / f"{lines_name}.json").write_text(
            "\n".join(map(json.dumps, RECORDS))
        )
        with pytest.raises(ValueError, match="mixes|other than JSON objects"):
            read_records(spark, str(directory))


def test_rejects_missing_files_and_empty_directories(spark, tmp_path):
    for path in (tmp_path, tmp_path / "absent.csv"):
        with pytest.raises(FileNotFoundError):
            read_records(spark, str(path))


def test_reads_line_delimited_arrays_and_json_with_long_leading_whitespace(
    spark, tmp_path
):
    (tmp_path / "a.json").write_text('[{"a":1},{"a":2}]\n[{"a":3},{"a":4}]')
    (tmp_path / "b.json").write_text("\n" * 5000 + '{"a":5}\n{"a":6, "b": "}{"}')
    assert collect_tuples(read_records(spark, str(tmp_path)), "a") == list(
        zip("123456")
    )
    (tmp_path / "kpis.json").write_text(" " * 5000 + '[\n{"column": "a"}]')
    assert collect_tuples(
        read_kpi_definitions(spark, f"{tmp_path}/kpis.json"), "column_name"
    ) == [("a",)]


# Synthetic malformed records from which a permissive parser would silently drop data.
@pytest.mark.parametrize("splittable", [True, False])
@pytest.mark.parametrize(
    ("records", "complaint"),
    [
        ("1,2\n1,250,7\n1,,7\n3\n", "more cells than columns in 2 of"),
        ('1,"open\n2,x\n3,y\n', "quote that is not closed"),
        ('1,"open\n2,"closed"\n', "quote that is not closed"),
        ('"a\nb",1\n2,"c\nd"\n3,"open ""still\n', "quote that is not closed"),
    ],
)
def test_rejects_malformed_csv_that_would_lose_data(
    spark, tmp_path, records, complaint, splittable
):
    (tmp_path / "data.csv").write_text(f"a,b\n{records}")
    with pytest.raises(ValueError, match=complaint):
        read_records(spark, str(tmp_path), splittable)


def test_reads_unescaped_quotes_and_extra_empty_fields_without_data_loss(
    spark, tmp_path
):
    (tmp_path / "data.csv").write_text('a,b\n5" disk,1,,\n"x\ny"\n')
    assert collect_tuples(read_records(spark, str(tmp_path))) == [
        ('5" disk', "1"),
        ("x\ny", ""),
    ]
    with pytest.raises(ValueError, match="not closed on its line"):
        read_records(spark, str(tmp_path), splittable=True)


def test_splittable_csv_is_parsed_once_across_multiple_partitions(spark, tmp_path):
    (tmp_path / "data.csv").write_text(
        "a,b\n" + "".join(f'{n},"x,{n}"\n' for n in range(5000))
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        records_df = read_records(spark, str(tmp_path), splittable=True)
    assert len(records_df.inputFiles()) > 3 and all(
        name.endswith(".parquet") for name in records_df.inputFiles()
    )
    assert collect_tuples(records_df) == sorted((str(n), f"x,{n}") for n in range(5000))


@pytest.mark.parametrize(
    ("suffix", "layout"),
    [
        ("csv", "n\n{}\n{}\n"),
        ("json", '[\n{{"n": {}}},\n{{"n": {}}}\n]'),
        ("jsonl", '{{"n": {}}}\n{{"n": {}}}'),
    ],
)
def test_reads_subdirectories_recursively(spark, tmp_path, suffix, layout):
    for index, directory in enumerate([".", "sub", "sub/deeper", "day=1"]):
        (tmp_path / directory).mkdir(exist_ok=True)
        (tmp_path / directory / f"part.{suffix}").write_text(
            layout.format(2 * index, 2 * index + 1)
        )
    assert collect_tuples(read_records(spark, str(tmp_path))) == [
        (str(number),) for number in range(8)
    ]


def test_rejects_mismatched_header_in_subdirectory(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "sub" / "b.csv").write_text("a,c\n1,2\n")
    with pytest.raises(ValueError, match="different headers"):
        read_records(spark, str(tmp_path))


@pytest.mark.parametrize(
    "text", ['[\n{"a": 1},\nnull\n]', '[{"a": 1}, null]', '{"a": 1}\nnull\n']
)
def test_rejects_null_json_record(spark, tmp_path, text):
    (tmp_path / "records.json").write_text(text)
    with pytest.raises(ValueError, match="other than JSON objects"):
        read_records(spark, str(tmp_path / "records.json"))

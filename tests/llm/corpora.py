"""Small synthetic corpora and vector datasets, including edge-case rows that every operator must handle."""

import os
import random
import re
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

# Synthetic languages, each defined by a set of syllables.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ra", "ne"),
    "bb": ("sch", "ver", "ung", "ei", "zü", "pf"),
    "cc": ("да", "ну", "ст", "ов", "ли", "жи"),
}
# Synthetic edge cases: no text, no letters, unusual whitespace, combining marks, special tokens and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "12 ?! 3.4",
    "x",
    "Two words",
    "It's J\u030c e\u0301 \u0301 ΟΔΟΣ İİ ß ǅ we'll!!'s",
    "no\xa0break\u2003em\x85next\x1cfile\u200bzero\0nul",
    "<|endoftext|>a<|ENDOFTEXT|> <|startoftext|><|endoftext",
    "漢字かな 한\u1112\u1161\u11ab 🙂👩\u200d👩\u200d👧 \ufffd\U0010ffff",
    "kalomi" * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "line",
    "lines",
    "kept",
    "size",
    "ids",
    "piece",
    "fingerprint",
    "copy",
    "draw",
    "tie",
    "n",
)


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate ``n_words`` random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with edge-case and very long texts, a duplicate row, and duplicate and null IDs."""
    rng = random.Random(0)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(rng, 30_000), generate_text(rng, 40)], -3
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(rng, 9)),
        (None, generate_text(rng, 12)),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_cols: str
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text``, string ``extra_cols`` and ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in ("text", *extra_cols)),
        ]
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))
    )


def make_vectors_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of ``vec_id``, ``embedding`` and columns whose names conflict with internal ones."""
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_exprs = (
        f"'extra' AS {name}"
        for name in ("block", "score", "rank", "leaves", "query_id", "draw")
    )
    return spark.createDataFrame(table).repartition(3).selectExpr("*", *extra_exprs)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_periodic_runs(
    text: str | None, min_length: int = 12
) -> tuple[list[tuple], str]:
    """Return periodic runs as ``(start, length, period)`` and the text with repeats removed, using brute force."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    word_to_id = {word: index for index, word in enumerate(words)}
    word_ids = np.array([word_to_id[word] for word in words])
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts, ends = edges[::2], edges[1::2] + period
        is_long_enough = ends - starts >= max(min_length, 2 * period)
        for span in zip(starts[is_long_enough].tolist(), ends[is_long_enough].tolist()):
            min_periods.setdefault(span, period)
    runs = sorted(
        ((a, b - a, period) for (a, b), period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def library_tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def library_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def as_ids(binary: bytes) -> list[int]:
    return np.frombuffer(binary, "<u4").tolist()

"""Tokenization with a ``tokenizers`` library file. Token IDs are packed as little-endian 32-bit integers.

Words repeat heavily in a corpus. When the tokenizer encodes each word independently, a task therefore encodes
only the words missing from its cache, and assembles each text from the per-word results.
"""

import json
import os
import re
import struct
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tallyworks.llm.tasks import (
    Words,
    build_binary_array,
    get_binary_buffers,
    map_texts,
)
from tallyworks.shipping import broadcast_value

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_DTYPE = "<u4"

# With this normalizer and pre-tokenizer config, each whitespace-delimited word can be tokenized independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# For plain words, that config only lowercases the letters and splits off this trailing punctuation.
_PUNCTUATION = '!"#$%&()*,.:;?'
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]*$"
_NORMALIZED_PIECE_PATTERN = "^[a-zß-öø-ÿ]+$"
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 48


def _build_byte_alphabet() -> str:
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if byte in printable else next(substitutes)) for byte in range(0x100)
    )


# The character that represents each byte in byte-level vocabularies.
BYTE_ALPHABET = _build_byte_alphabet()


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON, defaulting to the word-level tokenizer in the ``TOKENIZER_DIR`` directory.

    The file only needs to exist on the driver.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    """Pack token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def token_ids(
    text: Column | str, tokenizer_path: str | None = None, end_id: int | None = None
) -> Column:
    """Tokenize text in full, adding no special tokens except an optional ``end_id``. Null is treated as empty."""
    encoder = broadcast_value(
        SparkSession.active(), TextEncoder(read_tokenizer(tokenizer_path))
    )
    return map_texts(
        text, lambda texts: encoder.value.encode_texts(texts, end_id), "binary"
    )


class TextEncoder:
    """Batch-encodes texts with the tokenizer defined by ``tokenizer_json``, without truncation or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        self.definition = tokenizer_json
        self._remembered = [pa.array([], pa.string()), pa.array([], pa.binary())]
        config = json.loads(tokenizer_json)
        self._by_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
            and all(
                re.fullmatch(r"<\S+>", token["content"])
                for token in config["added_tokens"]
            )
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, loaded lazily in the process that uses it."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> list[int]:
        """Return the token IDs for arbitrary text."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_piece(self, piece: str) -> list[int]:
        """Return the token IDs for a single word that needs no normalization or pre-tokenization."""
        byte_level_piece = (
            piece
            if piece.isascii()
            else piece.encode().decode("latin-1").translate(BYTE_ALPHABET)
        )
        return [token.id for token in self.tokenizer.model.tokenize(byte_level_piece)]

    def encode_texts(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """Encode each text as binary-packed token IDs."""
        if self._by_word:
            words = Words.of(texts)
            data, offsets = get_binary_buffers(
                self._encode_words(words.vocabulary).take(words.codes)
            )
            encoded = build_binary_array(data, offsets[words.offsets])
        else:
            encoded = pa.array(
                [ids_to_bytes(self.encode(text)) for text in texts.to_pylist()],
                pa.binary(),
            )
        return (
            encoded
            if end_id is None
            else pc.binary_join_element_wise(encoded, ids_to_bytes([end_id]), b"")
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, deduplicating variants that differ only in case or trailing punctuation."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        suffixes = pc.if_else(
            is_plain,
            pc.utf8_ltrim(words, "".join(filter(str.isalpha, map(chr, range(0x100))))),
            "",
        )
        parts = pa.concat_arrays([stems, suffixes]).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Encode distinct words using an LRU cache of short words. Only cache misses are processed in Python."""
        cached_words, cached_ids = self._remembered
        indices = pc.index_in(cached_words, words)
        is_used = indices.is_valid()
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(words))
        ids = pa.concat_arrays(
            [cached_ids.filter(is_used), self._encode_new(words.take(miss_indices))]
        ).take(order)

        is_cacheable = pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_BYTES)
        is_unused = pc.invert(is_used)
        self._remembered = [
            pa.concat_arrays([recent.filter(is_cacheable), cached.filter(is_unused)])[
                :_MAX_CACHED_WORDS
            ]
            for recent, cached in ((words, cached_words), (ids, cached_ids))
        ]
        return ids

    def _encode_new(self, words: pa.Array) -> pa.Array:
        normalized_mask = pc.match_substring_regex(words, _NORMALIZED_PIECE_PATTERN)
        ids, offsets = [], [0]
        for word, is_normalized in zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in (words, normalized_mask)
            )
        ):
            ids += self.encode_piece(word) if is_normalized else self.encode(word)
            offsets.append(len(ids))
        return build_binary_array(np.array(ids, ID_DTYPE), np.array(offsets))

"""Streaming byte-pair encoding and decoding, with memory use independent of text length.

Standard BPE needs a whole word before it can emit any tokens, and a "word" of scraped text may be megabytes long.
However, later input can only change earlier tokens through a leftward chain of merges with increasing ranks. The
longest such chain depends only on the merge list, so any token that ends before that lookahead distance is final.
"""

import codecs
import json
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.tasks import get_binary_buffers, map_texts, slice_by_bytes
from tallyworks.llm.tokenizing import (
    BYTE_ALPHABET,
    ID_DTYPE,
    TextEncoder,
    read_tokenizer,
)
from tallyworks.shipping import broadcast_value

_NO_MERGE = sys.maxsize
_CHUNK_SIZE = 4096
# Characters of lookahead the split pattern needs to find the end of a piece, e.g. for the contraction 'll.
_SPLIT_LOOKAHEAD = 2


def encode(text: Column | str, tokenizer_path: str | None = None) -> Column:
    """Encode text as binary-packed token IDs, matching the ``tokenizers`` library. Null is treated as empty."""
    codec = broadcast_value(
        SparkSession.active(), StreamingCodec(read_tokenizer(tokenizer_path))
    )
    return map_texts(text, lambda texts: codec.value.encode_texts(texts), "binary")


def decode(
    ids: Column | str, tokenizer_path: str | None = None, readable: bool = False
) -> Column:
    """Decode binary-packed token IDs; see :meth:`StreamingCodec.decode_stream`. Null decodes to an empty string."""
    codec = broadcast_value(
        SparkSession.active(), StreamingCodec(read_tokenizer(tokenizer_path), readable)
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                codec.value.decode_all(batch[row_slice])
                for row_slice in slice_by_bytes(batch)
            )

    return F.arrow_udf(decode_batches, "string")(F.coalesce(ids, F.lit(b"")))


def encode_and_decode(
    text: Column | str, tokenizer_path: str | None = None, readable: bool = False
) -> Column:
    """Return a struct of token ``ids`` and the text ``decoded`` from them, to show where tokenization is lossy."""
    codec = broadcast_value(
        SparkSession.active(), StreamingCodec(read_tokenizer(tokenizer_path), readable)
    )

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = codec.value.encode_texts(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode_all(ids)], ["ids", "decoded"]
        )

    return map_texts(text, round_trip, "struct<ids: binary, decoded: string>")


def compute_required_lookahead(merges: Iterable[Sequence[str]]) -> int:
    """Return the maximum number of trailing symbols whose tokenization can change with further input.

    Compare the merges applied to a word and to its prefix, rule by rule. At the first divergence, one has merged
    ``left + right`` and the other has not. The divergence propagates left only through a later rule whose right
    operand starts there, and that token either extends ``left + right`` or is a prefix of it that covers ``left``.
    A rule's lookahead is therefore the length of its left operand plus the largest lookahead of a rule leading to it.
    """
    lookahead_by_token: dict[str, int] = {}
    lookahead_by_prefix: dict[str, int] = {}
    for left, right in merges:
        prefix_lookaheads = (
            lookahead_by_token.get(right[:end], 0) for end in range(1, len(right) + 1)
        )
        lookahead = len(left) + max(
            lookahead_by_prefix.get(right, 0), *prefix_lookaheads
        )
        lookahead_by_token[left + right] = lookahead
        for prefix in (left + right[:end] for end in range(len(right))):
            lookahead_by_prefix[prefix] = max(
                lookahead_by_prefix.get(prefix, 0), lookahead
            )
    return max(lookahead_by_token.values(), default=0)


class MergeTransducer:
    """Incrementally converts a word's bytes to token IDs. The only state is ``pending``, the bytes not yet finalized.

    Every merge must create a new token from previously defined ones, as in a merge list produced by BPE training.
    """

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str = "",
    ) -> None:
        token_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
        is_ordered = all(
            token_ranks.get(operand, -1) < rank
            for rank, merge in enumerate(merges)
            for operand in merge
        )
        if len(token_ranks) < len(merges) or not is_ordered:
            raise ValueError("Every merge must make a new token out of earlier ones")
        self.lookahead = compute_required_lookahead(merges)
        self.window = 2 * (self.lookahead + max(map(len, token_ranks), default=1))
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._made = [vocabulary[token] for token in token_ranks]
        self._lengths = {token_id: len(token) for token, token_id in vocabulary.items()}
        self._inner = [vocabulary.get(symbol) for symbol in BYTE_ALPHABET]
        self._closing = [
            vocabulary.get(symbol + word_suffix) for symbol in BYTE_ALPHABET
        ]

    def advance(
        self, pending: bytes, chunk: bytes, ends_word: bool
    ) -> tuple[list[int], bytes]:
        """Consume ``chunk`` and return the finalized token IDs and the new state of at most ``window`` bytes."""
        data, ids, offset = pending + chunk, [], 0
        while len(data) - offset > self.window:
            stable_until = offset + self.window - self.lookahead
            for token in self._merge(
                [self._inner[byte] for byte in data[offset : offset + self.window]]
            ):
                if offset + self._lengths[token] > stable_until:
                    break
                ids.append(token)
                offset += self._lengths[token]
        if ends_word and data:
            return (
                ids
                + self._merge(
                    [
                        *map(self._inner.__getitem__, data[offset:-1]),
                        self._closing[data[-1]],
                    ]
                ),
                b"",
            )
        return ids, data[offset:]

    def _merge(self, ids: list[int]) -> list[int]:
        get_rank = self._ranks.get
        ranks = list(map(get_rank, zip(ids, ids[1:]), repeat(_NO_MERGE)))
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            ids[index] = token = self._made[min_rank]
            del ids[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((ids[index - 1], token), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((token, ids[index + 1]), _NO_MERGE)
        return ids


class StreamingCodec(TextEncoder):
    """Encoder and decoder for a byte-level BPE tokenizer file.

    Applies the tokenizer's normalizer and split pattern chunk by chunk, and implements merging and decoding itself.
    The transducer returns to its initial state after each word, so batch encoding can cache its output per word.
    """

    def __init__(self, tokenizer_json: str, readable: bool = False) -> None:
        super().__init__(tokenizer_json)
        config = json.loads(tokenizer_json)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
        byte_level = (
            last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]
        )
        if (
            model["type"] != "BPE"
            or model["continuing_subword_prefix"]
            or model.get("ignore_merges")
            or not byte_level
        ):
            raise ValueError("Only plain byte-level BPE tokenizers can be streamed")
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_pattern = re.compile(
            "|".join(map(re.escape, sorted(self._special, key=len)[::-1])) or "(?!)"
        )
        self._word_end = model["end_of_word_suffix"] or ""
        self._spelled_out = config["decoder"] is None and not readable

    @cached_property
    def transducer(self) -> MergeTransducer:
        """The transducer for the merge list, built lazily in the process that uses it."""
        model = json.loads(self.definition)["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return MergeTransducer(model["vocab"], merges, self._word_end)

    def encode(self, text: str) -> list[int]:
        return list(
            self.encode_stream(
                text[start : start + _CHUNK_SIZE]
                for start in range(0, len(text), _CHUNK_SIZE)
            )
        )

    def encode_piece(self, piece: str) -> list[int]:
        return self.transducer.advance(b"", piece.encode(), True)[0]

    def encode_stream(self, chunks: Iterable[str]) -> Iterator[int]:
        """Yield each token ID as soon as later text cannot change it, regardless of chunk boundaries.

        Only a contiguous run of combining marks is buffered in full, because normalization may reorder it.
        """
        text, pending = "", b""
        for chunk, ends_segment, special_ids in self._normalized(
            self._between_special_tokens(chunks)
        ):
            text, remainder = text + chunk, ""
            for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
                ends_word = ends_segment or end <= len(text) - _SPLIT_LOOKAHEAD
                if not ends_word:
                    end = (
                        end - _SPLIT_LOOKAHEAD
                        if end - start > 2 * _SPLIT_LOOKAHEAD
                        else start
                    )
                    remainder = text[end:]
                ids, pending = self.transducer.advance(
                    pending, text[start:end].encode(), ends_word
                )
                yield from ids
                if not ends_word:
                    break
            text = remainder
            yield from special_ids

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the decoded text of each chunk of token IDs, keeping special tokens and skipping unknown IDs.

        Partial UTF-8 sequences are buffered across tokens; any that never complete become the replacement
        character. If the tokenizer has no decoder, the output is the raw token strings joined by spaces, as in the
        ``tokenizers`` library, unless ``readable`` is set.
        """
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        strip_leading_space = self._spelled_out
        for chunk in chunks:
            ids = np.asarray(chunk, np.int64)
            data = get_binary_buffers(
                self._token_bytes.take(ids[ids < len(self._token_bytes)])
            )[0].tobytes()
            if data and strip_leading_space:
                data, strip_leading_space = data[1:], False
            yield utf8_decoder.decode(data)
        yield utf8_decoder.decode(b"", final=True)

    def decode_all(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each binary-packed sequence of token IDs to a string."""
        texts = []
        for packed in packed_ids.to_pylist():
            ids = np.frombuffer(packed, ID_DTYPE)
            texts.append(
                "".join(
                    self.decode_stream(
                        ids[i : i + _CHUNK_SIZE]
                        for i in range(0, len(ids), _CHUNK_SIZE)
                    )
                )
            )
        return pa.array(texts, pa.string())

    @cached_property
    def _token_bytes(self) -> pa.Array:
        vocabulary = self.tokenizer.get_vocab()
        codepoint_to_byte = {
            ord(symbol): byte for byte, symbol in enumerate(BYTE_ALPHABET)
        }
        table = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            if self._spelled_out:
                table[token_id] = f" {token}".encode()
            elif token in self._special:
                table[token_id] = token.encode()
            else:
                stem = token.removesuffix(self._word_end)
                table[token_id] = stem.translate(codepoint_to_byte).encode(
                    "latin-1"
                ) + b" " * (stem != token)
        return pa.array(table, pa.binary())

    def _between_special_tokens(
        self, chunks: Iterable[str]
    ) -> Iterator[tuple[str, bool, list[int]]]:
        """Split on special tokens, yielding text, an end-of-segment flag and the ID of any terminating token."""
        text = ""
        lookahead = max(map(len, self._special), default=1) - 1
        for chunk in chunks:
            text, offset = text + chunk, 0
            for match in self._special_pattern.finditer(text):
                if match.start() >= len(text) - lookahead:
                    break
                yield text[offset : match.start()], True, [self._special[match[0]]]
                offset = match.end()
            if offset < len(text) - lookahead:
                yield text[offset : len(text) - lookahead], False, []
            text = text[max(offset, len(text) - lookahead) :]
        while match := self._special_pattern.search(text):
            yield text[: match.start()], True, [self._special[match[0]]]
            text = text[match.end() :]
        yield text, True, []

    def _normalized(
        self, parts: Iterable[tuple[str, bool, list[int]]]
    ) -> Iterator[tuple[str, bool, list[int]]]:
        """Normalize up to the last character that cannot combine with preceding ones, and buffer the rest."""
        normalizer = self.tokenizer.normalizer
        pending = []
        for text, ends_segment, special_ids in parts:
            boundary = (
                len(text)
                if ends_segment
                else next(
                    (i for i in reversed(range(len(text))) if _starts(text[i])), None
                )
            )
            if boundary is None:
                pending.append(text)
                continue
            ready = "".join([*pending, text[:boundary]])
            pending = [text[boundary:]]
            yield (
                normalizer.normalize_str(ready) if normalizer else ready
            ), ends_segment, special_ids


def _starts(character: str) -> bool:
    """Check for a normalization boundary: anything but a mark, a Hangul vowel or final, or an unassigned code point."""
    return (
        unicodedata.category(character) not in ("Mn", "Mc", "Me", "Cn")
        and not 0x1160 <= ord(character) <= 0x11FF
    )

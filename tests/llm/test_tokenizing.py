"""Test bulk encoding and the streaming codec against the tokenizers library."""

import random
from functools import cache
from itertools import islice, product, repeat

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import streaming_bpe
from tallyworks.llm.streaming_bpe import (
    MergeTransducer,
    StreamingCodec,
    compute_required_lookahead,
)
from tallyworks.llm.tokenizing import TextEncoder, read_tokenizer, token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    as_ids,
    make_documents_df,
    library_ids,
    library_tokenizer,
    make_edge_case_rows,
    get_tokenizer_path,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Synthetic fragments that combine to exercise boundary cases in normalization, pre-tokenization and special tokens.
FRAGMENTS = [
    *"aeJZÉÿßİΣ'.!<1 \n\t\xa0\u0301\u030c\u0323\u0338\u1112\u1161漢🙂",
    "'ll",
    "re",
    "  ",
    "thing" * 3,
]
FRAGMENTS += ["<|endoftext|>", "<|end", "oftext|>", "!!!!!!"]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map(
    "".join
) | st.text(max_size=20)


@cache
def codec(name, readable=False):
    return StreamingCodec(read_tokenizer(get_tokenizer_path(name)), readable)


@cache
def bulk_encoder():
    return TextEncoder(read_tokenizer())


def chunks(items, size):
    return [items[start : start + size] for start in range(0, len(items), size)]


def reference_bpe_merge(word, merges):
    tokens = list(word)
    for left, right in merges:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [left + right]
            i += 1
    return tokens


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(texts):
    for encoder in (bulk_encoder(), codec(TOKENIZER_FILES[0])):
        assert list(
            map(as_ids, encoder.encode_texts(pa.array(texts)).to_pylist())
        ) == list(map(library_ids, texts))


def test_encoding_matches_library_for_all_latin1_pairs():
    text = " ".join(map("".join, product(map(chr, range(0x100)), repeat=2)))
    assert as_ids(
        bulk_encoder().encode_texts(pa.array([text]))[0].as_py()
    ) == library_ids(text)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, database=None)
@given(TEXT_STRATEGY, st.integers(1, 9))
def test_streaming_codec_matches_library_for_any_chunk_size(name, text, chunk_size):
    ids = library_ids(text, name)
    assert list(codec(name).encode_stream(chunks(text, chunk_size))) == ids
    decoded = library_tokenizer(name).decode(ids, skip_special_tokens=False)
    assert "".join(codec(name).decode_stream(chunks(ids, chunk_size))) == decoded


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("alphabet", ["a", "ha", "etaoinshr", "!.-", "é漢"])
def test_encodes_words_longer_than_window(name, alphabet):
    word = "".join(random.Random(3).choices(alphabet, k=5000))
    assert list(codec(name).encode_stream(chunks(word, 37))) == library_ids(word, name)


def test_unbounded_word_yields_tokens_with_bounded_state():
    assert (
        list(islice(codec(TOKENIZER_FILES[0]).encode_stream(repeat("thing")), 500))
        == library_ids("thing" * 2000)[:500]
    )
    transducer = codec(TOKENIZER_FILES[0]).transducer
    buffer = b""
    for _ in range(100):
        buffer = transducer.advance(buffer, b"something" * 9, False)[1]
        assert len(buffer) <= transducer.window < 1000


def test_merge_chain_requires_full_lookahead():
    merges = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert (
        reference_bpe_merge("abcd", merges)[0]
        != reference_bpe_merge("abcde", merges)[0]
    )
    assert compute_required_lookahead(merges) == 4


@pytest.mark.parametrize("seed", range(40))
def test_appended_input_does_not_change_tokens_before_lookahead(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    transducer = MergeTransducer(
        {token: index for index, token in enumerate(tokens)}, merges
    )
    word = "".join(rng.choices("abc", k=200))
    expected_tokens = reference_bpe_merge(word, merges)
    assert [
        tokens[index] for index in transducer.advance(b"", word.encode(), True)[0]
    ] == expected_tokens
    for prefix_length in range(len(word)):
        matched_length = 0
        for prefix_token, expected_token in zip(
            reference_bpe_merge(word[:prefix_length], merges), expected_tokens
        ):
            if prefix_token != expected_token:
                break
            matched_length += len(prefix_token)
        assert matched_length >= prefix_length - transducer.lookahead


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="earlier ones"):
        MergeTransducer({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])


def test_decoder_buffers_partial_characters_and_replaces_invalid_utf8():
    ids = library_ids("🙂", TOKENIZER_FILES[1])
    assert list(codec(TOKENIZER_FILES[1]).decode_stream(chunks(ids, 1))) == [""] * (
        len(ids) - 1
    ) + ["🙂", ""]
    assert (
        "".join(codec(TOKENIZER_FILES[1]).decode_stream([ids[:-1], [10**9]]))
        == "\ufffd"
    )
    assert (
        "".join(
            codec(TOKENIZER_FILES[0], readable=True).decode_stream(
                [library_ids("Café  OPEN")]
            )
        )
        == "café open "
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_encoded_and_decoded_columns_match_library(spark, rows):
    docs = make_documents_df(spark, rows)
    two_step_col = streaming_bpe.decode(streaming_bpe.encode("text"))
    actual = docs.select(
        "text",
        token_ids("text", end_id=7),
        streaming_bpe.encode_and_decode("text"),
        two_step_col,
    ).collect()
    assert len(actual) == len(rows)
    for text, ids_with_eos, (ids, decoded), two_step_decoded in actual:
        assert as_ids(ids_with_eos) == [*as_ids(ids), 7] == [*library_ids(text), 7]
        assert (
            decoded
            == two_step_decoded
            == library_tokenizer().decode(as_ids(ids), skip_special_tokens=False)
        )


def test_token_ids_handles_custom_tokenizer_and_invalid_utf8(spark):
    # Append a synthetic text whose second byte is not valid UTF-8.
    docs = (
        make_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS)))
        .select("text")
        .union(spark.sql("SELECT string(x'61ff')"))
    )
    actual = [
        as_ids(ids)
        for (ids,) in docs.select(
            token_ids("text", get_tokenizer_path(TOKENIZER_FILES[1]))
        ).collect()
    ]
    assert sorted(actual) == sorted(
        library_ids(text, TOKENIZER_FILES[1]) for text in [*EDGE_CASE_TEXTS, "a\ufffd"]
    )

from __future__ import annotations

import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    row_counter,
    make_documents,
    make_paragraph,
    table,
)
from tillhouse.llm import bpe
from tillhouse.llm.byte_tokens import ByteTokens
from tillhouse.llm.chunks import BoundedCache, tokenizer_file
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER

ENCODERS = [
    (bpe.Codec, WORD_TOKENIZER),
    (bpe.Codec, BYTE_TOKENIZER),
    (ByteTokens, BYTE_TOKENIZER),
]
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'sA1.é\u0301Σİ漢",
    "  ",
    "the",
    "<|endoftext|>",
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def encoder(encoder_cls: type, name: str):
    return encoder_cls(Path(tokenizer_file(name)).read_text(encoding="utf-8"))


def assert_encodes_like_the_library(
    encoder_cls: type, name: str, texts: list[str]
) -> None:
    expected = library(name).encode_batch(texts, add_special_tokens=False)
    actual = (
        encoder(encoder_cls, name).encode(pa.array(["skipped", *texts])[1:]).to_pylist()
    )
    assert [
        text
        for text, ids, reference in zip(texts, actual, expected)
        if ids != reference.ids
    ] == []


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=30), st.randoms(use_true_random=False))
def test_priority_queue_merge_matches_naive_bpe(symbols, rng):
    pairs = rng.sample([(a, b) for a in range(6) for b in range(6)], 20)
    merges = {pair: (rank, rng.randrange(3, 6)) for rank, pair in enumerate(pairs)}
    expected = list(symbols)
    while candidates := [
        (merges[p], pos) for pos, p in enumerate(pairwise(expected)) if p in merges
    ]:
        (_, merged), pos = min(candidates)
        expected[pos : pos + 2] = [merged]
    assert bpe.merge_symbols(symbols, merges) == expected


@pytest.mark.parametrize("kind, name", ENCODERS)
@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=8)
)
def test_encoding_matches_reference_for_arbitrary_text(kind, name, texts):
    assert_encodes_like_the_library(kind, name, texts)


@pytest.mark.parametrize("kind, name", ENCODERS)
def test_encoding_matches_reference_for_all_fast_path_characters(kind, name):
    texts = [
        f"a{c}b {c} 1{c}{c}'s e{c}\u0301\u0323{c}!" for c in map(chr, range(0x560))
    ]
    assert_encodes_like_the_library(kind, name, texts)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_round_trip_matches_reference_for_edge_case_documents(spark, name):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    rows += [(20, make_paragraph(60_000)), (21, "ab" * 50_000), (22, " " * 50_000)]
    expected = []
    for doc_id, text in rows:
        ids = library(name).encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, tuple(ids), library(name).decode(ids, skip_special_tokens=False))
        )

    encoded = bpe.encode_documents(
        make_documents(spark, rows), tokenizer_file(name), round_trip=True
    )
    actual = [(doc_id, tuple(ids), text) for doc_id, ids, text in encoded.collect()]
    assert row_counter(actual) == row_counter(expected)
    if name == BYTE_TOKENIZER:
        decoded = bpe.decode_documents(encoded, tokenizer_file(name))
        assert row_counter(decoded) == row_counter(
            (doc_id, text or "") for doc_id, text in rows
        )


def test_decodes_null_ids_and_incomplete_utf8(spark):
    truncated_ids = library(BYTE_TOKENIZER).encode("漢").ids[:1]
    df = table(spark, [(1, None), (2, truncated_ids)], "doc_id long, ids array<int>")
    decoded = bpe.decode_documents(df, tokenizer_file(BYTE_TOKENIZER))
    assert row_counter(decoded) == row_counter(
        [(1, ""), (2, "\N{REPLACEMENT CHARACTER}")]
    )


def test_empty_input_returns_no_rows(spark):
    assert bpe.encode_documents(
        make_documents(spark, []), tokenizer_file(WORD_TOKENIZER)
    ).isEmpty()


def test_rejects_unsupported_normalizer():
    definition = json.loads(
        Path(tokenizer_file(WORD_TOKENIZER)).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="unsupported normalizer"):
        bpe.Codec(json.dumps(definition | {"normalizer": {"type": "StripAccents"}}))


def test_bounded_cache_returns_correct_values_and_respects_capacity():
    bounded_cache = BoundedCache(bytes.upper, capacity=8)
    assert all(
        bounded_cache[b"key%d" % n] == b"KEY%d" % n and len(bounded_cache) <= 8
        for n in range(50)
    )

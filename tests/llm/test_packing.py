from __future__ import annotations

import math
import random
from itertools import accumulate, groupby, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS, row_counter, make_documents, make_paragraph
from tillhouse.llm.chunks import tokenizer_file
from tillhouse.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_documents,
    assemble_sequences,
)
from tillhouse.llm.queries import BYTE_TOKENIZER


def make_sentences(count: int, seed: int) -> str:
    lengths = random.Random(seed).choices(range(2, 9), k=count)
    return " ".join(
        f"{make_paragraph(length, (seed, n))}." for n, length in enumerate(lengths)
    )


def collect_packed_pieces(docs, config: PackingConfig) -> list:
    pieces = pack_documents(docs, tokenizer_file(BYTE_TOKENIZER), config).collect()
    return sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))


def unpack_and_validate(pieces: list, window: int) -> list[tuple]:
    """Validate every piece and return (doc_id, token_ids) for each document in packed order."""
    unpacked = []
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        offset = 0
        for piece in sequence:
            ids = tuple(np.frombuffer(piece.ids, "<u4").tolist())
            assert piece.offset == offset and piece.length == len(ids) > 0
            doc_id, prefix_ids, _ = (
                unpacked.pop() if piece.start else (piece.doc_id, (), 0)
            )
            assert (doc_id, len(prefix_ids)) == (piece.doc_id, piece.start)
            unpacked.append((doc_id, prefix_ids + ids, piece.doc_tokens))
            offset += piece.length
        assert offset <= window
    assert all(len(ids) == expected_length for _, ids, expected_length in unpacked)
    return [(doc_id, ids) for doc_id, ids, _ in unpacked]


def tokenize_rows(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    return [(doc_id, (*tokenizer.encode(text or "").ids, 1)) for doc_id, text in rows]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 20), st.sampled_from([0, 3, 30])), max_size=40)
)
def test_monotonic_queue_cost_matches_quadratic_dp(steps):
    penalties = dict(
        zip(accumulate(step for step, _ in steps), (cost for _, cost in steps))
    )
    min_cost = {0: 0}
    for end, penalty in penalties.items():
        min_cost[end] = penalty + min(
            min_cost[start] + 20 - (end - start)
            for start in min_cost
            if end - start <= 20
        )

    cuts = find_optimal_cuts(list(penalties), list(penalties.values()), 20)
    assert cuts[0] == 0 and cuts[-1] == max(min_cost)
    assert all(end - start <= 20 for start, end in pairwise(cuts))
    assert (
        sum(20 - (end - start) + penalties[end] for start, end in pairwise(cuts))
        == min_cost[max(min_cost)]
    )


def test_preserves_order_and_splits_at_sentence_boundaries_with_low_padding(spark):
    rows = [(7 * n - 300, make_sentences(1 + n * n % 90, n)) for n in range(300)]
    pieces = collect_packed_pieces(make_documents(spark, rows), PackingConfig())
    assert unpack_and_validate(pieces, 2048) == tokenize_rows(rows)

    period_id = tokenize_rows([(0, ".")])[0][1][0]
    assert {np.frombuffer(piece.ids, "<u4")[-1] for piece in pieces} == {1, period_id}
    min_sequences = sum(piece.length for piece in pieces) / 2048
    assert len({piece.sequence_id for piece in pieces}) <= math.ceil(
        1.01 * min_sequences
    )


def test_sharding_preserves_order_and_is_independent_of_partitioning(spark):
    rows = [(11 * n, make_sentences(3 + n % 40, n)) for n in range(200)]
    config = PackingConfig(window=100, shard_bytes=2000)
    docs = make_documents(spark, rows)
    pieces = collect_packed_pieces(docs, config)
    assert unpack_and_validate(pieces, 100) == tokenize_rows(rows)
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 10
    assert collect_packed_pieces(docs.repartition(7), config) == pieces


def test_packs_edge_case_rows_and_spreads_hot_key_across_shards(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "same id"),
        (20, make_paragraph(20_000)),
    ]
    rows += [(None, make_sentences(2, n)) for n in range(300)] + [(21, "x" * 30_000)]
    pieces = collect_packed_pieces(
        make_documents(spark, rows), PackingConfig(window=512, shard_bytes=4000)
    )
    assert row_counter(unpack_and_validate(pieces, 512)) == row_counter(
        tokenize_rows(rows)
    )
    assert (
        len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id is None}) > 2
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    docs = make_documents(spark, [(1, "a b c"), (2, "a b"), (3, "a")])
    pieces = pack_documents(
        docs, tokenizer_file(BYTE_TOKENIZER), PackingConfig(window=6)
    )
    sequences = assemble_sequences(pieces, 6).orderBy("sequence_id").collect()
    assert [(row.doc_ids, len(row.ids), row.padding) for row in sequences] == [
        ([1], 16, 0),
        ([2, 3], 20, 1),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert collect_packed_pieces(make_documents(spark, []), PackingConfig()) == []

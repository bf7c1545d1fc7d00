from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_matches_sql, connect_duckdb
from tests.llm.texts import row_counter
from tillhouse.llm import queries
from tillhouse.llm.chunks import tokenizer_file
from tillhouse.llm.corpus import read_table
from tillhouse.sql_statements import statement

QUERIES_WITH_SQL = [
    queries.embedding_duplicates,
    queries.archived_pages,
    queries.document_quality,
    queries.document_classes,
    queries.passage_removals,
]


@pytest.fixture(scope="module")
def texts(spark, small_extract) -> dict[int, str]:
    return dict(
        read_table(spark, small_extract, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, samples, query):
    data_dir = str(samples / "sf0.01")
    assert_matches_sql(
        query(spark, data_dir), connect_duckdb(data_dir), statement(query.__name__)
    )


def test_token_digests_match_reference_tokenizer(spark, small_extract, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(part.encode()).hexdigest() for part in hash_inputs]
        expected.append((doc_id, len(token_ids), *digests))
    assert row_counter(queries.token_round_trips(spark, small_extract)) == row_counter(
        expected
    )


def test_piece_checksums_match_reference_tokenizer(spark, small_extract, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.BYTE_TOKENIZER))
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, small_extract).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for doc_id, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import row_counter, make_paragraph, table, with_clashing_columns
from tillhouse.llm.chunks import tokenizer_file
from tillhouse.llm.queries import BYTE_TOKENIZER
from tillhouse.sources.scratch import materialize


def corpus(spark, rows: list[tuple]):
    docs = table(spark, rows, "doc_id long, text string, lang string, source string")
    return with_clashing_columns(
        docs.withColumn("n_chars", length("text").cast("long"))
    )


def test_packed_token_ids_reflect_every_stage(spark, tmp_path):
    passage = make_paragraph(55, "passage")
    clean_texts = {n: make_paragraph(100, n) for n in range(8)} | {
        8: f"{make_paragraph(90, 8)} {passage}"
    }
    texts = {
        doc_id: f"{text}\nSubscribe today" for doc_id, text in clean_texts.items()
    } | {
        10: "too short",
        11: "again and " * 60,
        12: None,
        13: clean_texts[1],
        14: f"{clean_texts[2]} nearly",
        15: f"{make_paragraph(70, 15)} {passage} end",
        # This is a fake password used only for testing.
        16: f"{make_paragraph(60, 16)} password=hunter22 end",
    }
    corpus(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")

    token_ids = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    assert {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    } == clean_texts | {
        15: f"{make_paragraph(70, 15)} end",
        16: f"{make_paragraph(60, 16)} password=[SECRET] end",
    }


def test_each_stage_handles_edge_case_rows_and_preserves_schema(spark):
    long_text = make_paragraph(50_000, "long")
    typical_text = make_paragraph(60)
    rows = [
        (None, None),
        (1, ""),
        (2, long_text),
        (3, typical_text),
        (3, typical_text),
        (None, make_paragraph(60, 1)),
    ]
    docs = corpus(spark, rows)
    expected_by_stage = [rows[2:], rows[:4] + rows[5:], rows, rows]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        result = materialize(stage(spark, docs, "unused"))
        assert result.dtypes == docs.dtypes
        assert row_counter(result) == row_counter(corpus(spark, expected))
    pieces = corpus_pipeline.pack_sequences(spark, docs, "unused")
    assert pieces.filter("start = 0").count() == len(rows)


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

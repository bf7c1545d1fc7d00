from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    row_counter,
    make_documents,
    make_paragraph,
    random_words,
    table,
    split_words,
)
from tillhouse.llm import substring_dedup
from tillhouse.llm.substring_dedup import nonbranching_paths, without_repeated_passages


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    """Return each row's ID, deduplicated text and number of removed words."""

    def get_ngrams(words: list[str]) -> list[str]:
        return [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        for ngram in get_ngrams(split_words(text)):
            min_id_by_ngram.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in rows:
        words, duplicate_positions = split_words(text), set()
        for i, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                duplicate_positions.update(range(i, i + width))
        remaining_words = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        results.append((doc_id, " ".join(remaining_words), len(duplicate_positions)))
    return results


def run_dedup(spark, rows: list[tuple], width: int, **options) -> list[tuple]:
    deduped_df = without_repeated_passages(
        make_documents(spark, rows), width, report=True, **options
    )
    return [
        (row.doc_id, " ".join(split_words(row.text)), row.n_removed)
        for row in deduped_df.collect()
    ]


@pytest.mark.parametrize("options", [{}, {"waves": 3, "slice_bytes": 300}])
def test_graph_with_branches_and_cycles_matches_brute_force(spark, options):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(120)]
    texts += ["a b " * 30, "b a " * 20, "c " * 40, "c " * 9] + [texts[5]] * 60
    rows = [(rng.randrange(-80, 80), text) for text in texts]
    assert row_counter(run_dedup(spark, rows, 7, **options)) == row_counter(
        brute_force_dedup(rows, 7)
    )


def test_edge_case_rows_match_brute_force(spark):
    long_doc_words = random_words(150_000, "long")
    passage = make_paragraph(13)
    rows = list(enumerate(EDGE_CASE_TEXTS * 2))
    rows += [
        (20, " ".join(long_doc_words)),
        (21, " ".join(w for i, w in enumerate(long_doc_words) if i % 40)),
    ]
    rows += [
        (30, passage),
        (30, passage),
        (30, f"same id {passage}"),
        (31, f"{passage} later"),
    ]
    rows += [
        (None, passage),
        (None, make_paragraph(20, 1)),
        (32, make_paragraph(20, 1)),
    ]
    rows += [
        (33, make_paragraph(12)),
        (34, f"{make_paragraph(15, 2)} {make_paragraph(15, 2)}"),
    ]
    assert row_counter(run_dedup(spark, rows, 13)) == row_counter(
        brute_force_dedup(rows, 13)
    )


def test_preserves_whitespace_and_other_columns(spark):
    docs = make_documents(
        spark, [(1, "b c d"), (2, "\n x\ty\n\nb  c\nd z \n"), (3, None), (4, "b c d")]
    )
    deduped_df = without_repeated_passages(docs, 3)
    assert deduped_df.dtypes == docs.dtypes
    assert {row.doc_id: (row.text, row.spans) for row in deduped_df.collect()} == {
        1: ("b c d", "mine"),
        2: ("\n x\ty\n\nz \n", "mine"),
        3: (None, "mine"),
        4: ("", "mine"),
    }


def test_nonbranching_paths_split_where_walks_merge_or_diverge(spark):
    walks = [(2, 100 + i, 1, i) for i in range(10)] + [
        (3, i, 1, i) for i in range(4, 7)
    ]
    repeated_edges = table(
        spark, walks, "place long, at long, source_place long, source_at long"
    )
    assert row_counter(nonbranching_paths(repeated_edges)) == row_counter(
        [(1, 0, 4), (1, 4, 3), (1, 7, 3)]
    )


def test_edge_hash_collisions_do_not_cause_false_removals(spark, monkeypatch):
    def make_colliding_edges(texts, *_):
        base_offset = texts.filter("place = 1").first().base
        source_columns = lit(1).alias("source_place"), lit(base_offset).alias(
            "source_at"
        )
        return texts.filter("place > 1").select(
            "place", col("base").alias("at"), *source_columns
        )

    monkeypatch.setattr(substring_dedup, "_repeated_edges", make_colliding_edges)
    rows = [(1, "a b c"), (2, "x y z"), (3, "x y z")]
    assert row_counter(run_dedup(spark, rows, 3)) == row_counter(
        brute_force_dedup(rows, 3)
    )


def test_empty_input_returns_no_rows(spark):
    assert run_dedup(spark, [], 13) == []

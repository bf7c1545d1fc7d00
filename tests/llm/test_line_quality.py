from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    row_counter,
    make_paragraph,
    table,
    with_clashing_columns,
    split_words,
)
from tillhouse.llm.line_quality import (
    QualityRules,
    accepted_documents,
    screen_documents,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def make_documents_with_source(spark, rows: list[tuple]):
    return with_clashing_columns(
        table(spark, rows, "doc_id long, text string, source string")
    )


def expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    has_failed = len(words) < 50 or 2 * len(repeated) > len(words)
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, has_failed


def test_metrics_match_brute_force_on_random_edge_case_and_long_texts(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "é ",
        "a\n",
        "#|\n",
        " ",
        "\r\n",
        "c\t",
        "🙂<",
    ]
    texts = [
        "".join(rng.choices(fragments, k=length)) for length in range(120)
    ] + EDGE_CASE_TEXTS
    texts += [
        "x x x",
        "x x x x",
        make_paragraph(49),
        make_paragraph(50),
        "word " * 100_000,
    ]
    texts += [
        f"{make_paragraph(15)} {make_paragraph(n_unique, 1)} {make_paragraph(15)}"
        for n_unique in (29, 30)
    ]
    texts.append(f"{make_paragraph(120_000)} {make_paragraph(9)}")
    rows = [(n, text, str(n)) for n, text in enumerate(texts)] + [
        (None, "a b", None)
    ] * 2

    actual_df = screen_documents(make_documents_with_source(spark, rows)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert row_counter(actual_df) == row_counter(
        (doc_id, *expected_metrics(text)) for doc_id, text, _ in rows
    )


def test_removes_frequent_lines_per_host_and_drops_mostly_boilerplate_documents(spark):
    footer = make_paragraph(30, "footer")
    rows = [
        (n, f"Page {n} of 9\n{make_paragraph(60, n)}\n\n{footer}", "shop")
        for n in range(5)
    ]
    rows += [(5, f" PAGE\t55  of 9 \n{footer}\n{make_paragraph(33, 5)}", "shop")]
    rows += [(6, f"{footer}\n{make_paragraph(30, 6)}", "shop")] * 2
    rows += [(10 + n, f"{make_paragraph(60, n)}\n{footer}", "blog") for n in range(5)]
    rows += [(None, f"Menu\n{make_paragraph(60, n)}", None) for n in range(6)]
    rows += [(100 + n, make_paragraph(70, "copied"), "shop") for n in range(20)]
    docs = make_documents_with_source(spark, rows)

    accepted_df = accepted_documents(docs)
    assert accepted_df.dtypes == docs.dtypes
    assert row_counter(accepted_df.select("doc_id", "text", "Kept")) == row_counter(
        [(n, f"{make_paragraph(60, n)}\n", "mine") for n in range(5)]
        + [(6, make_paragraph(30, 6), "mine")] * 2
        + [(None, make_paragraph(60, n), "mine") for n in range(6)]
        + [(doc_id, text, "mine") for doc_id, text, _ in rows if (doc_id or 0) >= 10]
    )
    rejected_df = screen_documents(docs).filter("NOT kept")
    metrics_df = rejected_df.select(
        "doc_id", "base_failed", "n_removed_lines", "n_removed_words"
    )
    assert row_counter(metrics_df) == row_counter([(5, False, 2, 34)])


def test_removes_lines_only_above_max_line_share(spark):
    texts = [
        make_paragraph(60, n) + "\nrare" * (n < 10) + "\nusual" * (n < 11)
        for n in range(40)
    ]
    rows = [(n, text, "shop") for n, text in enumerate(texts)]
    accepted_df = accepted_documents(
        make_documents_with_source(spark, rows), rules=QualityRules(max_line_share=0.25)
    )
    assert {row.text for row in accepted_df.collect()} == {
        text.removesuffix("\nusual") for _, text, _ in rows
    }


def test_empty_input_returns_no_rows(spark):
    assert screen_documents(make_documents_with_source(spark, [])).isEmpty()

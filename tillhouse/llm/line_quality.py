"""Quality filters for repetition within a document and boilerplate lines across a host's documents.

Only built-in Spark functions are used. Lines are counted by hash and text metrics are computed
before any shuffle, so texts are shuffled only if the caller selects the cleaned `text`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import expand_struct, let, filter_repeated, array_sum
from tillhouse.llm.corpus import (
    ROW_IDENTITY_COLUMNS,
    SPACE,
    WORD,
    run_with_cleanup,
    hint_shuffle_hash,
    null_to_empty,
    unwrap_documents,
    split_words,
    wrap_documents,
)
from tillhouse.sources.scratch import materialize, materialize_all

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `screen_documents`.

    A line is boilerplate if it appears in more than `max_line_documents` of a host's documents and
    in more than the fraction `max_line_share` of them. A document is rejected if less than
    `min_left_percent` of its words remain after boilerplate removal.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_left_percent: int = 50


def screen_documents(
    docs_df: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove boilerplate lines from each `text` and flag the documents that pass the quality rules.

    All input columns are preserved. The following are added, replacing any of the same name:

    - metrics of the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank
      lines that duplicate an earlier line) and `n_repeat_words` (words in a trigram that occurs
      more than once in the text);
    - `base_failed`: the text has too few words or too many repeated words;
    - `n_removed_lines` and `n_removed_words`;
    - `kept`: the text passes the base checks and retains enough words after boilerplate removal.

    Line comparison normalises case, whitespace and numbers. Duplicate texts, including duplicate
    rows, count as one document, so duplication alone does not make a text boilerplate. A null host
    is treated like any other host, and ids may be null or duplicated. A null text has no words,
    fails the checks and stays null. Empty input produces an empty result.
    """
    quality_columns = [
        *_METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    ]
    return unwrap_documents(
        _apply_quality_rules(docs_df, host, rules), docs_df, *quality_columns
    )


def accepted_documents(
    docs_df: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `screen_documents`, with their input columns and cleaned `text`."""
    return unwrap_documents(
        _apply_quality_rules(docs_df, host, rules).filter("kept"), docs_df
    )


def _apply_quality_rules(
    docs_df: DataFrame, host: str, rules: QualityRules
) -> DataFrame:
    wrapped_df = wrap_documents(docs_df, host)
    boilerplate_df = run_with_cleanup(
        docs_df.sparkSession, lambda: _find_boilerplate_lines(wrapped_df, host, rules)
    )
    metrics_df = wrapped_df.select(
        "*", expand_struct(_compute_text_metrics(null_to_empty("text")))
    )

    n_words = col("n_words")
    text = col("text")
    line_numbers = col("line_numbers")
    removed_words = coalesce("removed_words", lit(0))
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    fails_base_checks = (n_words < rules.min_words) | is_repetitive
    has_excess_boilerplate = (
        100 * (n_words - removed_words) < rules.min_left_percent * n_words
    )
    return metrics_df.join(
        hint_shuffle_hash(boilerplate_df), ROW_IDENTITY_COLUMNS, "left"
    ).withColumns(
        {
            "text": when(line_numbers.isNull(), text).otherwise(
                _remove_lines(text, line_numbers)
            ),
            "base_failed": fails_base_checks,
            "kept": ~fails_base_checks & ~has_excess_boilerplate,
            "n_removed_lines": coalesce(array_size(line_numbers), lit(0)).cast("long"),
            "n_removed_words": removed_words,
        }
    )


def _find_boilerplate_lines(
    wrapped_df: DataFrame, host: str, rules: QualityRules
) -> DataFrame:
    """Return the boilerplate `line_numbers` and `removed_words` for each affected document."""
    collapsed_line = regexp_replace(lower("line"), rf"{SPACE}{{2,}}|[\x09-\x0D]", " ")
    normalised_line = col("normal")
    space_count = octet_length(normalised_line) - octet_length(
        replace(normalised_line, lit(" "), lit(""))
    )
    lines_df = materialize(
        wrapped_df.select(
            *ROW_IDENTITY_COLUMNS,
            xxhash64(col("row")[host]).alias("host"),
            posexplode(split("text", "\n")).alias("number", "line"),
        )
        .filter(col("line").rlike(WORD))
        .withColumn("normal", trim(regexp_replace(collapsed_line, "[0-9]+", "0")))
        .select(
            *ROW_IDENTITY_COLUMNS,
            "host",
            "number",
            xxhash64(normalised_line),
            space_count + 1,
        )
        .toDF(*ROW_IDENTITY_COLUMNS, "host", "number", "line", "words")
    )

    doc_count = count_distinct("digest")
    frequent_lines_df, host_counts_df = materialize_all(
        lines_df.groupBy("host", "line")
        .agg(doc_count.alias("holders"))
        .filter(col("holders") > rules.max_line_documents),
        lines_df.groupBy("host").agg(doc_count.alias("documents")),
    )
    exceeds_max_share = col("holders") > rules.max_line_share * col("documents")
    boilerplate_df = materialize(
        frequent_lines_df.join(host_counts_df, "host")
        .filter(exceeds_max_share)
        .select("host", "line")
    )
    return (
        lines_df.join(boilerplate_df, ["host", "line"], "left_semi")
        .groupBy(*ROW_IDENTITY_COLUMNS)
        .agg(collect_set(struct("number", "words")).alias("lines"))
        .select(
            *ROW_IDENTITY_COLUMNS,
            col("lines.number").alias("line_numbers"),
            array_sum(col("lines.words")).alias("removed_words"),
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return transform(remaining_indices, lambda index: get(lines, index))

    return array_join(let(split(text, "\n"), get_remaining_lines), "\n")


def _compute_text_metrics(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def build_metrics(words: Column) -> Column:
        values = [
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(_SYMBOL)),
            let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            _count_repeated_words(words),
        ]
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(_METRIC_COLUMNS, values)
            )
        )

    return let(split_words(text), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Sorting integers is much cheaper than sorting strings, so each n-gram is first sorted as a hash
    packed with its position. Only n-grams with duplicate hashes are compared word for word.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_WINDOW_WORDS)]

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return array_sum(transform(gaps, lambda gap: least(gap, lit(_WINDOW_WORDS))))

    packed_hashes = transform(
        sequence(lit(0), size(words) - _WINDOW_WORDS),
        lambda start: shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidate_starts = transform(
        filter_repeated(packed_hashes, lambda item: shiftright(item, 32)),
        lambda item: item.bitwiseAND(2**32 - 1).cast("int"),
    )
    candidate_ngrams = transform(
        candidate_starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("at")
        ),
    )
    starts = sort_array(
        filter_repeated(candidate_ngrams, lambda item: item["words"])["at"]
    )
    return when(
        size(words) > _WINDOW_WORDS, let(starts, count_covered_words)
    ).otherwise(0)

"""Tests for secret scanning. All credentials in this module are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col
from tests.llm.texts import row_counter, table
from tillhouse.llm import randomness

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
PATTERNS = {
    "assign": (ASSIGNMENT, 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}
ORDINARY_TOKENS = [
    "Donaudampfschifffahrtsgesellschaft",
    "getUserAccountBalance2024Summary",
    "AbstractSingletonProxyFactoryBean2",
    "/usr/local/lib/Python3/site-packages",
    "Quarterly_Report_2024_final_version",
    "com/Example/projects/2024/overview",
    "internationalization2020",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "00000000000000000000A1",
    "12345678901234567890123",
    "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
]


def expected_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_keys(length: int, count: int) -> list[tuple[str, str]]:
    rng = random.Random(length)
    return [
        (name, "".join(rng.choices("".join(char_classes), k=length)))
        for name, char_classes in randomness.ENCODINGS.items()
        for _ in range(count)
    ]


def test_random_key_scores_are_standard_normal(spark):
    keys = table(spark, random_keys(120, 250), "name string, key string")
    keys = keys.withColumn("encoding", randomness.detect_encoding(col("key")))
    score_funcs = (
        randomness.uniformity_score,
        randomness.runs_score,
        randomness.serial_score,
    )
    arguments = col("key"), col("encoding")
    results = keys.select(
        col("name") == col("encoding.name"),
        randomness.p_value(*arguments) < 0.05,
        *(score_func(*arguments) for score_func in score_funcs),
    )
    results = results.toDF(
        "inferred", "rejected", "uniformity", "runs", "serial"
    ).toPandas()
    assert results.pop("inferred").mean() > 0.98
    assert 0.03 < results.pop("rejected").mean() < 0.08
    assert (results.mean().abs() < 0.1).all() and (
        (results.std() - 1).abs() < 0.1
    ).all()


def test_benjamini_hochberg_cutoff_steps_up_past_p_value_above_its_threshold(spark):
    p_value_families = [([0.5, 0.04, 0.045, 0.09],), ([0.2],), ([],)]
    df = table(spark, p_value_families, "p array<double>")
    cutoffs = df.select(randomness.benjamini_hochberg_cutoff(col("p"), 0.1))
    assert row_counter(cutoffs) == row_counter([(0.045,), (-1.0,), (-1.0,)])

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
from pyspark.sql.functions import col, lit

from tests.llm.texts import table
from tillhouse.llm import arrays
from tillhouse.llm.sets import pairwise_intersection_sizes


def test_prefix_scan_computes_cumulative_sums(spark):
    lists = [
        [random.Random(n * i).randrange(9) for i in range(n)]
        for n in [*range(40), 5000]
    ]
    df = table(spark, zip(lists), "values array<int>")
    sums = df.select(
        "values", arrays.prefix_scan(col("values"), lambda a, b: a + b)
    ).collect()
    assert all(actual == list(accumulate(values)) for values, actual in sums)


def test_merges_nested_adjacent_and_duplicate_spans(spark):
    df = table(
        spark,
        [([(9, 12), (1, 6), (2, 3), (6, 7), (9, 12), (14, 20)],), ([],)],
        "spans array<struct<start: int, end: int>>",
    )
    merged_spans = arrays.merged(col("spans"))
    actual = df.select(merged_spans, arrays.span_gaps(merged_spans, lit(20))).collect()
    assert sorted([list(map(tuple, spans)) for spans in row] for row in actual) == [
        [[], [(0, 20)]],
        [[(1, 7), (9, 12), (14, 20)], [(0, 1), (7, 9), (12, 14), (20, 20)]],
    ]


def test_pairwise_intersection_sizes_match_python_sets():
    sets = [
        set(random.Random(n).sample(range(9000), n))
        for n in (0, 1, 40, 5000, 6000, 7000)
    ]
    actual = pairwise_intersection_sizes(
        [np.array(list(values), np.int64) for values in sets]
    )
    assert actual.tolist() == [[len(left & right) for right in sets] for left in sets]

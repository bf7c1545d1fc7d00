"""Synthetic test texts and helpers for loading them into Spark DataFrames."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = [
    "place",
    "digest",
    "row",
    "node",
    "spans",
    "Kept",
    "n_words",
    "ids",
    "odd.name",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  two\u00a0words\x1c and  \n\n gaps \u2003 here\n",
    "İstanbul ΟΔΟΣ ſ'S straße e\u0301 naïve 🙂👩\u200d👩\u200d👧 漢字。かな 한글 ١٢٣ \ufeffx\x00y",
    "it's we'LL 12345 <|endoftext|>x <|startoftext|> <|ENDOFTEXT|> a\x85b",
]


def random_words(length: int, seed: object = 0) -> list[str]:
    """Generate random words whose n-grams are unlikely to repeat by chance."""
    rng = random.Random(str(seed))
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(length)]


def make_paragraph(length: int, seed: object = 0) -> str:
    return " ".join(random_words(length, seed))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with internal names."""
    return with_clashing_columns(table(spark, rows, "doc_id long, text string"))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def row_counter(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def brute_force_clusters(
    ids: Sequence, is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Compare all pairs of rows and return (id, degree, cluster_id, id == cluster_id) per row."""
    degrees = Counter()
    clusters = [{row} for row in range(len(ids))]
    for left, right in combinations(range(len(ids)), 2):
        if is_linked(left, right):
            degrees.update((left, right))
            if clusters[left] is not clusters[right]:
                clusters[left] |= clusters[right]
                for row in clusters[right]:
                    clusters[row] = clusters[left]
    cluster_ids = [
        min({ids[row] for row in members} - {None}, default=None)
        for members in clusters
    ]
    return [
        (row_id, degrees[row], cluster_ids[row], row_id == cluster_ids[row])
        for row, row_id in enumerate(ids)
    ]

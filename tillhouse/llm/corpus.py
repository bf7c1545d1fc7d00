"""Shared helpers for corpus operators: word splitting, row identity and result materialization."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract_all,
    struct,
    xxhash64,
)

from tillhouse.session import default_settings
from tillhouse.sources.scratch import materialize_result

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Ids may be null or duplicated, so results are joined back to rows on the id and a content hash.
ROW_IDENTITY_COLUMNS = ["place", "digest"]
_NULL_ID_SORT_KEY = 2**63 - 1

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table, such as `documents`, `pages` or `embeddings`, from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace without normalizing it. Null text gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def id_to_sort_key(id_column: str) -> Column:
    """Convert an integer id to a non-null sort key that orders nulls last."""
    return coalesce(col(id_column).cast("long"), lit(_NULL_ID_SORT_KEY))


def sort_key_to_id(sort_key: Column) -> Column:
    return nullif(sort_key, lit(_NULL_ID_SORT_KEY))


def wrap_documents(docs: DataFrame, *context_columns: str) -> DataFrame:
    """Project documents to `ROW_IDENTITY_COLUMNS`, `text` and a `row` struct of all other columns.

    This prevents name collisions between `docs` and intermediate columns. `context_columns` are
    the columns besides `text` that affect an operator's result, and are included in the hash.
    """
    other_columns = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    ]
    return docs.select(
        id_to_sort_key("doc_id").alias("place"),
        xxhash64(null_to_empty("text"), *context_columns).alias("digest"),
        "text",
        struct(*other_columns).alias("row"),
    )


def unwrap_documents(
    wrapped_df: DataFrame, docs: DataFrame, *result_columns: str
) -> DataFrame:
    """Restore the columns of `docs`; `result_columns` replace same-named ones or are appended."""
    columns = {name.lower(): col("row")[name].alias(name) for name in docs.columns}
    columns |= {name: col(name) for name in ("text", *result_columns)}
    return wrapped_df.select(*columns.values())


def hint_shuffle_hash(result_df: DataFrame) -> DataFrame:
    """Mark operator results as the build side of a shuffle hash join.

    Results grow with the corpus, so they are never broadcast. A hash join avoids sorting the texts.
    """
    return result_df.hint("shuffle_hash")


def run_with_cleanup(
    spark: SparkSession, compute_result: Callable[[], DataFrame]
) -> DataFrame:
    """Run a computation with materialized steps, keeping only its result in the shared folder.

    Each step's shuffle files are deleted once it is materialized, so peak disk usage depends on
    the largest step rather than all steps combined. Text is sent to Python in small Arrow batches.
    """
    with default_settings(spark, _LOW_FOOTPRINT_CONF):
        return materialize_result(spark, compute_result)

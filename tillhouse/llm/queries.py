"""Queries that run each operator on a full corpus table and return compact, comparable results.

The corpus folder contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding, label). Texts, token IDs and
payloads are returned as digests; call the operators directly for the full values. Tokenizers are
loaded from `TOKENIZER_DIR`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    octet_length,
    sha1,
    sha2,
    size,
    when,
)

from tillhouse.llm import bpe, language_id, packing, warc
from tillhouse.llm.chunks import tokenizer_file
from tillhouse.llm.corpus import read_table, split_words
from tillhouse.llm.embedding_dedup import near_duplicate_vectors
from tillhouse.llm.html_text import extract_pages
from tillhouse.llm.jaccard_join import find_near_duplicates
from tillhouse.llm.line_quality import screen_documents
from tillhouse.llm.substring_dedup import without_repeated_passages
from tillhouse.sources.scratch import materialize, scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _read_documents(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    return read_table(spark, folder, "documents").select(
        "doc_id", "text", *extra_columns
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's connected component and same-label matches (cosine threshold 0.98)."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word-level BPE token count and digests of its IDs and decoded text."""
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    return bpe.encode_documents(
        _read_documents(spark, folder), tokenizer_path, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip pages through WARC archives, storing duplicate payloads as revisit records."""
    archives = warc.write_archives(
        read_table(spark, folder, "pages"), scratch_path(spark, "warc")
    )
    records = warc.read_archives(archives).select(
        col("headers")["warc-page-id"].cast("long").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_id",
        "record_type",
        "refers_to",
    )
    resolved = warc.with_originals(
        materialize(records), "page_id", "payload_bytes", "payload_digest"
    )

    def resolve_payload_field(name: str) -> Column:
        is_revisit = col("record_type") == "revisit"
        return when(is_revisit, col("original")[name]).otherwise(col(name)).alias(name)

    return resolved.select(
        "page_id",
        resolve_payload_field("payload_bytes"),
        resolve_payload_field("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` split from training."""
    docs = _read_documents(spark, folder, "lang")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language_id.fit_language_model(docs.filter(~is_held_out))
    predictions = language_id.predict_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition and boilerplate metrics and its quality filter result."""
    return screen_documents(_read_documents(spark, folder, "source")).drop(
        "text", "source"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page, stripping boilerplate and markup."""
    return extract_pages(read_table(spark, folder, "pages"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicate cluster and matches (word 5-gram Jaccard threshold 0.8)."""
    return find_near_duplicates(_read_documents(spark, folder))


def passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents; return word counts and kept-text digests."""
    deduplicated = without_repeated_passages(
        _read_documents(spark, folder), report=True
    )
    return deduplicated.withColumn("kept", split_words("text")).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 byte-level tokens and return the pieces."""
    pieces = packing.pack_documents(
        _read_documents(spark, folder), tokenizer_file(BYTE_TOKENIZER)
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")

"""Run a single operator as a Spark application: `python -m tillhouse.llm STEP INPUT OUTPUT`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.llm import language_id, packing, warc
from tillhouse.llm.bpe import decode_documents, encode_documents
from tillhouse.llm.embedding_dedup import near_duplicate_vectors
from tillhouse.llm.html_text import extract_pages
from tillhouse.llm.jaccard_join import without_near_duplicates
from tillhouse.llm.line_quality import accepted_documents
from tillhouse.llm.secret_scan import redact_documents
from tillhouse.llm.substring_dedup import without_repeated_passages
from tillhouse.session import build_session


def _identify_languages(docs: DataFrame) -> DataFrame:
    return language_id.predict_languages(docs, language_id.fit_language_model(docs))


def _pack_sequences(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    return packing.assemble_sequences(packing.pack_documents(docs, tokenizer_path))


TABLE_STEPS = {
    "extract-articles": extract_pages,
    "identify-languages": _identify_languages,
    "filter-quality": accepted_documents,
    "drop-near-duplicates": without_near_duplicates,
    "link-embeddings": near_duplicate_vectors,
    "cut-passages": without_repeated_passages,
    "mask-secrets": redact_documents,
}
TOKEN_STEPS = {
    "encode": encode_documents,
    "decode": decode_documents,
    "pack": _pack_sequences,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "tillhouse.llm", description="Run one step of preparing text."
    )
    parser.add_argument(
        "step", choices=["write-warc", "read-warc", *TABLE_STEPS, *TOKEN_STEPS]
    )
    parser.add_argument(
        "input", help="a Parquet table, or for read-warc a folder of archives"
    )
    parser.add_argument("output", help="a new folder")
    parser.add_argument(
        "--tokenizer", help="its JSON file, for encode, decode and pack"
    )
    args = parser.parse_args(argv)
    if args.step in TOKEN_STEPS and not args.tokenizer:
        parser.error(f"{args.step} needs --tokenizer")

    spark = build_session()
    if args.step == "write-warc":
        warc.write_archives(spark.read.parquet(args.input), args.output)
        return
    if args.step == "read-warc":
        result_df = warc.read_archives(warc.list_archives(spark, args.input))
    elif args.step in TOKEN_STEPS:
        result_df = TOKEN_STEPS[args.step](
            spark.read.parquet(args.input), args.tokenizer
        )
    else:
        result_df = TABLE_STEPS[args.step](spark.read.parquet(args.input))
    result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()

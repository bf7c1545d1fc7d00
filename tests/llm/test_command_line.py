from __future__ import annotations

import pytest

from tests.llm.texts import row_counter, table
from tillhouse.llm.__main__ import main
from tillhouse.llm.chunks import tokenizer_file
from tillhouse.llm.queries import BYTE_TOKENIZER


@pytest.fixture
def chain(spark, tmp_path):
    """Return a helper that runs CLI steps in order on a DataFrame and reads the final output."""

    def run_steps(df, *steps: str):
        df.write.parquet(f"{tmp_path}/0")
        for i, step in enumerate(steps):
            io_paths = f"{tmp_path}/{i}", f"{tmp_path}/{i + 1}"
            main([step, *io_paths, "--tokenizer", tokenizer_file(BYTE_TOKENIZER)])
        return spark.read.parquet(f"{tmp_path}/{len(steps)}")

    return run_steps


def test_masked_text_round_trips_through_encode_and_decode(spark, chain):
    # The password is a dummy test value.
    docs = table(spark, [(1, "né password=hunter22")], "doc_id long, text string")
    decoded = chain(docs, "mask-secrets", "encode", "decode")
    assert row_counter(decoded) == row_counter([(1, "né password=[SECRET]")])


def test_pages_round_trip_through_warc(spark, chain):
    pages = table(
        spark, [(1, "http://a.test/", "<p>")], "page_id long, url string, html string"
    )
    [record] = chain(pages, "write-warc", "read-warc").collect()
    assert (record.url, record.payload) == ("http://a.test/", b"<p>")


def test_pack_requires_tokenizer_argument():
    with pytest.raises(SystemExit, match="2"):
        main(["pack", "documents", "sequences"])

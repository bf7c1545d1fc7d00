"""Order-preserving packing of documents into training sequences, split at natural boundaries.

The corpus is ordered by ID and divided into shards of roughly equal size. Within a shard, dynamic
programming selects the cuts that minimise padding plus a penalty for each cut inside a document.
Sharding depends only on the data, so task retries and reruns produce the same sequences.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.byte_tokens import ByteTokens
from tillhouse.llm.chunks import ID_BYTES
from tillhouse.llm.corpus import null_to_empty, id_to_sort_key
from tillhouse.llm.tasks import Batches, find_run_bounds, map_batches, cache_per_worker
from tillhouse.operators.ordered import running_total, with_running_aggregates
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

# Aggregate sizes per cell (a range of adjacent IDs) to keep the shard assignment table small.
_CELL_BITS = 6
_SEQUENCE_BITS = 32
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and cut penalties, with penalties measured in padding tokens.

    Cuts between documents have no penalty. A sentence longer than `long_sentence` tokens may be cut
    every `long_sentence` tokens. Each shard holds about `shard_bytes` of text, and its last
    sequence may be short.
    """

    window: int = 2048
    end_id: int = 1
    sentence_penalty: int = 8
    mid_sentence_penalty: int = 32
    long_sentence: int = 64
    shard_bytes: int = 4 << 20


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents (`doc_id`, `text`), returning one row per document piece.

    Each document is terminated by `end_id`. A piece holds `length` of the document's `doc_tokens`
    token IDs, beginning at `start` and stored in `ids` as little-endian 32-bit integers. It is
    placed at `offset` in sequence `sequence_id`. Sequence IDs increase with document IDs, with a
    gap at each shard boundary.

    Null or empty text yields only `end_id`, and long text spans as many sequences as needed.
    Null IDs sort last, ties are broken by text, and duplicate rows are all packed. Rows are
    hash-distributed only when a single ID would fill several shards, in which case its rows and
    those of adjacent IDs are spread across those shards. Other columns are ignored, and empty
    input returns an empty result.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts = docs.select(
        col("doc_id").cast("long"),
        shiftright(id_to_sort_key("doc_id"), _CELL_BITS).alias("cell"),
        null_to_empty("text").alias("text"),
    )
    shard = col("first_shard") + pmod(xxhash64("doc_id", "text"), col("shards"))
    # Tokenization is CPU-heavy per byte, so set the partition count to prevent AQE coalescing.
    sorted_docs = (
        texts.join(_assign_cell_shards(texts, config.shard_bytes), "cell")
        .select(shard.alias("shard"), "doc_id", "text")
        .repartition(get_shuffle_partitions(spark), "shard")
        .sortWithinPartitions("shard", asc_nulls_last("doc_id"), "text")
    )

    def pack_partition(batches: Batches) -> Batches:
        next_sequence_id = 0
        for shard, chunk in _iter_shard_chunks(batches, 2 * config.shard_bytes):
            next_sequence_id = max(next_sequence_id, shard << _SEQUENCE_BITS)
            pieces = _pack_chunk(
                chunk,
                cache_per_worker(tokenizer_broadcast, ByteTokens),
                config,
                next_sequence_id,
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    return map_batches(sorted_docs, pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = PackingConfig.window
) -> DataFrame:
    """Combine pieces into one row per `sequence_id` with `ids`, `length`, `doc_ids` and `padding`.

    `padding` is the number of tokens a trainer adds to fill the window, or 0 if the length is a
    power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    length = col("length")
    is_power_of_two = length.bitwiseAND(length - 1) == 0
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            "length",
            col("parts.doc_id").alias("doc_ids"),
            when(is_power_of_two, 0).otherwise(window - length).alias("padding"),
        )
    )


def find_optimal_cuts(
    boundaries: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the cuts, from 0 to the last boundary, that minimise padding plus penalties.

    Boundaries must be increasing and at most `window` apart. A sequence from i to j needs
    `window - (j - i)` padding tokens, so `cost(j) + j` equals `window + penalty(j)` plus the
    minimum `cost(i) + i` within one window before j. A monotonic queue tracks this sliding-window
    minimum, giving linear time. Ties favour later cuts.
    """
    # Each entry is (cost + boundary, boundary, backpointer to the previous cut's entry).
    entry = (0, 0, None)
    queue = deque([entry])
    for boundary, penalty in zip(boundaries, penalties):
        while boundary - queue[0][1] > window:
            queue.popleft()
        entry = (queue[0][0] + window + penalty, boundary, queue[0])
        while queue[-1][0] >= entry[0]:
            queue.pop()
        queue.append(entry)

    cuts = []
    while entry:
        _, boundary, entry = entry
        cuts.append(boundary)
    return cuts[::-1]


def _assign_cell_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each cell a `first_shard` from its byte offset, and a shard count in `shards`."""
    cell_bytes = col("bytes")
    cells = texts.groupBy("cell").agg(
        F.sum(octet_length("text") + 1).alias("bytes"), count("*").alias("rows")
    )
    cells = materialize(cells).withColumn("corpus", lit(0))
    cell_offsets = with_running_aggregates(
        cells, ["corpus"], ["cell"], {"end": running_total(cell_bytes)}
    )
    num_full_shards = when(
        col("rows") > 1 << _CELL_BITS, floor(cell_bytes / shard_bytes)
    )
    return materialize(
        cell_offsets.select(
            "cell",
            floor((col("end") - cell_bytes) / shard_bytes).alias("first_shard"),
            greatest(num_full_shards, lit(1)).alias("shards"),
        )
    )


def _iter_shard_chunks(
    batches: Batches, max_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (shard, rows) chunks, splitting shards that long texts push past `max_bytes`."""

    def iter_keyed_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        bytes_by_shard = Counter()
        for batch in batches:
            for start, end in find_run_bounds(batch["shard"].to_numpy()):
                rows = batch[start:end]
                shard = batch["shard"][start].as_py()
                sizes = pc.binary_length(rows["text"]).to_numpy() + 1
                chunk_ids = (
                    bytes_by_shard[shard] + np.cumsum(sizes) - sizes
                ) // max_bytes
                bytes_by_shard[shard] += sizes.sum()
                for chunk_start, chunk_end in find_run_bounds(chunk_ids):
                    yield (shard, chunk_ids[chunk_start]), rows[chunk_start:chunk_end]

    for (shard, _), slices in groupby(iter_keyed_slices(), itemgetter(0)):
        yield shard, pa.concat_batches([rows for _, rows in slices])


def _find_cut_candidates(
    is_sentence_end: np.ndarray, doc_ends: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the candidate cut positions and their penalties."""
    sentence_ends = np.flatnonzero(is_sentence_end) + 1
    stride = min(config.long_sentence, config.window)
    sentence_lengths = np.diff(sentence_ends, prepend=0)
    segment_counts = -(-sentence_lengths // stride)
    last_segment_idx = np.cumsum(segment_counts) - 1
    remaining_segments = np.repeat(last_segment_idx, segment_counts) - np.arange(
        segment_counts.sum()
    )
    boundaries = np.repeat(sentence_ends, segment_counts) - remaining_segments * stride

    penalties = np.where(
        remaining_segments > 0, config.mid_sentence_penalty, config.sentence_penalty
    )
    penalties[np.searchsorted(boundaries, doc_ends)] = 0
    return boundaries.tolist(), penalties.tolist()


def _pack_chunk(
    chunk: pa.RecordBatch,
    tokenizer: ByteTokens,
    config: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    encoded = tokenizer.encode(chunk["text"])
    text_token_ids = encoded.values.to_numpy()
    text_ends = encoded.offsets.to_numpy()[1:]
    token_ids = np.insert(text_token_ids, text_ends, config.end_id).astype("<u4")
    is_sentence_end = np.insert(
        tokenizer.sentence_ends(text_token_ids), text_ends, True
    )
    doc_bounds = encoded.offsets.to_numpy() + np.arange(len(chunk) + 1)
    candidates = _find_cut_candidates(is_sentence_end, doc_bounds[1:], config)
    cuts = np.array(find_optimal_cuts(*candidates, config.window))

    piece_bounds = np.union1d(cuts, doc_bounds)
    starts = piece_bounds[:-1]
    doc_idx = np.searchsorted(doc_bounds, starts, "right") - 1
    sequence_idx = np.searchsorted(cuts, starts, "right") - 1
    buffers = [
        None,
        pa.py_buffer((ID_BYTES * piece_bounds).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "start": starts - doc_bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
            "doc_tokens": np.diff(doc_bounds)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": starts - cuts[sequence_idx],
        }
    )

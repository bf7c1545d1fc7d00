"""Deduplicate passages seen in earlier documents using a compacted de Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a
walk along these edges.

1. Group edge occurrences by hash. An edge repeated in a later document is identified by its
   *source*, the position of its first occurrence.
2. Colour each repeated edge by the walks that use it. Merge consecutive edges of the same colour
   by joining on their shared node, since no walk branches in or out there. This leaves the
   endpoints of the non-branching paths.
3. Read and compare the words at every occurrence of each path, so that a 64-bit hash collision
   cannot cause text to be removed.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    inline,
    lead,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import span_gaps, let, merged, span, array_sum
from tillhouse.llm.corpus import (
    ROW_IDENTITY_COLUMNS,
    SPACE,
    WORD,
    run_with_cleanup,
    hint_shuffle_hash,
    unwrap_documents,
    split_words,
    wrap_documents,
)
from tillhouse.llm.sets import factorize, window_hashes, word_hashes
from tillhouse.llm.tasks import (
    Batches,
    as_bytes,
    find_run_bounds,
    map_batches,
    map_groups,
    slice_batches,
)
from tillhouse.operators.frames import union_all
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

# A position consists of a document ID and `at`, the word index plus a base offset. The offset is
# derived from the text's hash so that different texts with the same ID do not overlap.
_WORD_INDEX_BITS = 32
_OCCURRENCE_DTYPE = np.dtype(
    [("edge", np.uint64), ("at", np.int64), ("place", np.int64)]
)
_SOURCE_COLUMNS = ["source_place", "source_at"]


def without_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    report: bool = False,
    waves: int = 2,
    slice_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove from `text` every word in a window that also occurs under a smaller `doc_id`.

    Windows are matched against the original input. Words are removed with their trailing
    whitespace, and all other formatting is preserved. No rows or columns are dropped. If `report`
    is set, the columns `removed` (word index spans) and `n_removed` are added or overwritten.

    Edges are shuffled in `waves` passes, each requiring one scan and its share of the disk space.
    A task processes about `slice_bytes` of text at a time. Neither setting affects the result.

    Null texts and texts shorter than a window are unchanged. Rows with the same ID, including
    duplicate rows, are not deduplicated against each other. Rows with a null ID are unchanged and
    excluded from matching. Empty input returns an empty result.
    """
    wrapped_docs = wrap_documents(docs)
    base_offset = shiftleft(
        shiftrightunsigned("digest", _WORD_INDEX_BITS + 2), _WORD_INDEX_BITS
    )
    texts = wrapped_docs.filter(col("row.doc_id").isNotNull()).select(
        *ROW_IDENTITY_COLUMNS, base_offset.alias("base"), "text"
    )

    def find_duplicate_spans() -> DataFrame:
        duplicates = _repeated_edges(texts, window_words, waves, slice_bytes)
        paths = materialize(nonbranching_paths(duplicates))
        sources = paths.toDF("place", "at", "edges")
        duplicate_paths = duplicates.join(paths, _SOURCE_COLUMNS).select(
            *sources.columns
        )
        return _find_verified_spans(texts, sources.union(duplicate_paths), window_words)

    text = col("text")
    removed = coalesce("spans", array())
    deduplicated = wrapped_docs.join(
        hint_shuffle_hash(run_with_cleanup(docs.sparkSession, find_duplicate_spans)),
        ROW_IDENTITY_COLUMNS,
        "left",
    ).withColumns(
        {
            "text": when(size(removed) > 0, _remove_spans(text, removed)).otherwise(
                text
            ),
            "removed": removed,
            "n_removed": array_sum(
                transform(
                    removed, lambda word_span: word_span["end"] - word_span["start"]
                )
            ),
        }
    )
    return unwrap_documents(
        deduplicated, docs, *(("removed", "n_removed") if report else ())
    )


def _repeated_edges(
    texts: DataFrame, width: int, waves: int, slice_bytes: int
) -> DataFrame:
    """Return the position and source position of each window also found under a smaller ID."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        math.ceil(total_bytes / waves / slice_bytes),
        get_shuffle_partitions(texts.sparkSession),
    )
    assign_buckets = partial(
        _bucket_edges, width=width, waves=waves, buckets=buckets, max_bytes=slice_bytes
    )
    schema = "place long, at long, source_place long, source_at long"

    def process_wave(wave: int) -> DataFrame:
        bucketed = map_batches(
            texts, partial(assign_buckets, wave=wave), "bucket long, occurrences binary"
        )
        return materialize(map_groups(bucketed, ["bucket"], _match_edges, schema))

    return union_all(map(process_wave, range(waves)))


def _extract_occurrences(
    batch: pa.RecordBatch, width: int, wave: int, waves: int
) -> np.ndarray:
    """Return this wave's edge occurrences from the batch's distinct rows, sorted by position."""
    row_keys = np.column_stack([batch[name] for name in ("place", "base", "digest")])
    batch = batch.take(np.unique(row_keys, axis=0, return_index=True)[1])
    edges_by_row = [
        window_hashes(word_hashes(text), width) for text in as_bytes(batch["text"])
    ]
    edge_counts = np.array([len(row_edges) for row_edges in edges_by_row])
    edges = np.concatenate(edges_by_row)
    selected_idx = np.flatnonzero((edges >> 48) % waves == wave)
    row_idx = np.repeat(np.arange(len(edges_by_row)), edge_counts)[selected_idx]

    occurrences = np.empty(len(selected_idx), _OCCURRENCE_DTYPE)
    occurrences["edge"] = edges[selected_idx]
    occurrences["place"] = batch["place"].to_numpy()[row_idx]
    occurrences["at"] = (
        batch["base"].to_numpy() - (np.cumsum(edge_counts) - edge_counts)
    )[row_idx] + selected_idx
    return occurrences


def _find_sources(sorted_occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each occurrence's source index and whether that source is in an earlier document."""
    edge_codes = factorize(sorted_occurrences["edge"])
    source_idx = np.flatnonzero(np.diff(np.maximum.accumulate(edge_codes), prepend=-1))[
        edge_codes
    ]
    return (
        source_idx,
        sorted_occurrences["place"][source_idx] < sorted_occurrences["place"],
    )


def _bucket_edges(
    batches: Batches, width: int, wave: int, waves: int, buckets: int, max_bytes: int
) -> Batches:
    """Serialize occurrences into one row per slice and bucket, far smaller than one row each.

    Only occurrences from an edge's first document in a slice go to its hash bucket. Later ones form
    a separate group with that first occurrence as their source, which avoids skew from hot keys.
    """
    for batch in slice_batches(batches, "text", max_bytes):
        occurrences = _extract_occurrences(batch, width, wave, waves)
        source_idx, is_duplicate = _find_sources(occurrences)
        first_occurrences = occurrences[~is_duplicate]
        bucket_ids = ((first_occurrences["edge"] >> 8) % buckets).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        first_occurrences, bucket_ids = first_occurrences.take(order), bucket_ids[order]
        payloads = {
            int(bucket_ids[start]): first_occurrences[start:end].tobytes()
            for start, end in find_run_bounds(bucket_ids)
        }

        in_local_group = is_duplicate.copy()
        in_local_group[source_idx[is_duplicate]] = True
        if in_local_group.any():
            local_payload = occurrences[in_local_group].tobytes()
            payloads[~(xxh3_64_intdigest(local_payload) >> 1)] = local_payload
        columns = [
            pa.array(payloads.keys(), pa.int64()),
            pa.array(payloads.values(), pa.binary()),
        ]
        yield pa.record_batch(columns, ["bucket", "occurrences"])


def _match_edges(bucket: pa.Table) -> pa.Table:
    occurrences = np.frombuffer(
        b"".join(payload.as_buffer() for payload in bucket["occurrences"]),
        _OCCURRENCE_DTYPE,
    )
    edge_codes = factorize(occurrences["edge"])
    occurrences = occurrences[np.bincount(edge_codes)[edge_codes] > 1]
    occurrences = occurrences.take(
        np.lexsort((occurrences["at"], occurrences["place"]))
    )
    sources, is_duplicate = _find_sources(occurrences)
    duplicates = occurrences[is_duplicate]
    sources = occurrences.take(sources[is_duplicate])
    columns = [duplicates["place"], duplicates["at"], sources["place"], sources["at"]]
    return pa.table(columns, ["place", "at", *_SOURCE_COLUMNS])


def nonbranching_paths(duplicates: DataFrame) -> DataFrame:
    """Compact repeated edges into maximal paths, each with its starting source and `edges` count.

    A walk's offset from the source is constant while it follows that source, so an edge's colour
    is its set of (document, offset) pairs, represented as a sum of hashes.
    """
    walk_hash = xxhash64("place", col("at") - col("source_at"))
    colour = xxhash64(F.sum(shiftright(walk_hash, 32)), F.sum(walk_hash % (1 << 31)))
    edges = materialize(
        duplicates.groupBy(*_SOURCE_COLUMNS).agg(colour.alias("colour"))
    )

    outgoing = edges.withColumn("leaves", lit(True))
    incoming = edges.withColumns(
        {"source_at": col("source_at") + 1, "enters": lit(True)}
    )
    nodes = outgoing.join(incoming, ["source_at", "source_place", "colour"], "full")
    endpoints = nodes.filter(col("leaves").isNull() | col("enters").isNull())

    path_window = Window.partitionBy("source_place", "colour").orderBy("source_at")
    path_lengths = endpoints.withColumn(
        "edges", lead("source_at").over(path_window) - col("source_at")
    )
    return path_lengths.filter("leaves").select(*_SOURCE_COLUMNS, "edges")


def _find_verified_spans(
    texts: DataFrame, occurrences: DataFrame, width: int
) -> DataFrame:
    """Return each document's `spans` to remove: paths whose words also occur under a smaller ID."""
    start = col("at") % (1 << _WORD_INDEX_BITS)
    candidate_spans = occurrences.groupBy(
        "place", (col("at") - start).alias("base")
    ).agg(collect_set(span(start, start + col("edges") + width - 1)).alias("spans"))

    def hash_passages(words: Column) -> Column:
        def hash_passage(word_span: Column) -> Column:
            digest = unhex(sha2(array_join(_slice_span(words, word_span), " "), 256))
            return struct(
                word_span.alias("span"), substring(digest, 1, 16).alias("passage")
            )

        return transform("spans", hash_passage)

    candidate_docs = texts.join(
        hint_shuffle_hash(materialize(candidate_spans)), ["place", "base"]
    )
    passage_hashes = materialize(
        candidate_docs.select(
            *ROW_IDENTITY_COLUMNS, inline(let(split_words("text"), hash_passages))
        )
    )
    earliest_docs = materialize(
        passage_hashes.groupBy("passage").agg(F.min("place").alias("holder"))
    )
    return (
        passage_hashes.join(earliest_docs, "passage")
        .filter(col("holder") < col("place"))
        .groupBy(*ROW_IDENTITY_COLUMNS)
        .agg(collect_set("span").alias("spans"))
        .select(*ROW_IDENTITY_COLUMNS, merged(col("spans")).alias("spans"))
    )


def _slice_span(words: Column, word_span: Column) -> Column:
    return F.slice(words, word_span["start"] + 1, word_span["end"] - word_span["start"])


def _remove_spans(text: Column, removed: Column) -> Column:
    def get_remaining_words(words_with_whitespace: Column) -> Column:
        gaps = span_gaps(removed, size(words_with_whitespace))
        return flatten(
            transform(gaps, lambda gap: _slice_span(words_with_whitespace, gap))
        )

    remaining_words = let(
        regexp_extract_all(text, lit(f"{WORD}{SPACE}*"), 0), get_remaining_words
    )
    return concat(
        regexp_extract(text, f"^{SPACE}*", 0), array_join(remaining_words, "")
    )

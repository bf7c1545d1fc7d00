"""Byte-pair encoding and decoding with a vocabulary in the `tokenizers` library's JSON format."""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from tokenizers import Tokenizer

from tillhouse.llm import chunks
from tillhouse.llm.tasks import Batches, map_batches, cache_per_worker, slice_batches

_SLICE_BYTES = 2 << 20
_CHUNK_CACHE_SIZE = 200_000
_WORD_CACHE_SIZE = 600_000

# Beyond Latin, Greek and Cyrillic, the Unicode tables of different libraries may disagree.
_FALLBACK_CHARACTER = regex.compile("[^\x00-\u052f]")


def merge_symbols(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple]
) -> list[int]:
    """Merge adjacent symbols in O(n log n), lowest rank first, breaking ties left to right.

    `merges` maps a pair to its rank and merged symbol. Symbols are stored in a doubly linked list
    and candidate merges in a min-heap. An entry whose pair has changed since it was pushed is
    stale and is skipped when popped.
    """
    num_symbols = len(symbols)
    heap = [
        (rule, pos)
        for pos, rule in enumerate(map(merges.get, pairwise(symbols)))
        if rule
    ]
    heapify(heap)
    # The trailing None is the sentinel for both ends of the list. None also marks removed symbols.
    symbols = [*symbols, None]
    prev_pos = list(range(-1, num_symbols))
    next_pos = list(range(1, num_symbols + 1))
    while heap:
        rule, pos = heappop(heap)
        second_pos = next_pos[pos]
        if merges.get((symbols[pos], symbols[second_pos])) is not rule:
            continue
        symbols[pos], symbols[second_pos] = rule[1], None
        left, right = prev_pos[pos], next_pos[second_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if left_rule := merges.get((symbols[left], rule[1])):
            heappush(heap, (left_rule, left))
        if right_rule := merges.get((rule[1], symbols[right])):
            heappush(heap, (right_rule, pos))
    return [symbol for symbol in symbols if symbol is not None]


class Codec:
    """A byte-level BPE tokenizer with an optional end-of-word suffix.

    The split pattern must end words at whitespace. Raises `ValueError` if the tokenizer definition
    requires an unsupported step.
    """

    def __init__(self, definition_json: str) -> None:
        definition = json.loads(definition_json)
        model = definition["model"]
        decoder = (definition["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        is_plain_bpe = model["type"] == "BPE" and not any(
            map(model.get, unsupported_options)
        )
        if not is_plain_bpe or decoder not in (None, "ByteLevel"):
            raise ValueError(
                "only plain BPE with a byte-level decoder or none is supported"
            )

        vocabulary = model["vocab"]
        alphabet = chunks.byte_alphabet()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocabulary[left], vocabulary[right]): (rank, vocabulary[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids = [vocabulary[character] for character in alphabet]
        self._final_ids = [vocabulary[character + suffix] for character in alphabet]
        self._byte_of = {character: byte for byte, character in enumerate(alphabet)}

        self._added = chunks.added_tokens(definition)
        added_patterns = map(regex.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = regex.compile(
            f"({'|'.join(added_patterns) or '(?!)'})"
        ).split
        self._normalizers = _normalizers(definition["normalizer"])
        self._find_words = regex.compile(
            _word_pattern(definition["pre_tokenizer"])
        ).findall
        splitter_definition = definition | {
            "model": {"type": "BPE", "vocab": {}, "merges": []}
        }
        self._splitter = Tokenizer.from_str(
            json.dumps(splitter_definition | {"added_tokens": []})
        )
        self._chunk_ids = chunks.BoundedCache(self._encode_chunk, _CHUNK_CACHE_SIZE)
        self._word_ids = chunks.BoundedCache(self._encode_word, _WORD_CACHE_SIZE)

        to_bytes = self._spelled_bytes if decoder else str.encode
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._strings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._separator = b"" if decoder else b" "

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return chunks.encode_by_chunks(texts, self._chunk_ids.__getitem__)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ids by concatenating token bytes, or space-joining tokens without a decoder."""
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        tokens = pa.ListArray.from_arrays(offsets, self._strings.take(ids.flatten()))
        joined = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_chunk(self, chunk: bytes) -> bytes:
        packed_ids = []
        for part in self._around_added(chunk.decode(errors="replace")):
            if part in self._added:
                packed_ids.append(array("i", [self._added[part]]))
            else:
                packed_ids += map(self._word_ids.__getitem__, self._words(part))
        return b"".join(packed_ids)

    def _words(self, text: str) -> list[bytes]:
        if _FALLBACK_CHARACTER.search(text):
            normalizer = self._splitter.normalizer
            pre_tokenizer = self._splitter.pre_tokenizer
            text = normalizer.normalize_str(text) if normalizer else text
            return [
                self._spelled_bytes(word)
                for word, _ in pre_tokenizer.pre_tokenize_str(text)
            ]
        for normalize in self._normalizers:
            text = normalize(text)
        return [word.encode() for word in self._find_words(text)]

    def _encode_word(self, word: bytes) -> bytes:
        symbols = [
            *map(self._inner_ids.__getitem__, word[:-1]),
            self._final_ids[word[-1]],
        ]
        return array("i", merge_symbols(symbols, self._merges)).tobytes()

    def _spelled_bytes(self, token: str) -> bytes:
        return bytes(map(self._byte_of.__getitem__, token))


def _normalizers(config: dict | None) -> list[Callable[[str], str]]:
    match config:
        case None:
            return []
        case {"type": "Sequence", "normalizers": steps}:
            return [normalize for step in steps for normalize in _normalizers(step)]
        case {"type": "NFC" | "NFD" as form}:
            return [partial(unicodedata.normalize, form)]
        case {"type": "Lowercase"}:
            # Lowercasing is per character, so a capital sigma never becomes a final sigma.
            return [lambda text: text.replace("Σ", "σ").lower()]
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return [partial(regex.compile(r"\s{2,}|[^\S ]").sub, " ")]
    raise ValueError(f"unsupported normalizer {config}")


def _word_pattern(config: dict | None) -> str:
    match config:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return chunks.BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer {config}")


def _broadcast_tokenizer(df: DataFrame, tokenizer_path: str) -> Broadcast[str]:
    """Validate the tokenizer on the driver and broadcast it, so executors do not need the file."""
    definition_json = Path(tokenizer_path).read_text(encoding="utf-8")
    Codec(definition_json)
    return df.sparkSession.sparkContext.broadcast(definition_json)


def encode_documents(
    docs: DataFrame, tokenizer_path: str, round_trip: bool = False
) -> DataFrame:
    """Encode each document's full `text` as `ids`, by `doc_id`, without adding special tokens.

    With `round_trip`, also return a `decoded` column matching the output of `decode_documents`.
    A special token that appears literally in the text is encoded as that token.

    Null or empty text produces an empty array. Each input row produces one output row, regardless
    of its id or any duplicates. Other columns are ignored, and empty input gives an empty result.
    """
    tokenizer_broadcast = _broadcast_tokenizer(docs, tokenizer_path)

    def encode_batches(batches: Batches) -> Batches:
        codec = cache_per_worker(tokenizer_broadcast, Codec)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            ids = codec.encode(batch["text"])
            decoded = {"decoded": codec.decode(ids)} if round_trip else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids} | decoded)

    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return map_batches(
        docs.select(col("doc_id").cast("long"), "text"), encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and the `decoded` text.

    A null or empty array decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    An out-of-vocabulary id fails the job.
    """
    tokenizer_broadcast = _broadcast_tokenizer(encoded_df, tokenizer_path)

    def decode_batches(batches: Batches) -> Batches:
        codec = cache_per_worker(tokenizer_broadcast, Codec)
        for batch in batches:
            yield batch.select(["doc_id"]).append_column(
                "decoded", codec.decode(batch["ids"])
            )

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), array_compact("ids").alias("ids")
    )
    return map_batches(ids_df, decode_batches, "doc_id long, decoded string")

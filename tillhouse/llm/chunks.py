"""Batch tokenization that encodes each distinct word-sized chunk only once."""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable
from itertools import islice

import numpy as np
import pyarrow as pa

ID_BYTES = 4
_MAX_CACHE_KEY_LENGTH = 64

# Pre-tokenization pattern that byte-level tokenizers use to split text before merging.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# ASCII whitespace bytes, and the UTF-8 lead bytes of all other whitespace characters.
_ASCII_SPACE = b"\t\n\v\f\r "
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_SPACE = np.isin(np.arange(256), list(_ASCII_SPACE))
_MAY_START_SPACE = np.isin(
    np.arange(256), list(_ASCII_SPACE + _MULTIBYTE_SPACE_LEAD_BYTES)
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> list[str]:
    """Return each byte's character: itself if visible in Latin-1, else the next one from U+0100."""
    placeholders = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in characters
    ]


def added_tokens(definition: dict) -> dict[str, int]:
    """Map added tokens to their ids. Each must match literally and fit within one chunk."""
    for token in definition["added_tokens"]:
        options = [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if any(options) or token["content"].split() != [token["content"]]:
            raise ValueError(f"unsupported added token {token['content']!r}")
    return {token["content"]: token["id"] for token in definition["added_tokens"]}


class BoundedCache(dict):
    """A cache of `compute` results for up to `capacity` short keys.

    When full, it evicts the newer half, because frequent words tend to be seen first.
    """

    def __init__(self, compute: Callable[[Hashable], bytes], capacity: int) -> None:
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: str | bytes) -> bytes:
        value = self._compute(key)
        if len(self) >= self._capacity:
            for evicted_key in list(islice(self, self._capacity // 2, None)):
                del self[evicted_key]
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


def encode_by_chunks(
    texts: pa.Array, encode_chunk: Callable[[bytes], bytes]
) -> pa.ListArray:
    """Return the token ids of each text, treating null as empty.

    `encode_chunk` maps a UTF-8 chunk to packed 32-bit ids. Text is split only at token boundaries
    shared by byte-level and word-level tokenizers: before the last space preceding a word, and
    before whitespace that follows a visible ASCII character.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]

    candidates = np.flatnonzero(data[1:-1] <= ord(" ")) + 1
    prev_bytes = data[candidates - 1]
    current_bytes = data[candidates]
    next_bytes = data[candidates + 1]
    starts_word = (current_bytes == ord(" ")) & ~_MAY_START_SPACE[next_bytes]
    ends_word = (
        _IS_SPACE[current_bytes] & (prev_bytes > ord(" ")) & (prev_bytes <= ord("~"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[starts_word | ends_word]] = is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)

    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(
        pa.large_binary(), len(chunk_offsets) - 1, buffers
    ).dictionary_encode()
    packed_ids = list(
        map(encode_chunk, chunks.dictionary.to_numpy(zero_copy_only=False))
    )
    id_offsets = np.cumsum([0, *map(len, packed_ids)]) // ID_BYTES
    ids = pa.ListArray.from_arrays(
        id_offsets, np.frombuffer(b"".join(packed_ids), np.int32)
    )
    ids = ids.take(chunks.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(chunk_offsets, text_offsets)), ids.values
    )

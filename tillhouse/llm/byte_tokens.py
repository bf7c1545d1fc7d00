"""Fast byte-level tokenization and sentence boundary detection for sequence packing."""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tillhouse.llm import chunks

_CHUNK_CACHE_SIZE = 600_000

# On short Latin, Greek and Cyrillic chunks, tiktoken gives the same ids several times faster.
# For other scripts its Unicode tables may differ, and its runtime is quadratic in word length.
_FAST_PATH_CHUNK = re.compile("[\x00-\u052f]{1,128}")

_SENTENCE_END_PUNCTUATION = re.compile(r"""[.!?…]["'”’)\]]*$""")
_HARD_SENTENCE_END = re.compile("[\n。！？]$")


class ByteTokens:
    """A plain byte-level BPE encoder that produces the same ids as the `tokenizers` library."""

    def __init__(self, definition_json: str) -> None:
        definition = json.loads(definition_json)
        required_options = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        pre_tokenizer = definition["pre_tokenizer"] or {}
        if (
            definition["normalizer"]
            or not required_options.items() <= pre_tokenizer.items()
        ):
            raise ValueError(
                "packing needs a byte-level BPE tokenizer without a normalizer"
            )

        char_to_byte = {
            character: byte for byte, character in enumerate(chunks.byte_alphabet())
        }
        vocabulary = definition["model"]["vocab"].items()
        ranks = {
            bytes(map(char_to_byte.__getitem__, token)): token_id
            for token, token_id in vocabulary
        }
        self._added = tuple(chunks.added_tokens(definition))
        self._general = Tokenizer.from_str(definition_json)
        self._general.no_truncation()
        self._general.no_padding()
        self._quick = tiktoken.Encoding(
            "packing",
            pat_str=chunks.BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._chunk_ids = chunks.BoundedCache(self._encode_chunk, _CHUNK_CACHE_SIZE)

        token_texts = [""] * self._general.get_vocab_size()
        for token, token_id in ranks.items():
            token_texts[token_id] = token.decode(errors="replace")
        self._is_full_stop = np.array(
            [bool(_SENTENCE_END_PUNCTUATION.search(text)) for text in token_texts]
        )
        self._is_certain_end = np.array(
            [bool(_HARD_SENTENCE_END.search(text)) for text in token_texts]
        )
        self._starts_blank = np.array([text.startswith(" ") for text in token_texts])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return chunks.encode_by_chunks(texts, self._chunk_ids.__getitem__)

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Flag sentence-ending ids: newlines, CJK terminators or end punctuation before a space."""
        is_sentence_end = self._is_certain_end[ids]
        punct_positions = np.flatnonzero(self._is_full_stop[ids[:-1]])
        is_sentence_end[
            punct_positions[self._starts_blank[ids[punct_positions + 1]]]
        ] = True
        return is_sentence_end

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if _FAST_PATH_CHUNK.fullmatch(text) and not any(
            map(text.__contains__, self._added)
        ):
            return array("i", self._quick.encode_ordinary(text)).tobytes()
        return array(
            "i", self._general.encode(text, add_special_tokens=False).ids
        ).tobytes()

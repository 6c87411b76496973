"""Batch encoding of texts to token ids with the `tokenizers` library.

A byte-level BPE never merges across the whitespace before a word, or between a word and its trailing punctuation.
For these tokenizers, texts are split at those boundaries and each distinct fragment is encoded once and cached. This
gives exactly the same ids as encoding the full texts, at a fraction of the cost. Other tokenizers encode full texts.
"""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tierhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)

MAX_CACHE_BYTES = 16 << 20

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_SPACES = " \n"
_CLOSING_PUNCTUATION = ".,;:!?)"
_FRAGMENTS_PER_CALL = 128


class Encoder:
    """Encodes text without adding special tokens, truncating or padding. `definition` is the tokenizer's JSON."""

    def __init__(self, definition: str, remembered_bytes: int = MAX_CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_fragments = _supports_whitespace_splitting(config)
        self._remembered_bytes = remembered_bytes

        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._is_space, self._is_letter, self._is_mark = map(
            _build_byte_mask, (_SPACES, string.ascii_letters, _CLOSING_PUNCTUATION)
        )
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[_UNICODE_SPACE_LEAD_BYTES] = False
        for token in config["added_tokens"]:
            content = token["content"].encode()
            self._token_bytes[token["id"]] = len(content)
            self._starts_word[content[0]] = self._is_mark[list(content)] = False

        self._fragments = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Nulls are treated as empty."""
        data, offsets = flatten_bytes(texts)
        if not self._by_fragments:
            return self._encode_whole(data, offsets)
        boundaries = self._safe_cuts(data)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split boundaries: whitespace before a word, or punctuation after one.

        The mask has one entry per byte, plus one for the end position.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = self._is_space[data[:-1]] & self._starts_word[data[1:]]
        is_boundary[1:-1] |= self._is_letter[data[:-1]] & self._is_mark[data[1:]]
        return is_boundary

    def _ids_of(self, unique_fragments: pa.Array) -> pa.Array:
        """Return the token ids of each unique fragment, encoding and caching any cache misses."""
        if self._fragments.total_values_length > self._remembered_bytes:
            # Evict the newer half of the cache, since common fragments tend to appear early.
            half = len(self._fragments) // 2
            self._fragments, self._ids = self._fragments[:half], self._ids[:half]
        # Look up cached fragments in the batch rather than the reverse, to build the smaller hash table.
        batch_indices = (
            pc.index_in(self._fragments, unique_fragments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = unique_fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(
            len(cache_misses)
        )
        self._fragments = pa.concat_arrays([self._fragments, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_fragments(cache_misses)])
        return self._ids.take(cache_indices)

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        """Concatenate fragments at safe boundaries, encode them, then split the ids per fragment by byte length."""
        data, offsets = flatten_bytes(fragments)
        can_concatenate = self._safe_cuts(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        can_concatenate[::_FRAGMENTS_PER_CALL] = False
        ids, _ = self._encode_whole(data, offsets[np.append(~can_concatenate, True)])
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            ),
        )

    def _encode_whole(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0].ids
            for text in to_binary_array(data, offsets).to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the cached encoder for this worker process, which runs tasks sequentially on a single core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _build_byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _supports_whitespace_splitting(config: dict) -> bool:
    """Check that tokens preserve the input bytes and that text after a safe boundary cannot affect earlier tokens."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            set(token["content"]) & set(_SPACES)
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )

"""Encode texts word by word, caching token ids to avoid re-encoding repeated words."""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.arrays import get_byte_buffer, from_bytes, chunk_texts

IDS = pa.list_(pa.int32())

# Cache size limit per encoder. When exceeded, only the words of the latest slice are kept.
MEMORY_BYTES = 80 * 1024 * 1024

# Bytes of text to encode at once. Spans several batches, since each slice scans the whole cache.
ENCODING_BYTES = 8 * 1024 * 1024

# Uncached words become Python objects many times their size, so they are encoded in small chunks.
_NEW_WORD_BYTES = 32 * 1024

# New words are appended to the last cache chunk until it reaches this size, which limits copying.
_CHUNK_BYTES = 1024 * 1024


class WordwiseEncoder(ABC):
    """Base class for encoders that split text into words at positions no token can span.

    Most words in a corpus repeat, so their ids are copied from a cache with Arrow kernels. When an
    encoder is broadcast, each worker reuses its cache across the tasks of a stage.
    """

    def __init__(self) -> None:
        self._words: list[pa.Array] = []
        self._ids: list[pa.ListArray] = []

    @abstractmethod
    def safe_cuts(self, content: np.ndarray) -> np.ndarray:
        """Return the UTF-8 byte offsets where splitting changes no token, without lookahead."""

    @abstractmethod
    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Return the token ids of each word."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, identical to encoding it without splitting."""
        content, offsets = get_byte_buffer(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[self.safe_cuts(content)] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = from_bytes(content, boundaries, pa.large_string()).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(boundaries, offsets)), ids.values
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding and storing any cache misses."""
        indices = pc.index_in(pa.chunked_array(self._words, pa.large_string()), words)
        cached_ids = pa.chunked_array(self._ids, IDS).filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[hit_indices] = False

        new_words = words.filter(is_new)
        chunks = chunk_texts(new_words, _NEW_WORD_BYTES)
        new_ids = pa.concat_arrays(
            [pa.array(self.encode_words(c.to_pylist()), IDS) for c in chunks]
        )
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, np.flatnonzero(is_new)])] = np.arange(
            len(words)
        )
        ids = pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

        if sum(chunk.nbytes for chunk in self._words + self._ids) > MEMORY_BYTES:
            self._words, self._ids = [words], [ids]
        else:
            self._remember(new_words, new_ids)
        return ids

    def _remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        if self._words and self._words[-1].nbytes < _CHUNK_BYTES:
            words = pa.concat_arrays([self._words.pop(), words])
            ids = pa.concat_arrays([self._ids.pop(), ids])
        self._words.append(words)
        self._ids.append(ids)

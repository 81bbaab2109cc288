"""Batch word tokenization for the classifiers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.arrays import (
    lengths_to_offsets,
    get_byte_buffer,
    from_bytes,
    splitmix64,
)

# Non-ASCII separators are rare enough to handle with a regex; the rest use a byte lookup table.
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]+"
_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: `places` indexes `spellings`, and `bounds` holds per-text offsets."""

    spellings: pa.Array
    places: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into lowercase words made of Unicode letters, marks and digits."""
    content, offsets = get_byte_buffer(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATORS, " ")
    )
    in_word = _IS_WORD_BYTE[content]
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])

    words = from_bytes(
        content[in_word], lengths_to_offsets(ends - starts + 1), pa.large_string()
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        pc.utf8_lower(encoded.dictionary),
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, stable across machines. Words must be non-empty."""
    content, offsets = get_byte_buffer(words)
    position = np.arange(len(content)) - np.repeat(offsets[:-1], np.diff(offsets))
    return splitmix64(
        np.add.reduceat(splitmix64(position << 8 | content), offsets[:-1])
    )

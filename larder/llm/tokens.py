"""Encode whole documents to token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

import os
import re
import string
from itertools import product

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from larder.llm.arrays import flatten_lists
from larder.llm.wordwise import WordwiseEncoder


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_WHITESPACE = _byte_class(b" \t\n\r")
_PUNCTUATION = _byte_class(b"!,.")
_LETTER = _byte_class(string.ascii_letters.encode())

# UTF-8 lead bytes of the two-byte and three-byte ranges that contain Unicode whitespace.
_TWO_BYTE_WHITESPACE_LEAD = _byte_class(b"\xc2")
_THREE_BYTE_WHITESPACE_LEAD = _byte_class(b"\xe1\xe2\xe3")

# A plain word is a sequence of Latin, Greek or Cyrillic letters with an optional leading space.
# The dotted capital I is excluded because it lowercases to a letter plus a combining mark.
_PLAIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x500)) if letter.lower().isalpha()
)
_PLAIN_WORD = re.compile(f" ?[{_PLAIN_LETTERS}]+")

# Concatenated in every order to detect vocabularies with tokens that span a split point.
_PROBE_PARTS = (
    "of",
    "The",
    "é",
    "12",
    "'s",
    ".",
    ",",
    "!",
    ")",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of `name` in `directory` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder(WordwiseEncoder):
    """Encodes each text as `tokenizers` would, without adding special tokens, and appends `end_id`.

    Two optimisations apply to common tokenizers. First, they start a new token where whitespace
    begins and where punctuation follows a letter, so texts can be split there. Second, they pass a
    plain word to their model whole, after a per-character translation, so the rest of the pipeline
    can be skipped. Each optimisation is enabled only if it changes no ids on a set of probe strings.
    """

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        super().__init__()
        self._end_id = end_id
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        probes = ["".join(parts) for parts in product(_PROBE_PARTS, repeat=3)]
        probes += [
            f"{prefix}{letter * 2}"
            for letter in _PLAIN_LETTERS
            for prefix in ("", " ", " a")
        ]
        probes += [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        expected = self._encode_in_full(probes)

        self._rewriting = {
            ord(letter): self._as_modelled(letter) for letter in _PLAIN_LETTERS
        }
        self._rewriting[ord(" ")] = self._as_modelled(" a").removesuffix(
            self._as_modelled("a")
        )
        if self.encode_words(probes) != expected:
            self._rewriting = {}
        self._may_cut = True
        if self.encode(pa.array(probes)).to_pylist() != expected:
            self._may_cut = False

    def safe_cuts(self, content: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(content <= ord("."))
        current, prev1, prev2, prev3 = (
            content.take(positions - lag, mode="clip") for lag in range(4)
        )
        after_whitespace = (
            (prev1 <= 0x20)
            | _TWO_BYTE_WHITESPACE_LEAD[prev2]
            | _THREE_BYTE_WHITESPACE_LEAD[prev3]
        )
        is_safe = (_WHITESPACE[current] & ~after_whitespace) | (
            _PUNCTUATION[current] & _LETTER[prev1]
        )
        return positions[is_safe & self._may_cut]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        is_plain = [self._rewriting and _PLAIN_WORD.fullmatch(word) for word in words]
        fallback_ids = iter(
            self._encode_in_full([w for w, plain in zip(words, is_plain) if not plain])
        )
        tokenize = self._tokenizer.model.tokenize
        char_map = self._rewriting
        return [
            (
                [token.id for token in tokenize(word.translate(char_map))]
                if plain
                else next(fallback_ids)
            )
            for word, plain in zip(words, is_plain)
        ]

    def encode_documents(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with the end id after each text, and the text offsets."""
        ids, offsets = flatten_lists(self.encode(texts))
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_in_full(self, texts: list[str]) -> list[list[int]]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _as_modelled(self, text: str) -> str:
        """Return `text` after applying the tokenizer's normalizer and pre-tokenizer."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        return text

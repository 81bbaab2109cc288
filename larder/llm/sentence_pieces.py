"""SentencePiece encoding (Viterbi search over an Aho-Corasick automaton) and decoding.

The automaton scans a text once. At each position its output links yield every piece that ends
there, and each match relaxes the best score for that position. The result is the segmentation
with the highest total score, as defined by a unigram model.

In a BPE model the scores are merge ranks. The search then only allows transitions between pieces
that the merges would leave adjacent, and exactly one path satisfies that constraint (van Antwerpen
and Neubeck, 2024). Both model types therefore produce the same ids as the `sentencepiece` library,
which is used only to load the model and normalise text. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from larder.llm.arrays import rebatch_by_bytes, flatten_lists
from larder.llm.corpus import select_id_and_text
from larder.llm.merges import build_pair_validator
from larder.llm.wordwise import ENCODING_BYTES, WordwiseEncoder
from larder.llm.workers import share, tidy

# SentencePiece's space marker, its decoded form of the unknown piece, and the penalty it subtracts
# from the lowest piece score to score an unknown character.
SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "
UNKNOWN_PENALTY = 10.0


class PieceCodec(WordwiseEncoder):
    """Encoder and decoder for a SentencePiece model file."""

    def __init__(self, model_path: str) -> None:
        super().__init__()
        self._model = model = SentencePieceProcessor(model_file=model_path)
        self._prefix = " " if model.normalize("a").startswith(SPACE_MARK) else ""
        self._byte_ids = {
            self._surface(n)[0]: n for n in range(len(model)) if model.is_byte(n)
        }

        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            n
            for n in range(len(model))
            if not any(check(n) for check in reserved_checks)
        ]
        self._ids_of_pieces = {self._surface(n).decode(): n for n in regular_ids}
        self._scores = {
            piece: model.get_score(n) for piece, n in self._ids_of_pieces.items()
        }
        self._has_merges = all(score.is_integer() for score in self._scores.values())
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Apply the model's normalisation and encode each text as token ids."""
        return self.encode(
            pa.array(map(self._normalised, texts.to_pylist()), pa.large_string())
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Lists must not be null."""
        ids, offsets = flatten_lists(id_lists, null=self._model.unk_id())
        ids = np.where((ids >= 0) & (ids < len(self._model)), ids, self._model.unk_id())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        texts = (
            text_bytes.decode(errors="replace") for text_bytes in joined.to_pylist()
        )
        return pa.array(
            (text.removeprefix(self._prefix) for text in texts), pa.string()
        )

    def safe_cuts(self, text_bytes: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(text_bytes <= ord("."))
        return positions[
            ~self._within_a_piece[text_bytes[positions - 1], text_bytes[positions]]
        ]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return [self._viterbi(word) for word in words]

    def _viterbi(self, text: str) -> list[int]:
        best_scores = [0.0]
        last_pieces = [""]
        is_valid_pair = self._may_follow

        def extend_lattice(end: int) -> None:
            # Every position is reachable by consuming one more character as unknown.
            for character in text[len(best_scores) - 1 : end]:
                last_pieces.append(character)
                best_scores.append(best_scores[-1] + self._unknown_score)

        for last_index, (piece, score) in self._automaton.iter(text):
            end = last_index + 1
            if end >= len(best_scores):
                extend_lattice(end)
            start = end - len(piece)
            path_score = best_scores[start] + score
            if path_score > best_scores[end] and is_valid_pair(
                last_pieces[start], piece
            ):
                best_scores[end], last_pieces[end] = path_score, piece
        extend_lattice(len(text))

        reversed_ids, end = [], len(text)
        while end:
            piece = last_pieces[end]
            end -= len(piece)
            if piece in self._ids_of_pieces:
                reversed_ids.append(self._ids_of_pieces[piece])
            elif self._byte_ids:
                reversed_ids += [
                    self._byte_ids[byte] for byte in reversed(piece.encode())
                ]
            elif reversed_ids[-1:] != [self._model.unk_id()]:
                reversed_ids.append(self._model.unk_id())
        return reversed_ids[::-1]

    def _normalised(self, text: str) -> str:
        """Normalise text for piece matching, converting space markers back to spaces.

        If normalisation changes nothing else, literal space markers are kept for byte fallback.
        """
        normalised = self._model.normalize(text).replace(SPACE_MARK, " ")
        if SPACE_MARK in text and normalised == self._prefix + text.replace(
            SPACE_MARK, " "
        ):
            return self._prefix + text if self._byte_ids else normalised
        return normalised

    def _surface(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        if self._model.is_unknown(piece_id):
            return UNKNOWN_SURFACE.encode()
        return (
            b""
            if self._model.is_control(piece_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(map(self._surface, range(len(self._model))), pa.binary())

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            # Merge ranks are not log-probabilities, so every BPE piece gets the same score.
            automaton.add_word(piece, (piece, -1.0 if self._has_merges else score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _may_follow(self) -> Callable[[str, str], bool]:
        return (
            build_pair_validator(self._scores)
            if self._has_merges
            else lambda left, right: True
        )

    @cached_property
    def _within_a_piece(self) -> np.ndarray:
        """Lookup table of byte pairs that one token can span, as a piece or a run of unknown text."""
        can_span = np.zeros((256, 256), bool)
        for pair in {
            pair for piece in self._scores for pair in pairwise(piece.encode())
        }:
            can_span[pair] = True
        if not self._byte_ids:
            can_span[
                :, [byte for byte in range(128) if chr(byte) not in self._scores]
            ] = True
        return can_span


def encode_pieces(
    documents: DataFrame, model_path: str, verify: bool = False
) -> DataFrame:
    """Encode each text without truncation and return `doc_id` and `ids`.

    With `verify`, the ids are also decoded, and `round_trip` flags whether they reproduce the text.
    A null or empty text has no ids. Out-of-vocabulary characters use byte fallback, or the unknown
    piece if the model has no byte pieces. The same applies to a literal U+2581, which the library
    would convert to a space. Segmentation ties go to the longer final piece. Null ids and duplicate
    rows are preserved. Empty input returns an empty DataFrame.
    """
    codec = share(documents.sparkSession, PieceCodec(model_path))

    @tidy
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, ENCODING_BYTES):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": codec.value.encode_texts(batch["text"]),
            }
            if verify:
                columns["round_trip"] = pc.equal(
                    codec.value.decode(columns["ids"]), batch["text"]
                )
            yield pa.record_batch(columns)

    schema = "doc_id bigint, ids array<int>" + (
        ", round_trip boolean" if verify else ""
    )
    return select_id_and_text(documents).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add a `text` column decoded from `ids`.

    A null list decodes to an empty string. Control ids are skipped, null and out-of-vocabulary ids
    are treated as unknown, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = share(encoded.sparkSession, PieceCodec(model_path))

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.value.decode(id_lists)

    ids = coalesce("ids", array()).cast("array<int>")
    return encoded.withColumn("text", decode(ids))

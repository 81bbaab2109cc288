"""Test that word-by-word encoding matches the reference tokenizer's IDs for whole texts."""

from __future__ import annotations

from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from larder.llm.arrays import chunk_texts
from larder.llm.settings import PACKING_VOCABULARY, TOKEN_FILE_VOCABULARY
from larder.llm.tokens import DocumentEncoder, vocabulary_path
from larder.llm.words import split_words, hash_words
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"  \n\n.,!'-1éİΣ漢…\u0301\u180e",
    "a",
    "The",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6
)


@pytest.fixture(scope="module", params=[PACKING_VOCABULARY, TOKEN_FILE_VOCABULARY])
def encoders(request) -> tuple[DocumentEncoder, Tokenizer]:
    path = vocabulary_path(request.param)
    return DocumentEncoder(path, end_id=2), Tokenizer.from_file(path)


def assert_same_ids(
    encoder: DocumentEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


@given(TEXTS)
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
def test_arbitrary_text_ids_match_reference(encoders, texts):
    assert_same_ids(*encoders, texts)


@given(
    st.lists(st.text(st.characters(categories=["L"], max_codepoint=0x520)), max_size=8)
)
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
def test_plain_word_ids_match_reference(encoders, words):
    assert_same_ids(*encoders, [" ".join(words)])


def test_plain_and_repeated_words_bypass_full_tokenizer(encoders):
    encoder, _ = encoders
    with patch.object(
        encoder, "_encode_in_full", wraps=encoder._encode_in_full
    ) as full_encode_spy:
        encoder.encode(pa.array(["Unseen wörds x9-y x9-y x9-y"]))
    full_encode_spy.assert_called_once_with([" x9-y"])


def test_word_cache_eviction_does_not_change_ids(encoders, monkeypatch):
    monkeypatch.setattr("larder.llm.wordwise.MEMORY_BYTES", 3000)
    for _, text in EDGE_CASE_DOCUMENTS:
        assert_same_ids(*encoders, [text or "", generate_text(1)])


def test_falls_back_to_whole_text_encoding_when_tokens_span_spaces(tmp_path):
    vocabulary = {"o": 0, "f": 1, " ": 2, "f ": 3}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("f", " ")]))
    tokenizer.save(str(tmp_path / "joined.json"))
    assert_same_ids(
        DocumentEncoder(str(tmp_path / "joined.json"), 9), tokenizer, ["of of  off"]
    )


def test_chunking_does_not_split_or_drop_texts():
    texts = pa.array(["a" * size for size in (0, 4, 5, 30, 0, 9, 2)])
    lengths_by_chunk = [
        list(map(len, chunk.to_pylist())) for chunk in chunk_texts(texts, 10)
    ]
    assert lengths_by_chunk == [[0, 4, 5], [30], [0, 9], [2]]


def test_word_splitting_respects_text_boundaries_in_any_script():
    words = split_words(pa.array(["«Ab»—ÉTÉ, x2", "ab", "", "?!", "漢字。да"]))
    decoded_words = words.spellings.take(words.places).to_pylist()
    assert decoded_words == ["ab", "été", "x2", "ab", "漢字", "да"]
    assert words.bounds.tolist() == [0, 3, 4, 4, 4, 6]
    assert len(set(hash_words(words.spellings))) == len(set(decoded_words))

"""Test unigram and BPE encoding against the SentencePiece library, plus round trips."""

from __future__ import annotations

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from larder.llm import queries
from larder.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from larder.llm.settings import PIECE_MODEL
from larder.llm.tokens import vocabulary_path
from tests.compare import sort_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    read_stored_rows,
    with_clashing_columns,
)

hypothesis_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return vocabulary_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def codec(model_path) -> PieceCodec:
    return PieceCodec(model_path)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def unigram(tmp_path_factory) -> tuple[PieceCodec, SentencePieceProcessor]:
    """Build a synthetic unigram model with no byte fallback and one piece that spans a space."""
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = proto.ModelProto()
    model.pieces.add(piece="<unk>", type=proto.ModelProto.SentencePiece.UNKNOWN)
    pieces = ["▁", "a", "b", "ab", "bc", "abc", "▁a", "ca", "cab", "b▁a", "a.", "."]
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=piece, score=-math.sqrt(2 + 1.37 * rank))
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return PieceCodec(str(path)), SentencePieceProcessor(model_file=str(path))


@given(st.text("abc .!é", max_size=25))
@hypothesis_settings
def test_unigram_ids_match_sentencepiece(unigram, text):
    codec, library = unigram
    assert codec.encode_texts(pa.array([text])).to_pylist() == [library.encode(text)]


@given(
    st.text("thera sing.;\r")
    | st.text("a -=\n")
    | st.text().filter(lambda t: "▁" not in t)
)
@hypothesis_settings
def test_bpe_ids_match_sentencepiece(codec, library, text):
    texts = [text, text * 9, " " * len(text) * 3 + "end"]
    assert codec.encode_texts(pa.array(texts)).to_pylist() == library.encode(texts)


@given(st.lists(st.text() | st.text(" ▁a\n"), max_size=5))
@hypothesis_settings
def test_arbitrary_text_round_trips(codec, texts):
    assert (
        codec.decode(codec.encode_texts(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_edge_case_documents_round_trip(spark, model_path):
    encoded_df = encode_pieces(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)), model_path
    )
    expected = sort_rows((doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS)
    assert (
        collect_rows(decode_pieces(encoded_df, model_path), "doc_id", "text")
        == expected
    )
    assert decode_pieces(
        encode_pieces(documents(spark), model_path), model_path
    ).isEmpty()


def test_invalid_ids_and_bytes_decode_to_fallback_text(spark, model_path):
    lone_continuation_byte = 3 + 0x80
    id_lists = [None, [], [1, 2], [lone_continuation_byte], [None], [10**6]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id int, ids array<int>"
    )
    texts = [
        text
        for _, text in collect_rows(
            decode_pieces(encoded_df, model_path), "doc_id", "text"
        )
    ]
    assert texts == ["", "", "", "\ufffd", "⁇ ", "⁇ "]

    # The text is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert (
        decode_pieces(encode_pieces(invalid_df, model_path), model_path).first().text
        == "a\ufffdb"
    )


def test_full_corpus_ids_match_sentencepiece(spark, sample_dir, library):
    rows = queries.sentence_pieces(spark, sample_dir).collect()
    texts = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert {row.doc_id: row.ids for row in rows} == {
        doc_id: library.encode(text) for doc_id, text in texts
    }
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)


def test_encoding_prunes_columns_and_does_not_shuffle(spark, sample_dir, model_path):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_executed_plan(encode_pieces(docs_df, model_path))
    assert "Exchange" not in plan and "struct<doc_id:bigint,text:string>" in plan

"""Test the corpus pipeline on synthetic data and every named query on an empty corpus."""

from __future__ import annotations

import pytest

import corpus_pipeline
from larder.llm import queries
from larder.llm.corpus import read_table
from larder.scratch import materialize
from tests.compare import collect_rows
from tests.llm.corpora import (
    add_insults,
    generate_text,
    with_clashing_columns,
    write_corpus,
)


def language_of(doc_id: int) -> str:
    return "north" if doc_id % 2 else "south"


CLEAN_ROWS = [
    (n, generate_text(n, 80, language_of(n)), language_of(n)) for n in range(200)
]
TOXIC_ROWS = [
    (n, add_insults(generate_text(n, 80, language_of(n)), n), language_of(n))
    for n in range(200, 260)
]
UNREADABLE_ROWS = [
    (300, None, None),
    (301, "", "north"),
    (302, "1 2 3", None),
    (303, "別的語言", None),
]
LONG_TEXT = generate_text(400, 20_000)
DUPLICATE_ROWS = [
    (400, LONG_TEXT, None),
    (401, LONG_TEXT + " ta", None),
    (402, *CLEAN_ROWS[7][1:]),
    CLEAN_ROWS[9],
]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    labels = [(row[0], 1, 0) for row in CLEAN_ROWS[:150]] + [
        (row[0], None, 1) for row in TOXIC_ROWS[:40]
    ]
    rows = (
        CLEAN_ROWS
        + TOXIC_ROWS
        + UNREADABLE_ROWS
        + DUPLICATE_ROWS
        + [(None, generate_text(500), None)]
    )
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
    )


def test_each_stage_drops_expected_rows_and_preserves_the_rest(spark, corpus):
    expected = {
        "toxicity": {row[0] for row in TOXIC_ROWS},
        "language_id": {row[0] for row in UNREADABLE_ROWS},
        "exact_dedup": {7},
        "near_dedup": {401},
    }
    docs_df = with_clashing_columns(read_table(spark, corpus, "documents"))
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, corpus), name)
        before, after = set(collect_rows(docs_df)), set(collect_rows(filtered_df))
        assert filtered_df.dtypes == docs_df.dtypes and after <= before
        docs_df, dropped_ids[name] = filtered_df, {row[0] for row in before - after}
    assert dropped_ids == expected and list(dropped_ids) == list(expected)


def test_pipeline_packs_every_clean_document_once(spark, corpus):
    pieces_df = corpus_pipeline.run(spark, corpus)
    token_counts = collect_rows(pieces_df.groupBy("doc_id", "doc_tokens").sum("length"))
    assert [row[0] for row in token_counts] == [
        None,
        *(n for n in range(200) if n != 7),
        400,
        402,
    ]
    assert all(
        doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in token_counts
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.sentence_pieces,
        queries.near_copies,
        queries.url_verdicts,
        queries.packed_pieces,
        queries.languages,
        queries.token_files,
        queries.toxicity_scores,
        queries.nearest_neighbours,
        queries.exact_copies,
        queries.shard_slots,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []

"""Test toxicity classification on unseen texts and bounded sampling of training data."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import queries
from larder.llm.sampling import sample_labelled_texts, build_training_order
from larder.llm.toxicity import (
    THRESHOLD,
    FtrlConfig,
    ToxicityModel,
    drop_toxic,
    fit,
    score_toxicity,
    train_toxicity_model,
)
from tests.compare import collect_rows
from tests.llm.corpora import (
    INSULTS,
    EDGE_CASE_DOCUMENTS,
    documents,
    add_insults,
    get_executed_plan,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.rows import make_dataframe

ROWS = [
    (n, generate_text(n), 0) if n % 5 else (n, add_insults(generate_text(n), n), 1)
    for n in range(400)
]


def fit_toxicity_model(
    rows, config: FtrlConfig = FtrlConfig(steps=6000)
) -> ToxicityModel:
    _, texts, labels = map(pa.array, zip(*rows))
    return fit(texts, labels.to_numpy(), config)


def predict_toxic(model: ToxicityModel, *texts: str) -> list[bool]:
    return (model.scores(pa.array(texts)) >= THRESHOLD).tolist()


@pytest.fixture(scope="module")
def model() -> ToxicityModel:
    return fit_toxicity_model(ROWS)


def test_predicts_held_out_labels(spark, large_dir):
    true_labels = dict(read_stored_rows(large_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert len(rows) == len(read_stored_rows(large_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )

    def compute_positive_rate(label: int) -> float:
        held_out = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        return mean(row.predicted for row in held_out)

    assert compute_positive_rate(1) >= 0.9 and compute_positive_rate(0) <= 0.01


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    def compute_scores(labels) -> list[tuple]:
        tables = {"documents": [row[:2] for row in ROWS], "labels": labels}
        corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), **tables)
        return collect_rows(queries.toxicity_scores(spark, corpus_dir))

    flipped_labels = [
        (n, 1, toxic ^ (zlib.crc32(b"%d" % n) % 3 == 1)) for n, _, toxic in ROWS
    ]
    assert compute_scores(flipped_labels[::-1]) == compute_scores(
        [(n, 0, toxic) for n, _, toxic in ROWS]
    )


def test_detects_insult_variants_and_insults_at_end_of_long_text(model):
    long_text = generate_text(999, 100_000)
    toxic_text = f"{long_text} «{INSULTS[0].upper()}», {INSULTS[1]}!"
    inflected_text = " ".join(f"{insult}ish" for insult in INSULTS)
    assert predict_toxic(model, long_text, toxic_text, inflected_text, "") == [
        False,
        True,
        True,
        False,
    ]


@pytest.mark.parametrize("gap", [0, 1, 2])
def test_learns_toxic_pairs_of_individually_benign_words(gap):
    def make_text(seed: int, first: str, second: str) -> str:
        return f"{generate_text(seed, 15)} {first} {generate_text(seed + 7000, gap)} {second} {generate_text(seed + 9000, 15)}"

    word_pairs = [("blim", "zork"), ("zork", "blim")]
    model = fit_toxicity_model(
        [(n, make_text(n, *word_pairs[n % 2]), n % 2) for n in range(400)]
    )
    unseen_texts = [make_text(1000 + n, *word_pairs[n % 2]) for n in range(20)]
    assert predict_toxic(model, *unseen_texts) == [False, True] * 10


def test_distinguishes_many_stem_variants_from_a_single_variant():
    def make_text(seed: int, num_variants: int) -> str:
        suffixes = random.Random(seed).sample(range(10**6), num_variants)
        return " ".join(
            [
                generate_text(seed),
                *(f"blimzor{suffix} BLIMZOR{suffix}" for suffix in suffixes),
            ]
        )

    model = fit_toxicity_model(
        [(n, make_text(n, 4 if n % 2 else 1), n % 2) for n in range(400)]
    )
    unseen_texts = [
        make_text(1000 + num_variants, num_variants) for num_variants in (0, 1, 4, 50)
    ]
    assert predict_toxic(model, *unseen_texts) == [False, False, True, True]


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [text.upper() if n % 2 else text for n, text, _ in ROWS[:40]] + ["", "one"]
    individual_scores = [model.scores(pa.array([text]))[0] for text in texts]
    assert model.scores(pa.array(texts)).tolist() == individual_scores


def test_l1_regularization_produces_sparse_model(model):
    assert (
        len(model.weights)
        < len(fit_toxicity_model(ROWS, FtrlConfig(l1=0, steps=6000)).weights) / 5
    )


def test_scores_all_edge_case_documents_without_shuffle(spark, model):
    rows = [*EDGE_CASE_DOCUMENTS, (11, add_insults(generate_text(777), 1))]
    docs_df = with_clashing_columns(
        make_dataframe(spark, "doc_id bigint, text string", rows)
    )
    scored_df = score_toxicity(docs_df, model)
    filtered_df = drop_toxic(docs_df, model)
    assert scored_df.columns == docs_df.columns and filtered_df.dtypes == docs_df.dtypes
    assert collect_rows(scored_df.filter("predicted = 1"), "doc_id") == [(11,)]
    assert (
        scored_df.filter("score BETWEEN 0 AND 1").count()
        == filtered_df.count() + 1
        == len(rows)
    )
    assert (
        "Exchange" not in get_executed_plan(scored_df)
        and get_executed_plan(scored_df).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize(
    "labels", [[], [(4, None), (None, 1), (99, 1), (5, 7)], [(1, 0), (6, 0)]]
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    model = train_toxicity_model(
        docs_df, make_dataframe(spark, "doc_id bigint, toxic int", labels)
    )
    assert predict_toxic(model, "", generate_text(6), *INSULTS) == [False] * 6


def test_sample_is_bounded_balanced_untruncated_and_deterministic(spark):
    rows = [(n, "copy" if n < 300 else generate_text(n)) for n in range(1000)]
    label_rows = [(n, "rare" if n > 900 else "common") for n in range(2000)]
    docs_df = documents(spark, rows)
    labels_df = make_dataframe(spark, "doc_id bigint, label string", label_rows)

    sample = sample_labelled_texts(docs_df, labels_df, max_rows=100, max_bytes=10**6)
    texts = sample["text"].to_pylist()
    assert 70 < len(texts) == len(set(texts)) <= 100 and set(texts) <= {
        row[1] for row in rows
    }
    assert Counter(sample["label"].to_pylist())["rare"] > 35

    smaller_sample = sample_labelled_texts(
        docs_df.repartition(7), labels_df, max_rows=100, max_bytes=5000
    )
    assert 4000 < len("".join(smaller_sample["text"].to_pylist())) <= 5000
    assert smaller_sample["text"].to_pylist() == texts[: len(smaller_sample)]


def test_large_examples_reduce_epochs_to_a_minimum_of_one():
    assert Counter(build_training_order(np.array([50, 70]), steps=100).tolist()) == {
        0: 50,
        1: 50,
    }
    assert sorted(build_training_order(np.array([50, 10**7]), steps=100)) == [0, 1]

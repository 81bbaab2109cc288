"""Test language identification: held-out accuracy, rejection and insufficient training data."""

from __future__ import annotations

import zlib
from statistics import mean

import pyarrow as pa
import pytest

from larder.llm import queries
from larder.llm.language import (
    LanguageModel,
    drop_unidentified,
    fit,
    identify_language,
    train_language_model,
)
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    documents,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.rows import make_dataframe

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
LANGUAGES = list(SYLLABLES)
ROWS = [
    (n, generate_text(n, 80, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(150)
]


@pytest.fixture(scope="module")
def model() -> LanguageModel:
    return fit(pa.array([row[1] for row in ROWS]), [row[2] for row in ROWS])


def predictions(model: LanguageModel, *texts: str) -> list[tuple]:
    rows = model.predict(pa.array(texts)).to_pylist()
    return [(row["lang_pred"], row["accepted"]) for row in rows]


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    true_labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    accuracy = mean(row.lang_pred == true_labels[row.doc_id] for row in held_out)
    assert accuracy >= 0.98 and mean(row.accepted for row in held_out) >= 0.99
    assert mean(row.score for row in held_out) == pytest.approx(accuracy, abs=0.02)


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path_factory):
    def predict_languages(rows) -> list[tuple]:
        corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), documents=rows)
        return collect_rows(queries.languages(spark, corpus_dir))

    masked_rows = [
        (n, text, "xx" if zlib.crc32(b"%d" % n) % 4 == 2 else lang)
        for n, text, lang in ROWS
    ]
    assert masked_rows != ROWS and predict_languages(
        masked_rows[::-1]
    ) == predict_languages(ROWS)


def test_uses_full_text_and_rejects_unknown_scripts(model):
    mostly_south = (
        generate_text(1, 2000, "north") + " " + generate_text(2, 20_000, "south")
    )
    assert predictions(model, mostly_south, generate_text(3, 9, "east").upper()) == [
        ("south", True),
        ("east", True),
    ]
    assert not any(
        accepted for _, accepted in predictions(model, "這是別的語言", "άλλη γλώσσα")
    )


def test_accepts_clean_texts_despite_label_noise():
    noisy_labels = [LANGUAGES[(n + (n % 11 == 0)) % 3] for n in range(len(ROWS))]
    model = fit(pa.array([row[1] for row in ROWS]), noisy_labels)
    unseen_texts = [
        generate_text(900 + n, 40, lang) for n, lang in enumerate(LANGUAGES * 10)
    ]
    assert predictions(model, *unseen_texts) == [
        (lang, True) for lang in LANGUAGES * 10
    ]


def test_classifies_all_edge_case_documents(spark, model):
    df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_DOCUMENTS, (11, "12 + 3 = 15 🏃")])
    )
    identified_df = identify_language(df, model)
    rows = collect_rows(identified_df, "doc_id", "lang_pred", "score", "accepted")
    assert (
        identified_df.columns == df.columns
        and len(rows) == len(EDGE_CASE_DOCUMENTS) + 1
    )
    assert [row for row in rows if row[1] == "und"] == [
        (n, "und", 0, False) for n in (1, 2, 3, 11)
    ]
    assert all(0 <= row[2] <= 1 for row in rows)

    accepted_df = drop_unidentified(df, model)
    assert accepted_df.dtypes == df.dtypes
    assert collect_rows(accepted_df, "doc_id") == [row[:1] for row in rows if row[3]]
    assert {(None,), (6,), (8,)} <= set(collect_rows(accepted_df, "doc_id"))


@pytest.mark.parametrize(
    "labelled, expected",
    [
        ([], ("und", True)),
        (
            [(1, "one", None), (2, None, "xx"), (3, "?", "xx"), (None, "two", "xx")],
            ("und", True),
        ),
        ([(1, "words", "xx")], ("xx", True)),
    ],
)
def test_insufficient_training_data_rejects_only_texts_without_letters(
    spark, labelled, expected
):
    model = train_language_model(
        with_clashing_columns(make_dataframe(spark, LABELLED_SCHEMA, labelled))
    )
    assert predictions(model, "some text", "") == [expected, ("und", False)]

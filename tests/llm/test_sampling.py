"""Test how bounded sampling of classifier training data handles long texts and duplicates."""

from __future__ import annotations

from collections import Counter

from larder.llm.sampling import sample_labelled_texts
from tests.llm.corpora import documents, generate_text
from tests.rows import make_dataframe

BUDGET_BYTES = 2**20


def count_sampled_labels(spark, texts: list[str], labels: list[str]) -> Counter:
    labels_df = make_dataframe(
        spark, "doc_id bigint, label string", list(enumerate(labels))
    )
    sample = sample_labelled_texts(
        documents(spark, list(enumerate(texts))), labels_df, 500, BUDGET_BYTES
    )
    assert len("".join(sample["text"].to_pylist()).encode()) <= BUDGET_BYTES
    return Counter(sample["label"].to_pylist())


def make_long_text(doc_id: int) -> str:
    return f"{doc_id} " + "word " * (BUDGET_BYTES // 8)


def test_long_texts_do_not_displace_short_texts(spark):
    texts = [make_long_text(n) if n < 24 else generate_text(n) for n in range(120)]
    counts = count_sampled_labels(spark, texts, ["a", "b", "c", "d"] * 30)
    assert all(counts[label] >= 24 for label in "abcd")


def test_long_text_is_sampled_when_within_byte_budget(spark):
    texts = [make_long_text(0), generate_text(1), generate_text(2)]
    assert count_sampled_labels(spark, texts, ["long", "short", "short"]) == {
        "long": 1,
        "short": 2,
    }


def test_duplicates_count_once_towards_row_limit(spark):
    texts = [generate_text(n) for n in range(1200)] + [generate_text(0)] * 5000
    counts = count_sampled_labels(spark, texts, ["a", "b"] * 600 + ["a"] * 5000)
    assert counts.total() == 500 and min(counts.values()) > 200


def test_samples_all_distinct_texts_within_limits_even_with_duplicate_ids(spark):
    rows = [(n, "copy") for n in range(300)] + [
        (0, "twin"),
        (0, "twin"),
        (300, "other"),
    ]
    label_rows = [(n, "a") for n in range(301)] + [(0, "a"), (1, "b")]
    labels_df = make_dataframe(spark, "doc_id bigint, label string", label_rows)
    sample = sample_labelled_texts(
        documents(spark, rows), labels_df, 4, BUDGET_BYTES
    ).to_pylist()
    pairs = sorted((row["label"], row["text"]) for row in sample)
    assert pairs == [("a", "copy"), ("a", "other"), ("a", "twin"), ("b", "copy")]

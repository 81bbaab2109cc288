"""Test exact deduplication against a plain GROUP BY, for both heavy hitters and rare texts."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import lower, trim

from larder.llm import queries, sql
from larder.llm.exact_dedup import (
    drop_exact_duplicates,
    heavy_hitters,
    mark_exact_duplicates,
    misra_gries,
)
from tests.compare import assert_matches_sql, sort_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    with_clashing_columns,
    write_corpus,
)

# A third of the rows share one text; the rest are duplicate pairs, too many for a small sketch.
SKEWED_ROWS = [(n, "hot" if n % 3 == 0 else f"text {n // 3}") for n in range(100, 3100)]


def test_full_corpus_matches_reference_sql(spark, sample_dir):
    marked_df = queries.exact_copies(spark, sample_dir)
    assert_matches_sql(marked_df, sql.EXACT_COPIES, sample_dir, tables=["documents"])


@pytest.mark.parametrize("counters", [32, 4096])
def test_results_are_independent_of_sketch_size(spark, tmp_path, counters):
    rows = [*EDGE_CASE_DOCUMENTS, *SKEWED_ROWS, (None, "hot"), SKEWED_ROWS[-1]]
    df = with_clashing_columns(documents(spark, rows))
    marked_df = mark_exact_duplicates(df, counters=counters)
    corpus_dir = write_corpus(tmp_path, documents=rows)
    assert_matches_sql(marked_df, sql.EXACT_COPIES, corpus_dir, tables=["documents"])

    deduplicated_df = drop_exact_duplicates(df, counters=counters)
    expected_by_text = {text or "": (doc_id, text) for doc_id, text in sort_rows(rows)}
    assert deduplicated_df.dtypes == df.dtypes
    assert collect_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        expected_by_text.values()
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        get_executed_plan(marked_df) + get_executed_plan(deduplicated_df),
    )


def test_small_sketch_finds_heavy_hitter_with_exact_count(spark):
    digests = documents(spark, SKEWED_ROWS).selectExpr(
        "doc_id", "unhex(sha2(text, 256)) AS digest"
    )
    assert collect_rows(heavy_hitters(digests, counters=32)) == [
        (sha256(b"hot").digest(), 3099, 1000)
    ]


def test_sketch_is_bounded_and_retains_heavy_hitters(spark):
    """Each partition has its own frequent values, which exceed the sketch capacity when merged."""
    value_expr = "if(id % 3 = 0, -1, (id div 500) * 10 + id % 5)"
    digests = spark.range(0, 8000, 1, 16).selectExpr(
        f"binary(string({value_expr})) AS digest"
    )
    sketch = dict(collect_rows(misra_gries(digests, counters=32)))
    assert len(sketch) <= 32 and 2667 - 8000 / 33 <= sketch[b"-1"] <= 2667


def test_drops_heavy_hitter_duplicates_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        drop_exact_duplicates(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_can_deduplicate_on_normalised_text(spark):
    df = documents(spark, [(1, "Text"), (2, "text "), (3, "other")])
    assert drop_exact_duplicates(df).count() == 3
    deduplicated_df = drop_exact_duplicates(df, lower(trim("text")))
    assert collect_rows(deduplicated_df) == [(2, "text "), (3, "other")]

"""Exact deduplication that handles the most duplicated texts before any shuffle.

A Misra-Gries sketch of the SHA-256 digests identifies candidate heavy hitters. These are counted
exactly and the ID to keep for each is broadcast, so their duplicates are resolved map-side. Only
the remaining digests are shuffled. All processing stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    lower,
    sha2,
    spark_partition_id,
    unhex,
    when,
)

from larder.llm.corpus import row_struct, text_or_empty
from larder.operators.ranking import first_per_key, global_top_k
from larder.operators.skew import join_skewed
from larder.scratch import materialize

# Sketch size. Any digest in more than 9 / NUM_COUNTERS of the rows is guaranteed to be found.
NUM_COUNTERS = 2048

# Per-task sketches are first merged into this many groups, so no single task merges them all.
NUM_LANES = 16


def mark_exact_duplicates(
    documents: DataFrame, dedup_key: Column | None = None, counters: int = NUM_COUNTERS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row.

    Rows are duplicates if they have the same `dedup_key`, which defaults to the full text with
    null treated as empty. Each group keeps its largest `doc_id`; null IDs sort lowest. Repeated
    rows all count towards `group_size` and get the same result. Empty input gives empty output.
    """
    digests = materialize(_compute_digests(documents, dedup_key), "digests")
    joined = digests.join(broadcast(heavy_hitters(digests, counters)), "digest", "left")
    frequent = joined.filter(col("group_size").isNotNull())
    infrequent = joined.filter(col("group_size").isNull()).select(*digests.columns)
    return frequent.unionByName(
        join_skewed(infrequent, _group_by_digest(infrequent), "digest")
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, dedup_key: Column | None = None, counters: int = NUM_COUNTERS
) -> DataFrame:
    """Return one copy of each row kept by `mark_exact_duplicates`, with columns unchanged."""
    frequent_digests = heavy_hitters(
        materialize(_compute_digests(documents, dedup_key), "digests"), counters
    )
    rows = documents.select(row_struct(), _digest(dedup_key))
    candidates = rows.join(broadcast(frequent_digests), "digest", "left").filter(
        col("group_size").isNull() | col("row.doc_id").eqNullSafe(col("keep_id"))
    )
    return first_per_key(candidates, ["digest"], [desc("row.doc_id")]).select("row.*")


def heavy_hitters(digests: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return at most `counters` frequent digests with their exact `keep_id` and `group_size`.

    The sketch depends on row order, but this only affects whether a digest is broadcast or
    shuffled, not the deduplication result.
    """
    candidates = misra_gries(digests, counters).select("digest")
    exact_counts = _group_by_digest(
        digests.join(broadcast(candidates), "digest", "left_semi")
    )
    return materialize(exact_counts, "heavy-hitters")


def misra_gries(digests: DataFrame, counters: int) -> DataFrame:
    """Build a Misra-Gries sketch of repeated digests: up to `counters` rows of `digest`, `count`.

    Each task streams its rows through Spark's built-in sketch, `approx_top_k`, which decrements
    all counters when full and evicts those that reach zero. Sketches are merged as in Agarwal et
    al. (2012): sum the counts, then subtract the count at rank `counters + 1` from all of them.
    """
    sketch = expr(f"approx_top_k(hex(digest), {counters:d}, {counters:d})").alias(
        "summary"
    )
    partial_sketches = digests.groupBy(
        (spark_partition_id() % NUM_LANES).alias("lane")
    ).agg(sketch)
    merged = (
        partial_sketches.select(inline("summary"))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )

    top_items = global_top_k(merged, [desc("count"), "item"], counters + 1, "rank")
    cutoff_count = F.max(when(col("rank") > counters, col("count"))).over(
        Window.partitionBy()
    )
    adjusted_count = (col("count") - coalesce(cutoff_count, lit(1))).alias("count")
    return top_items.select(unhex("item").alias("digest"), adjusted_count).filter(
        "count > 0"
    )


def _compute_digests(documents: DataFrame, dedup_key: Column | None) -> DataFrame:
    return documents.select("doc_id", _digest(dedup_key))


def _digest(dedup_key: Column | None) -> Column:
    text = text_or_empty() if dedup_key is None else coalesce(dedup_key, lit(""))
    return unhex(sha2(text, 256)).alias("digest")


def _group_by_digest(digests: DataFrame) -> DataFrame:
    aggregations = F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    return digests.groupBy("digest").agg(*aggregations)

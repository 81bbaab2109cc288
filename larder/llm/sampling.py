"""Bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    monotonically_increasing_id,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from larder.llm.corpus import valid_utf8_text
from larder.operators.skew import join_skewed, lookup
from larder.scratch import materialize

# If examples average more features than this, each counts as multiple training steps.
FEATURES_PER_STEP = 2000

# Length penalty: a text's sampling rank (`turn`) increases by one per this many bytes.
BYTES_PER_TURN = 8192


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample untruncated `text` and `label` pairs, up to `max_rows` rows and `max_bytes` of text.

    `labels` has `doc_id` and `label`; rows with a null or with no matching document are ignored.
    The sample is roughly balanced across labels, as far as each has enough distinct texts. Texts
    are deduplicated per label before sampling. Very long texts get lower priority, so that a few
    of them cannot exhaust the byte budget and exclude a label. The sample is independent of row
    order and partitioning. Only ids and hashes are shuffled; texts are scanned twice.
    """
    texts = documents.select("doc_id", valid_utf8_text().alias("text"))
    sampled_texts = texts.join(
        broadcast(_sample_candidates(texts, labels, max_rows, max_bytes)), "doc_id"
    )
    candidates = materialize(
        # Match on the content hash too, since different texts may share an id.
        sampled_texts.filter(xxhash64("text") == col("content")).select(
            (col("turn") + floor(col("size") / BYTES_PER_TURN)).alias("turn"),
            "label",
            "text",
            "digest",
            "size",
            monotonically_increasing_id().alias("candidate"),
        ),
        "sample",
    )

    by_digest = candidates.groupBy("digest")
    deduplicated = by_digest.agg(
        *[F.min(name).alias(name) for name in ("turn", "size", "candidate")]
    )
    cumulative_bytes = F.sum("size").over(Window.orderBy("turn", "digest"))
    top_ranked = (
        deduplicated.orderBy("turn", "digest")
        .limit(max_rows)
        .withColumn("so_far", cumulative_bytes)
    )
    selected = top_ranked.filter(col("so_far") <= max_bytes).select("candidate", "turn")
    sample = candidates.drop("turn").join(broadcast(selected), "candidate").toArrow()
    sorted_sample = sample.sort_by([("turn", "ascending"), ("digest", "ascending")])
    return sorted_sample.select(["text", "label"])


def build_training_order(feature_counts: np.ndarray, steps: int) -> np.ndarray:
    """Return shuffled example indices for enough epochs to cover `steps` steps (at least one epoch).

    `feature_counts` has one entry per example. Very large examples count as multiple steps, so that
    training on a few very long texts takes no longer than training on many typical ones.
    """
    steps_per_epoch = max(
        len(feature_counts), np.sum(feature_counts) / FEATURES_PER_STEP, 1
    )
    rng = np.random.default_rng(0)
    num_epochs = max(math.ceil(steps / steps_per_epoch), 1)
    return np.concatenate(
        [rng.permutation(len(feature_counts)) for _ in range(num_epochs)]
    )


def _sample_candidates(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to `max_rows` distinct (label, text) pairs, skipping texts over `max_bytes`.

    Each text is represented by its hash (`content`), its `size` and one matching `doc_id`. `digest`
    is the hash of the pair, and `turn` approximates the pair's random rank within its label.
    """
    content_hash = xxhash64("text").alias("content")
    size = octet_length("text").alias("size")
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    labelled = join_skewed(
        texts.select("doc_id", content_hash, size), valid_labels, "doc_id"
    )
    deduplicated = labelled.groupBy("label", "content", "size").agg(
        F.min("doc_id").alias("doc_id")
    )
    eligible = materialize(deduplicated, "labels").filter(col("size") <= max_bytes)

    digest = xxhash64("label", "content")
    hash_fraction = shiftrightunsigned(digest, 11) / 2**53
    with_counts = lookup(eligible, eligible.groupBy("label").count(), "label")
    ranked = with_counts.withColumns(
        {"digest": digest, "turn": hash_fraction * col("count")}
    )
    return (
        ranked.filter(col("turn") < 2 * max_rows)
        .orderBy("turn", "digest")
        .limit(max_rows)
    )

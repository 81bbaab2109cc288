"""Segment channels using k-means on each food's share of the channel's mentions."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    from_json,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from larder.insights.channels import CHANNEL_KEY
from larder.operators.ranking import top_k_per_key
from larder.operators.skew import join_skewed
from larder.scratch import materialize, materialize_with_count
from larder.session import run_in_parallel

NUM_SEGMENTS = 5

# Channels with fewer mentions than this have too little data to cluster reliably.
MIN_MENTIONS = 5

# Number of dimensions for signed feature hashing (Weinberger et al., 2009), which approximately
# preserves distances between channels and bounds the vector size regardless of the number of foods.
NUM_HASH_FEATURES = 2**15

# k-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def segment_channels(
    counts: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    min_mentions: int = MIN_MENTIONS,
) -> DataFrame:
    """Return `mention_count` and `segment` for each channel with at least `min_mentions` mentions.

    `counts` holds the `video_count` per channel and food.
    """
    eligible_channels = _build_channel_features(counts).filter(
        col("mention_count") >= min_mentions
    )
    dataset, num_channels = materialize_with_count(eligible_channels, "profiles")
    if not num_channels:
        return dataset.drop("features").withColumn("segment", lit(0))

    # The block solver fails when there are fewer distinct feature vectors than clusters.
    estimators = [
        KMeans(
            k=num_segments, seed=seed, tol=1e-3, solver="row", predictionCol="segment"
        )
        for seed in SEEDS
    ]
    models = run_in_parallel(
        counts.sparkSession, *[partial(kmeans.fit, dataset) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return materialize(best_model.transform(dataset).drop("features"), "segments")


def _build_channel_features(counts: DataFrame) -> DataFrame:
    """Return each channel's `mention_count` and a sparse `features` vector of hashed food shares."""
    food_hash = xxhash64("food_name")
    bucket_counts = counts.groupBy(
        CHANNEL_KEY, pmod(food_hash, NUM_HASH_FEATURES).alias("axis")
    ).agg(
        F.sum("video_count").alias("mentions"),
        F.sum(when(food_hash < 0, -1).otherwise(1) * col("video_count")).alias(
            "signed"
        ),
    )
    channels = bucket_counts.groupBy(CHANNEL_KEY).agg(
        F.sum("mentions").alias("mention_count"),
        sort_array(collect_list(struct("axis", "signed"))).alias("entries"),
    )
    shares = transform("entries.signed", lambda count: count / col("mention_count"))
    features = _sparse_vector(col("entries.axis"), shares).alias("features")
    return channels.select(CHANNEL_KEY, "mention_count", features)


def _sparse_vector(indices: Column, values: Column) -> Column:
    """Build a sparse vector via a JSON round trip, as Spark has no built-in function for it."""
    fields = {
        "type": lit(0),
        "size": lit(NUM_HASH_FEATURES),
        "indices": indices,
        "values": values,
    }
    vector = struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return from_json(
        to_json(struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def describe_segments(
    assignments: DataFrame, counts: DataFrame, foods: int = 3
) -> DataFrame:
    """Return each segment's channel count and top foods by mean share, ranked across all foods."""
    segment_sizes = assignments.groupBy("segment").agg(
        F.count("*").alias("channel_count")
    )
    shares = (
        join_skewed(counts, assignments, CHANNEL_KEY)
        .groupBy("segment", "food_name")
        .agg(F.sum(col("video_count") / col("mention_count")).alias("summed"))
    )
    top_foods = top_k_per_key(
        shares, ["segment"], [desc("summed"), "food_name"], foods, "food_rank"
    )
    mean_share = (col("summed") / col("channel_count")).alias("mean_share")
    return segment_sizes.join(top_foods, "segment", "left").select(
        "segment", "channel_count", "food_rank", "food_name", mean_share
    )

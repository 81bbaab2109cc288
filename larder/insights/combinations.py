"""Food co-occurrence analysis over distinct (video_id, food_name) pairs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, lit, size, try_divide

from larder.operators.baskets import frequent_sets, count_item_pairs
from larder.operators.skew import join_skewed
from larder.scratch import materialize
from larder.session import run_in_parallel


def compute_pair_lift(video_foods: DataFrame) -> DataFrame:
    """Compute the number of shared videos and the lift for each co-occurring pair of foods."""
    items = _build_baskets(video_foods)
    pair_counts, item_counts, total_videos = run_in_parallel(
        items.sparkSession,
        lambda: count_item_pairs(items),
        lambda: materialize(items.groupBy("item").count(), "food-counts"),
        items.select("basket").distinct().count,
    )
    count_product = col("videos_a").cast("double") * col("videos_b")
    with_count_a = join_skewed(
        pair_counts, item_counts.toDF("item_a", "videos_a"), "item_a"
    )
    return join_skewed(
        with_count_a, item_counts.toDF("item_b", "videos_b"), "item_b"
    ).select(
        col("item_a").alias("food_a"),
        col("item_b").alias("food_b"),
        col("baskets").alias("video_count"),
        (col("baskets") * float(total_videos) / count_product).alias("lift"),
    )


def find_frequent_itemsets(
    video_foods: DataFrame, support_divisor: int = 500
) -> DataFrame:
    """Find frequent itemsets of two or more foods.

    An itemset must appear in at least two videos and have support of at least 1 / `support_divisor`.
    """
    items = _build_baskets(video_foods)
    total_videos = items.select("basket").distinct().count()
    return frequent_sets(
        items, min_baskets=max(2, math.ceil(total_videos / support_divisor))
    ).select(
        array_join("items", ",").alias("foods"),
        size("items").alias("set_size"),
        col("baskets").alias("video_count"),
        try_divide("baskets", lit(total_videos)).alias("support"),
    )


def _build_baskets(video_foods: DataFrame) -> DataFrame:
    items = video_foods.select(
        col("video_id").alias("basket"), col("food_name").alias("item")
    )
    return materialize(items, "video-foods")

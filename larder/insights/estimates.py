"""Single-pass approximate aggregations that shuffle only bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    trunc,
    year,
)

from larder.functions.text import normalize_name
from larder.functions.times import whole_seconds_between
from larder.insights.channels import CHANNEL_KEY

# Log2 of the HyperLogLog register count, giving a standard error of 0.8% in at most 16 KB.
# Low-cardinality sketches are much smaller and effectively exact.
HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
LAG_PERCENTILES = (50, 90, 99)

# Per-task heavy-hitter sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256


def reach(mentions: DataFrame) -> DataFrame:
    """Estimate distinct video and channel counts per food from all mention rows."""
    return mentions.groupBy("food_name").agg(
        hll_sketch_estimate(_hll_sketch("video_id")).alias("approx_videos"),
        hll_sketch_estimate(_hll_sketch(CHANNEL_KEY)).alias("approx_channels"),
    )


def monthly_reach(facts: DataFrame) -> DataFrame:
    """Compute an exact mention count and a mergeable HLL sketch of channels per food and month."""
    return facts.groupBy(
        "food_name", trunc("published_date", "month").alias("month_start")
    ).agg(count("*").alias("mention_count"), _hll_sketch(CHANNEL_KEY).alias("channels"))


def roll_up_reach(monthly: DataFrame) -> DataFrame:
    """Roll up monthly summaries to yearly and overall mentions and estimated channels per food."""
    periods = array(year("month_start").cast("string"), lit("all"))
    return (
        monthly.withColumn("period", explode(periods))
        .groupBy("food_name", "period")
        .agg(
            F.sum("mention_count").alias("mention_count"),
            hll_sketch_estimate(hll_union_agg("channels")).alias("approx_channels"),
        )
    )


def _hll_sketch(column: str) -> Column:
    # The sketch ignores both nulls and empty strings; add a prefix so empty strings are counted.
    return hll_sketch_agg(concat(lit("="), column), HLL_LG_CONFIG_K)


def estimate_load_lag(raw_videos: DataFrame) -> DataFrame:
    """Compute min, max and approximate percentiles of publish-to-load seconds per load year."""
    lag = whole_seconds_between("published_at", "loaded_at")
    quantiles = [percentile / 100 for percentile in LAG_PERCENTILES]
    return (
        raw_videos.filter(col("published_at").isNotNull())
        .select(year("loaded_at").alias("load_year"), lag.alias("lag"))
        .groupBy("load_year")
        .agg(
            count("*").alias("row_count"),
            F.min("lag").alias("min_lag_s"),
            F.max("lag").alias("max_lag_s"),
            percentile_approx("lag", quantiles, PERCENTILE_ACCURACY).alias("lags"),
        )
        .withColumns(
            {f"p{p}_lag_s": col("lags")[i] for i, p in enumerate(LAG_PERCENTILES)}
        )
        .drop("lags")
    )


def find_heavy_hitter_channels(
    raw_videos: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return approximate row counts for all channels with at least `min_share` of the rows.

    False positives are possible, but never for channels with less than half of `min_share`.

    Each task keeps a frequent-items sketch whose size depends only on `min_share`. Its count error
    is below 0.25 * `min_share` of all rows, so the filter threshold is 0.75 * `min_share`.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = 8 * top_k
    merge_group = pmod(spark_partition_id(), lit(MERGE_GROUPS))
    partial_sketches = (
        raw_videos.filter(col("channel_title").isNotNull())
        .select(
            normalize_name("channel_title").alias("channel"),
            merge_group.alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(channel, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("total_rows"),
        )
    )
    # Group by a constant so that empty input produces no rows instead of an empty sketch.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total_rows").alias("total_rows"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows"
        )
        .toDF(CHANNEL_KEY, "approx_rows", "total_rows")
        .filter(col("approx_rows") >= 0.75 * min_share * col("total_rows"))
    )

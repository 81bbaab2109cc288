"""Reports on channel activity, food mentions and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_distinct, desc, lit

from larder.functions.foods import NUTRIENTS, nutrient_or_zero
from larder.functions.text import normalize_name
from larder.models.nutrition import deduplicate_entries_by_name
from larder.models.staging import get_channel_rows
from larder.operators.counting import union_by_name, total
from larder.operators.graph import connected_components
from larder.operators.ranking import global_top_k, top_k_per_key
from larder.operators.skew import lookup
from larder.scratch import materialize

CHANNEL_KEY = "channel_title_normalized"


def get_most_active_channels(
    facts: DataFrame, k: int = 15, min_videos: int = 3
) -> DataFrame:
    """Return the top `k` channels by food video count, among those with at least `min_videos`."""
    totals = facts.groupBy(CHANNEL_KEY).agg(
        count_distinct("video_id").alias("video_count"),
        count("*").alias("total_mentions"),
        count_distinct("food_name").alias("food_count"),
    )
    active_channels = totals.filter(col("video_count") >= min_videos)
    return global_top_k(
        active_channels, [desc("video_count"), CHANNEL_KEY], k, "channel_rank"
    )


def food_counts(facts: DataFrame) -> DataFrame:
    """Count videos per channel and food."""
    return facts.groupBy(CHANNEL_KEY, "food_name").agg(count("*").alias("video_count"))


def get_top_foods_per_channel(facts: DataFrame, k: int = 3) -> DataFrame:
    """Return each channel's `k` most mentioned foods and their share of its total mentions."""
    counts = food_counts(facts)
    top_foods = top_k_per_key(
        counts, [CHANNEL_KEY], [desc("video_count"), "food_name"], k, "food_rank"
    )
    # A window sum would shuffle all of a channel's foods to one task; this join needs only `k`.
    totals = counts.groupBy(CHANNEL_KEY).agg(F.sum("video_count").alias("mentions"))
    share = (col("video_count") / col("mentions")).alias("mention_share")
    return top_foods.join(totals, CHANNEL_KEY).select(
        CHANNEL_KEY, "food_rank", "food_name", "video_count", share
    )


def build_nutrition_profiles(facts: DataFrame, raw_foods: DataFrame) -> DataFrame:
    """Count each channel's mentions that match a nutrition entry and average their nutrients."""
    nutrition = deduplicate_entries_by_name(raw_foods).select(
        "food_name",
        *[nutrient_or_zero(nutrient).alias(nutrient) for nutrient in NUTRIENTS],
    )
    return (
        lookup(facts, nutrition, "food_name", "left")
        .groupBy(CHANNEL_KEY)
        .agg(
            count("*").alias("mention_count"),
            count("calories").alias("matched_count"),
            *[avg(nutrient).alias(f"avg_{nutrient}") for nutrient in NUTRIENTS],
        )
    )


def compute_cohort_retention(staged: DataFrame) -> DataFrame:
    """Compute yearly channel retention, with cohorts defined by first year of publication."""
    videos = get_channel_rows(staged).select(
        CHANNEL_KEY, col("year").alias("active_year"), "video_id"
    )
    cohorts = videos.groupBy(CHANNEL_KEY).agg(F.min("active_year").alias("cohort_year"))
    activity = (
        lookup(videos, cohorts, CHANNEL_KEY)
        .groupBy("cohort_year", "active_year")
        .agg(
            count_distinct(CHANNEL_KEY).alias("channel_count"),
            count_distinct("video_id").alias("video_count"),
        )
    )
    # Every channel in a cohort is active in its first year, so the max count is the cohort size.
    cohort_size = F.max("channel_count").over(Window.partitionBy("cohort_year"))
    return activity.withColumn("retention", col("channel_count") / cohort_size)


def group_channel_aliases(raw_videos: DataFrame) -> DataFrame:
    """Group channel titles into connected components, linking titles that share a video id.

    Edges connect each of a video's titles to its lexicographically smallest title rather than
    pairwise. All of its titles end up in one component, so attributing the video to the smallest
    title counts it exactly once.
    """
    node = normalize_name("channel_title").alias("node")
    video_channels = raw_videos.select("video_id", node).filter("node != ''")
    videos = materialize(
        video_channels.groupBy("video_id").agg(
            F.min("node").alias("smallest"),
            (F.min("node") < F.max("node")).alias("has_several"),
        ),
        "video-titles",
    )
    edges = lookup(video_channels, videos.filter("has_several"), "video_id")
    components = connected_components(edges.select("node", "smallest").toDF("a", "b"))

    video_counts = videos.select(
        col("smallest").alias("node"), lit(1).alias("group_videos")
    )
    channels = materialize(
        union_by_name([video_channels.select("node"), video_counts])
        .groupBy("node")
        .agg(total("group_videos"))
        .join(components, "node", "left")
        .withColumn("group_name", coalesce("root", "node"))
        .select(col("node").alias(CHANNEL_KEY), "group_name", "group_videos"),
        "channel-groups",
    )
    group_totals = channels.groupBy("group_name").agg(
        count("*").alias("group_size"), total("group_videos")
    )
    return lookup(channels.drop("group_videos"), group_totals, "group_name")

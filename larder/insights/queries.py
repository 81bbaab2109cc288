"""Named report queries. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.insights import channels, combinations, estimates, foods, trends
from larder.models.facts import build_named_facts
from larder.models.staging import explode_mentions, stage_raw_videos, video_foods
from larder.sources.inputs import read_input
from larder.sources.warehouse import Warehouse


def top_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most mentioned foods with their protein and calories."""
    return foods.get_top_foods_from_facts(
        _build_facts(spark, data_dir), read_input(spark, data_dir, "raw_foods")
    )


def macronutrient_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carbohydrates, protein and fat by the number of videos that mention them."""
    return foods.rank_macronutrients(_build_facts(spark, data_dir))


def top_real_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most mentioned foods, excluding macronutrients."""
    return foods.rank_non_macronutrient_foods(_build_facts(spark, data_dir))


def overlooked_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rarely mentioned foods that get at least 50% of their calories from protein."""
    return foods.find_overlooked_protein_foods(
        _build_facts(spark, data_dir), read_input(spark, data_dir, "raw_foods")
    )


def protein_myth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare protein and carbohydrate content for foods with "protein" in their name."""
    raw_foods = read_input(spark, data_dir, "raw_foods")
    return foods.find_protein_named_foods(_build_facts(spark, data_dir), raw_foods)


def food_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos per food and year, with the year-over-year change."""
    return trends.compute_yearly_trend(_build_facts(spark, data_dir))


def fastest_growing_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten foods with the fastest growth in yearly mentions."""
    return trends.get_fastest_growing_foods(_build_facts(spark, data_dir))


def rolling_food_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily mentions per food, with 28-day rolling and cumulative totals."""
    return trends.compute_rolling_totals(_build_facts(spark, data_dir))


def category_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each food category's share of monthly mentions."""
    return trends.compute_category_shares(_build_facts(spark, data_dir))


def publishing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions, videos, channels and foods by month, quarter, year and overall."""
    return trends.compute_period_totals(_build_facts(spark, data_dir))


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 channels by food video count, among those with at least three."""
    return channels.get_most_active_channels(_build_facts(spark, data_dir))


def channel_top_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's three most mentioned foods and their share of its total mentions."""
    return channels.get_top_foods_per_channel(_build_facts(spark, data_dir))


def channel_nutrition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average nutrient values of the foods each channel mentions."""
    raw_foods = read_input(spark, data_dir, "raw_foods")
    return channels.build_nutrition_profiles(_build_facts(spark, data_dir), raw_foods)


def channel_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly channel retention, with cohorts defined by first year of publication."""
    return channels.compute_cohort_retention(_read_staged_videos(spark, data_dir))


def channel_rename_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each channel title to the group of aliases used by the same channel."""
    return channels.group_channel_aliases(read_input(spark, data_dir, "raw_videos"))


def food_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of foods."""
    return combinations.compute_pair_lift(
        video_foods(_read_staged_videos(spark, data_dir))
    )


def frequent_food_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent food itemsets with a minimum support of 1 in 500 videos."""
    return combinations.find_frequent_itemsets(
        video_foods(_read_staged_videos(spark, data_dir))
    )


def approx_food_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct videos and channels that mention each food."""
    return estimates.reach(explode_mentions(_read_staged_videos(spark, data_dir)))


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and overall channel counts per food using only stored monthly sketches."""
    summary_table = Warehouse.scratch(spark)["monthly_reach"]
    summary_table.replace(estimates.monthly_reach(_build_facts(spark, data_dir)))
    return estimates.roll_up_reach(summary_table.read())


def approx_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate publish-to-load lag percentiles for sizing the search lookback window."""
    return estimates.estimate_load_lag(read_input(spark, data_dir, "raw_videos"))


def approx_heavy_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter channels (at least 0.5% of raw table rows) using bounded memory."""
    return estimates.find_heavy_hitter_channels(
        read_input(spark, data_dir, "raw_videos")
    )


def _read_staged_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_raw_videos(read_input(spark, data_dir, "raw_videos"))


def _build_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_named_facts(read_input(spark, data_dir, "raw_videos"))

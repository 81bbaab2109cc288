"""The food mart: one ranked row per food that has facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, count, datediff, desc

from larder.functions.foods import NUTRIENTS
from larder.operators.ranking import with_global_ranks


def food_rank_order() -> list[Column]:
    """Return the sort order for ranking foods. Ties break on name, so ranks are deterministic."""
    return [desc("video_mention_count"), asc("food_name")]


def usda_columns() -> list[Column]:
    """Return the food dimension's nutrient columns with the `usda_` prefix used in reports."""
    return [col(nutrient).alias(f"usda_{nutrient}") for nutrient in NUTRIENTS]


def food_mart(facts: DataFrame, dim_foods: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return mention counts, active date range, nutrition and ranks per food from keyed facts.

    Facts are aggregated by food_key before the food attributes are joined. A video has at most
    one fact per food, so the row count equals the video count and video_id need not be shuffled.
    The date dimension has one row per day, so it is safe to broadcast.
    """
    totals = (
        facts.join(broadcast(dim_date), "date_key")
        .groupBy("food_key")
        .agg(
            count("*").alias("video_mention_count"),
            F.sum("mention_count").alias("total_mentions"),
            F.min("full_date").alias("first_mentioned"),
            F.max("full_date").alias("last_mentioned"),
        )
    )
    enriched = totals.join(dim_foods, "food_key").select(
        "food_key",
        "food_name",
        "food_name_normalized",
        "is_macronutrient",
        "is_sports_nutrition",
        "is_whole_food",
        "video_mention_count",
        "total_mentions",
        "first_mentioned",
        "last_mentioned",
        datediff("last_mentioned", "first_mentioned").alias("days_active"),
        *usda_columns(),
    )
    rank_specs = {"mention_rank": [], "rank_within_category": ["is_macronutrient"]}
    ranked = with_global_ranks(enriched, food_rank_order(), rank_specs)
    return ranked.withColumns({name: col(name).cast("int") for name in rank_specs})

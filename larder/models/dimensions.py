"""Channel and food dimension members, before surrogate keys are assigned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct

from larder.functions.foods import NUTRIENTS, class_flags, nutrient_or_zero
from larder.models.nutrition import get_latest_revisions, with_nutrition
from larder.models.staging import get_channel_rows
from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def build_channel_members(staged: DataFrame) -> DataFrame:
    """Return one row per normalised channel title, with its earliest published spelling.

    Grouping by the normalised title keeps the natural key unique when a channel's title appears
    with different capitalisation.
    """
    earliest = F.min(struct("published_date", "channel_title_clean"))
    return (
        get_channel_rows(staged)
        .groupBy("channel_title_normalized")
        .agg(
            earliest.alias("earliest"), count_distinct("video_id").alias("total_videos")
        )
        .select(
            "channel_title_normalized",
            col("earliest.channel_title_clean").alias("channel_title"),
            col("earliest.published_date").alias("first_video_date"),
            "total_videos",
        )
    )


def build_food_members(
    mentions: DataFrame,
    raw_foods: DataFrame,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return one row per mentioned food, with its class flags and nutrition per 100 g."""
    name = col("food_name")
    foods = mentions.select(name).distinct()
    classified = foods.withColumns(
        {"food_name_normalized": name, **class_flags(name, vocabulary)}
    )
    return with_nutrition(classified, raw_foods)


def build_revised_food_members(dim_foods: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return updates for foods whose nutrition entry was revised, without rematching by name."""
    food_ids = dim_foods.select(
        "food_name_normalized", col("usda_fdc_id").alias("fdc_id")
    )
    return food_ids.join(get_latest_revisions(revisions), "fdc_id").select(
        "food_name_normalized",
        *[nutrient_or_zero(nutrient).alias(nutrient) for nutrient in NUTRIENTS],
        "fiber_g",
        "revision_id",
    )

"""Fuzzy-match suggestions for foods with no exact name match in the nutrition table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from larder.models.nutrition import deduplicate_entries_by_name
from larder.operators.spelling import find_nearest_names
from larder.scratch import materialize
from larder.session import run_in_parallel


def suggest_nutrition_matches(mentions: DataFrame, raw_foods: DataFrame) -> DataFrame:
    """Return each unmatched food with the closest entry name within edit distance 2, if any."""
    counts = mentions.groupBy("food_name").agg(
        count_distinct("video_id").alias("video_count")
    )
    entry_names = deduplicate_entries_by_name(raw_foods).select(
        col("food_name").alias("name"), "fdc_id"
    )
    foods, entries = run_in_parallel(
        mentions.sparkSession,
        lambda: materialize(counts, "mentioned-foods"),
        lambda: materialize(entry_names, "entry-names"),
    )
    unmatched = foods.join(entries, col("food_name") == col("name"), "left_anti")
    nearest = find_nearest_names(
        unmatched.select(col("food_name").alias("spelling")), entries
    )
    suggestions = nearest.join(entries, "name").select(
        col("spelling").alias("food_name"),
        col("name").alias("suggested_name"),
        "edit_distance",
        "fdc_id",
    )
    return unmatched.join(suggestions, "food_name", "left")

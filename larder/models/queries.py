"""Named queries for non-persisted models. Each takes a SparkSession and the input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.models import staging
from larder.models.facts import build_named_facts
from larder.models.nutrition import compute_calorie_shares, join_nutrition_as_of
from larder.sources.inputs import read_input


def stage_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid raw videos with trimmed text, date parts and parsed food lists."""
    return staging.stage_raw_videos(read_input(spark, data_dir, "raw_videos"))


def food_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per video and food, with synonyms mapped to canonical names."""
    return staging.food_mentions(stage_videos(spark, data_dir))


def macro_calorie_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nutrition entry's share of calories from protein, carbohydrate and fat."""
    return compute_calorie_shares(read_input(spark, data_dir, "raw_foods"))


def nutrition_as_of_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact with the version of its nutrition entry that was valid at publication."""
    nutrition_dfs = [
        read_input(spark, data_dir, name) for name in ("raw_foods", "food_revisions")
    ]
    return join_nutrition_as_of(
        build_named_facts(read_input(spark, data_dir, "raw_videos")), *nutrition_dfs
    )

"""Named text matching queries. Each takes a SparkSession and the directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.matching import keywords, terms
from larder.matching.discovery import propose_keywords
from larder.matching.suggestions import suggest_nutrition_matches
from larder.models.staging import explode_mentions, stage_raw_videos
from larder.sources.inputs import read_input, read_repartitioned
from larder.sources.warehouse import Warehouse


def keyword_hits_whole_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find whole-word keyword matches in each stored video ("rice" does not match "price")."""
    return keywords.find_whole_word_hits(_read_raw_videos(spark, data_dir))


def keyword_false_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each keyword matches only inside other words."""
    return keywords.compute_false_hit_rates(_read_raw_videos(spark, data_dir))


def keyword_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the food lists that change when stored texts are rescanned with the current keywords."""
    target = Warehouse.scratch(spark)["raw_videos"]
    return keywords.backfill_keywords(_read_raw_videos(spark, data_dir), target)


def vocabulary_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the foods mentioned in each stored video using the terms table."""
    return terms.find_term_mentions(
        _read_raw_videos(spark, data_dir), read_input(spark, data_dir, "food_terms")
    )


def resolve_food_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed food to its canonical name by following its synonym chain."""
    tables = [
        read_input(spark, data_dir, name) for name in ("raw_videos", "food_terms")
    ]
    return terms.resolve_food_names(*tables)


def nutrition_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest nutrition entry for each mentioned food with no exact name match."""
    mentions = explode_mentions(
        stage_raw_videos(read_input(spark, data_dir, "raw_videos"))
    )
    return suggest_nutrition_matches(mentions, read_input(spark, data_dir, "raw_foods"))


def keyword_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find food words and phrases used in videos but missing from the keyword list, with evidence."""
    reference_tables = [
        read_input(spark, data_dir, name) for name in ("food_terms", "raw_foods")
    ]
    return propose_keywords(_read_raw_videos(spark, data_dir), *reference_tables)


def _read_raw_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "raw_videos")

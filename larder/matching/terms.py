"""Matching against the curated food terms table, which is broader than the loader's keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, expr, split, when

from larder.functions.text import normalize_name, searchable_text
from larder.operators.graph import resolve_chains
from larder.operators.phrases import find_terms


def normalise_terms(food_terms: DataFrame) -> DataFrame:
    """Return distinct normalised (term, food_name) pairs where neither value is blank."""
    normalised = food_terms.select(
        *[normalize_name(name).alias(name) for name in ("term", "food_name")]
    )
    return normalised.filter("term != '' and food_name != ''").distinct()


def find_term_mentions(raw_videos: DataFrame, food_terms: DataFrame) -> DataFrame:
    """Search video text for food terms and count the distinct terms matched per video and food."""
    texts = raw_videos.select("video_id", searchable_text().alias("text"))
    return (
        find_terms(texts, normalise_terms(food_terms))
        .groupBy("video_id", "food_name")
        .agg(count_distinct("term").alias("term_count"))
    )


def resolve_synonym_chains(food_terms: DataFrame) -> DataFrame:
    """Resolve each synonym (`node`) to its final `target`, or null if it leads to a cycle.

    A term that maps to several food names uses the smallest, so the result is deterministic.
    """
    terms = normalise_terms(food_terms).groupBy(col("term").alias("node"))
    return resolve_chains(terms.agg(F.min("food_name").alias("target")))


def resolve_food_names(raw_videos: DataFrame, food_terms: DataFrame) -> DataFrame:
    """Resolve each listed food to its canonical name, or null if its synonym chain has a cycle."""
    listed_foods = (
        raw_videos.select(
            "video_id", explode(split("mentioned_foods", ",")).alias("entry")
        )
        .groupBy(normalize_name("entry").alias("listed_food"))
        .agg(count_distinct("video_id").alias("video_count"))
        .filter("listed_food != ''")
    )
    is_unmapped = col("node").isNull()
    return listed_foods.join(
        resolve_synonym_chains(food_terms), expr("listed_food = node"), "left"
    ).select(
        "listed_food",
        when(is_unmapped, col("listed_food"))
        .otherwise(col("target"))
        .alias("food_name"),
        when(is_unmapped, 0).otherwise(col("hops")).alias("hops"),
        "video_count",
    )

"""Staging transformations from raw videos to one row per video and food."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    dayofweek,
    desc,
    explode_outer,
    month,
    monthname,
    quarter,
    split,
    trim,
    year,
)

from larder.functions.foods import canonical_food
from larder.functions.text import normalize_name
from larder.operators.ranking import first_per_key
from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# Deduplication keeps the latest row per video and food, ordered by these columns.
MENTION_ORDER = ("published_date", "loaded_at")


def stage_raw_videos(raw_videos: DataFrame) -> DataFrame:
    """Drop rows without a title or date, trim text, derive date parts and split the food list.

    `year` is the year of publication; the year recorded by the loader is kept as `year_int`.
    """
    is_valid = col("title").isNotNull() & col("published_at").isNotNull()
    published_date = col("published_at").cast("date")
    return raw_videos.filter(is_valid).select(
        "video_id",
        trim("title").alias("title_clean"),
        trim("description").alias("description_clean"),
        trim("channel_title").alias("channel_title_clean"),
        "published_at",
        published_date.alias("published_date"),
        year(published_date).alias("year"),
        quarter(published_date).alias("quarter"),
        month(published_date).alias("month"),
        monthname(published_date).alias("month_name"),
        (dayofweek(published_date) - 1).alias("day_of_week"),
        "url",
        split("mentioned_foods", ",").alias("extracted_foods"),
        col("year").alias("year_int"),
        "loaded_at",
    )


def get_channel_rows(staged: DataFrame) -> DataFrame:
    """Return staged rows that have a channel, adding its normalised title as the natural key."""
    return staged.filter(col("channel_title_clean").isNotNull()).withColumn(
        "channel_title_normalized", normalize_name("channel_title_clean")
    )


def explode_mentions(
    staged: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY, *extra_columns: str
) -> DataFrame:
    """Explode each food list into one row per non-blank entry, mapped to its canonical name.

    Duplicates remain if a video was loaded twice or lists two synonyms. Supports streaming input.
    """
    videos = staged.select(
        "video_id",
        "title_clean",
        "published_at",
        "published_date",
        "year",
        "month",
        "loaded_at",
        "extracted_foods",
        normalize_name("channel_title_clean").alias("channel_title_normalized"),
        # Lets jobs that only check whether a channel exists avoid shuffling its title.
        col("channel_title_clean").isNotNull().alias("has_channel"),
        *extra_columns,
    )
    return (
        videos.withColumn("entry", explode_outer("extracted_foods"))
        .filter(trim("entry") != "")
        .withColumn("food_name", canonical_food(normalize_name("entry"), vocabulary))
        .drop("extracted_foods", "entry")
    )


def deduplicate_mentions(mentions: DataFrame) -> DataFrame:
    """Keep the latest row per video and food, ordered by published_date and then loaded_at."""
    latest_first = [desc(name) for name in MENTION_ORDER]
    return first_per_key(mentions, ["video_id", "food_name"], latest_first)


def get_latest_mentions(
    staged: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the latest mention for each video and food in the staged rows."""
    return deduplicate_mentions(explode_mentions(staged, vocabulary))


def food_mentions(
    staged: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the latest mentions with the columns exposed by the warehouse view."""
    return get_latest_mentions(staged, vocabulary).select(
        "video_id", "food_name", "title_clean", "published_date", "year", "month"
    )


def build_views(
    staged: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> dict[str, DataFrame]:
    """Return the views by name. They are recomputed on every read rather than persisted."""
    return {"stage_videos": staged, "food_mentions": food_mentions(staged, vocabulary)}


def video_foods(
    staged: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return distinct (video_id, food_name) pairs, for jobs that need no other mention columns."""
    return (
        explode_mentions(staged, vocabulary).select("video_id", "food_name").distinct()
    )

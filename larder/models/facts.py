"""Mention facts: one row per video and food, with a channel and a date within the calendar.

Keyed facts reference dimensions by surrogate key and are stored in the warehouse. Named facts are
denormalised, with food and channel names. Reports consume named facts and get the same rows from
the warehouse (`denormalise_facts`) or directly from raw videos (`build_named_facts`).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, when, year

from larder.functions.times import date_key, timestamp_ntz_literal
from larder.models.calendar import CALENDAR, Calendar
from larder.models.staging import get_latest_mentions, stage_raw_videos
from larder.operators.keys import composite_key
from larder.operators.skew import join_skewed
from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def is_valid_fact(calendar: Calendar = CALENDAR) -> Column:
    """Return whether a mention has a channel and a published date within the calendar."""
    return col("has_channel") & calendar.covers("published_date")


def build_named_facts(
    raw_videos: DataFrame,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build named facts from raw videos in one shuffle, without building any dimensions."""
    mentions = get_latest_mentions(stage_raw_videos(raw_videos), vocabulary)
    return mentions.filter(is_valid_fact(calendar)).select(
        "video_id",
        "food_name",
        "channel_title_normalized",
        date_key("published_date").alias("date_key"),
        col("title_clean").alias("video_title"),
        "published_at",
        "published_date",
    )


def get_rejected_mentions(
    mentions: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the mentions excluded from the facts, each with a rejection reason."""
    no_channel = ~col("has_channel")
    outside_calendar = ~calendar.covers("published_date")
    reason = when(no_channel & outside_calendar, "both").when(no_channel, "no_channel")
    return mentions.filter(no_channel | outside_calendar).select(
        "video_id",
        "food_name",
        "published_date",
        reason.otherwise("outside_calendar").alias("reason"),
    )


def lookup_dimension_keys(
    mentions: DataFrame,
    dim_foods: DataFrame,
    dim_channels: DataFrame,
    dim_date: DataFrame,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Look up the date, food and channel keys for each mention.

    Unmatched mentions are dropped, or kept with null keys if `keep_unmatched` is set.

    Only the date dimension is bounded. The others grow with the data, so Spark broadcasts them
    only if their stored size allows, and otherwise splits skewed food or channel partitions.
    """
    how = "left" if keep_unmatched else "inner"
    dates = dim_date.select(col("full_date").alias("published_date"), "date_key")
    foods = dim_foods.select(col("food_name_normalized").alias("food_name"), "food_key")
    channels = dim_channels.select("channel_title_normalized", "channel_key")
    keyed = mentions.join(broadcast(dates), "published_date", how)
    keyed = join_skewed(
        keyed, foods.filter(col("food_key").isNotNull()), "food_name", how
    )
    return join_skewed(keyed, channels, "channel_title_normalized", how).select(
        composite_key("video_id", "food_key").alias("mention_key"),
        "video_id",
        "date_key",
        "food_key",
        "channel_key",
        col("title_clean").alias("video_title"),
        "published_at",
        lit(1).alias("mention_count"),
        "loaded_at",
        year("published_date").alias("published_year"),
    )


def denormalise_facts(
    facts: DataFrame, dim_foods: DataFrame, dim_channels: DataFrame
) -> DataFrame:
    """Add the food name, normalised channel title and published date to keyed facts."""
    foods = dim_foods.select("food_key", "food_name")
    channels = dim_channels.select("channel_key", "channel_title_normalized")
    joined = join_skewed(join_skewed(facts, foods, "food_key"), channels, "channel_key")
    return joined.withColumn("published_date", col("published_at").cast("date"))


def filter_published_between(
    facts: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return stored facts published from `start` (inclusive) to `end` (exclusive).

    Spark does not push TIMESTAMP_NTZ predicates down to the Parquet reader, so the range is also
    applied to published_year for partition pruning and to date_key to skip files and row groups.
    """
    max_ts = end - timedelta(microseconds=1)
    return facts.filter(
        col("published_year").between(start.year, max_ts.year)
        & col("date_key").between(date_key(start), date_key(max_ts))
        & col("published_at").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(max_ts)
        )
    )

"""Audit the models for missing or stale data caused by append-only incremental builds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from larder.functions.times import timestamp_ntz_literal
from larder.models.calendar import CALENDAR, Calendar
from larder.models.facts import is_valid_fact
from larder.models.staging import MENTION_ORDER, get_channel_rows
from larder.operators.counting import union_by_name
from larder.operators.skew import lookup
from larder.scratch import materialize


def find_spelling_collisions(staged: DataFrame) -> DataFrame:
    """Return every spelling of the channel titles that have multiple case variants."""
    spelling = col("channel_title_clean").alias("channel_title")
    spellings = (
        get_channel_rows(staged)
        .groupBy("channel_title_normalized", spelling)
        .agg(
            F.min("published_date").alias("first_video_date"),
            count_distinct("video_id").alias("total_videos"),
        )
    )
    # Each window partition has one row per spelling, regardless of the channel's video count.
    spelling_count = count("*").over(Window.partitionBy("channel_title_normalized"))
    return spellings.withColumn("spelling_count", spelling_count).filter(
        "spelling_count > 1"
    )


def find_orphans(facts: DataFrame, foods: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the natural keys in denormalised facts that are missing from `foods` or `channels`.

    Facts are aggregated to one row per natural key before the anti join with the dimensions.
    """
    natural_keys = {
        "dim_foods": "food_name",
        "dim_channels": "channel_title_normalized",
    }
    key_columns = {
        dimension: [
            lit(dimension).alias("dimension_name"),
            col(key).alias("missing_value"),
        ]
        for dimension, key in natural_keys.items()
    }
    join_keys = ["dimension_name", "missing_value"]
    referenced = (
        facts.select(
            "published_date", inline(array(*map(struct, key_columns.values())))
        )
        .groupBy(*join_keys)
        .agg(
            count("*").alias("fact_count"),
            F.min("published_date").alias("first_published"),
        )
    )
    existing = union_by_name(
        [
            foods.select(key_columns["dim_foods"]),
            channels.select(key_columns["dim_channels"]),
        ]
    )
    return referenced.join(existing.distinct(), join_keys, "left_anti")


def compute_incremental_drift(
    mentions: DataFrame, earlier_run: datetime, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compare, per food, a full rebuild with facts built at `earlier_run` and appended to now.

    An incremental build skips videos that already have facts, so foods added to those videos later
    are missing and facts invalidated by a later load are stale. `mentions` must contain all mention
    rows; both versions of the table are derived from it in one shuffle.
    """
    order = struct(*MENTION_ORDER)
    earlier_order = when(col("loaded_at") < timestamp_ntz_literal(earlier_run), order)
    validity = mentions.groupBy("video_id", "food_name").agg(
        coalesce(max_by(is_valid_fact(calendar), earlier_order), lit(False)).alias(
            "earlier"
        ),
        max_by(is_valid_fact(calendar), order).alias("rebuilt"),
    )
    pairs = materialize(validity.filter("earlier or rebuilt"), "video-foods")
    skipped_videos = (
        pairs.filter("earlier")
        .select("video_id", lit(True).alias("skipped"))
        .distinct()
    )
    in_rebuild = col("rebuilt")
    in_incremental = col("earlier") | col("skipped").isNull()
    return (
        lookup(pairs, skipped_videos, "video_id", "left")
        .groupBy("food_name")
        .agg(
            count_if(in_incremental).alias("incremental_videos"),
            count_if(in_rebuild).alias("rebuilt_videos"),
            count_if(in_rebuild & ~in_incremental).alias("missing_videos"),
            count_if(in_incremental & ~in_rebuild).alias("stale_videos"),
        )
    )

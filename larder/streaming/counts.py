"""Exact running counts over a stream of raw videos, stored in warehouse tables.

Structured Streaming has no exact distinct count, so these aggregations count rows after stateful
deduplication. There is no watermark: videos can arrive years late and must still be counted. Each
micro-batch upserts only the totals it changed. The totals are absolute values, so rewriting them
after a restart is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    weekday,
    when,
)

from larder.models.calendar import CALENDAR, Calendar
from larder.models.staging import explode_mentions, stage_raw_videos
from larder.operators.counting import union_by_name
from larder.operators.skew import deduplicate_stream
from larder.sources.warehouse import Warehouse
from larder.streaming.runner import run_available_now
from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# A video is late if it was first loaded at least this many days after its publication week began.
LATE_AFTER_DAYS = 14

TABLES = ("running_food_counts", "running_weekly_mentions", "running_load_quality")


def update_running_table(
    table_name: str,
    raw_videos: DataFrame,
    warehouse: Warehouse,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    calendar: Calendar = CALENDAR,
) -> int:
    """Update one of TABLES from a stream of raw videos and return the micro-batch count."""
    if table_name == "running_food_counts":
        totals = food_counts(raw_videos, vocabulary)
    elif table_name == "running_weekly_mentions":
        totals = count_weekly_mentions(raw_videos, vocabulary)
    elif table_name == "running_load_quality":
        totals = compute_load_quality(raw_videos, calendar)
    else:
        raise ValueError(f"Unknown table {table_name!r}; choose from {TABLES}.")
    return run_available_now(
        totals,
        warehouse,
        table_name,
        warehouse[table_name].upsert,
        output_mode="update",
    )


def food_counts(
    raw_videos: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Compute the distinct video count and publication date range for each mentioned food."""
    mentions = explode_mentions(stage_raw_videos(raw_videos), vocabulary)
    # Deduplicate only for the count: any load of a video may extend the date range.
    distinct_videos = deduplicate_stream(mentions.select("food_name", "video_id"))
    return (
        union_by_name([distinct_videos, mentions.select("food_name", "published_date")])
        .groupBy("food_name")
        .agg(
            count("video_id").alias("video_mention_count"),
            F.min("published_date").alias("first_mentioned"),
            F.max("published_date").alias("last_mentioned"),
        )
        .withColumn("days_active", datediff("last_mentioned", "first_mentioned"))
    )


def count_weekly_mentions(
    raw_videos: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Count distinct videos and late arrivals per publication week (starting Monday) and food.

    A video stops counting as late if an earlier, on-time load of it arrives. The late count is
    therefore derived as total minus on-time videos, both of which increase monotonically.
    """
    week_start = date_sub("published_date", weekday("published_date"))
    is_on_time = col("loaded_at").cast("date") < date_add(week_start, LATE_AFTER_DAYS)
    on_time_flags = when(is_on_time, lit([False, True])).otherwise(lit([False]))
    video_count = count_if(~col("as_on_time"))
    on_time_count = count_if("as_on_time")
    mentions = explode_mentions(stage_raw_videos(raw_videos), vocabulary).select(
        week_start.alias("week_start"),
        "food_name",
        "video_id",
        explode(on_time_flags).alias("as_on_time"),
    )
    return (
        deduplicate_stream(mentions)
        .groupBy("week_start", "food_name")
        .agg(
            video_count.alias("video_count"),
            (video_count - on_time_count).alias("late_videos"),
        )
    )


def compute_load_quality(
    raw_videos: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute the row count, data quality failure counts and pass/fail status per load date."""
    load_date = col("loaded_at").cast("date").alias("load_date")
    failure_conditions = {
        "null_titles": col("title").isNull(),
        "null_published": col("published_at").isNull(),
        "null_channels": col("channel_title").isNull(),
        "years_out_of_range": ~calendar.covers("published_at"),
    }
    metrics = {"row_count": lit(True), **failure_conditions}
    row_flags = raw_videos.select(
        load_date, *[condition.alias(name) for name, condition in metrics.items()]
    )
    distinct_videos = deduplicate_stream(raw_videos.select(load_date, "video_id"))
    return (
        union_by_name([row_flags, distinct_videos])
        .groupBy("load_date")
        .agg(
            *[count_if(name).alias(name) for name in metrics],
            (count_if("row_count") - count("video_id")).alias("repeated_rows"),
        )
        .withColumn("passed", greatest(*failure_conditions, "repeated_rows") == 0)
    )

"""Audits that detect invalid, duplicate, ambiguous or stale raw data before it is modelled."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from larder.functions.foods import NUTRIENT_LIMITS, nan_to_null
from larder.functions.text import normalize_name
from larder.functions.times import timestamp_ntz_literal
from larder.models.calendar import CALENDAR, Calendar
from larder.operators.counting import union_by_name
from larder.operators.skew import lookup
from larder.sources.warehouse import Warehouse

# A source is fresh if it received a row within this interval.
FRESHNESS_THRESHOLD = timedelta(hours=48)

# The arrival timestamp column of each source.
ARRIVAL_COLUMNS = {"raw_videos": "loaded_at", "search_responses": "fetched_at"}


def with_failure_reasons(
    raw_videos: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Add a `reasons` column of comma-separated validation failures, empty for clean rows."""
    duplicates_df = (
        raw_videos.groupBy("video_id").agg(count("*").alias("rows")).filter("rows > 1")
    )
    rules = {
        "missing_title": col("title").isNull(),
        "missing_published_at": col("published_at").isNull(),
        "missing_channel": col("channel_title").isNull(),
        "year_out_of_range": ~calendar.covers("published_at"),
        "repeated_id": col("rows").isNotNull(),
    }
    reasons = concat_ws(
        ",", *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    return lookup(raw_videos, duplicates_df, "video_id", "left").select(
        *raw_videos.columns, reasons.alias("reasons")
    )


def quarantine(
    raw_videos: DataFrame, warehouse: Warehouse, calendar: Calendar = CALENDAR
) -> tuple[DataFrame, DataFrame]:
    """Write clean and invalid rows separately and return them as `(clean, quarantined)`.

    They are two partitions of the `screened_videos` table, written in one pass and committed
    atomically, so together they always contain every input row exactly once.
    """
    table = warehouse["screened_videos"]
    verdict = when(col("reasons") == "", "clean").otherwise("quarantined")
    table.replace(
        with_failure_reasons(raw_videos, calendar).withColumn("verdict", verdict)
    )
    screened_df = table.read()
    return (
        screened_df.filter("verdict = 'clean'").drop("verdict", "reasons"),
        screened_df.filter("verdict = 'quarantined'").drop("verdict"),
    )


def find_duplicate_ids(raw_videos: DataFrame) -> DataFrame:
    """Return duplicate video IDs with their row and load counts and flags for conflicting loads."""
    # Each load contains one version of a video, so this yields one row per video and load.
    loads_df = raw_videos.groupBy(
        "video_id", "loaded_at", "published_at", "mentioned_foods"
    ).count()
    return (
        loads_df.groupBy("video_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("load_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            _has_multiple_values("published_at").alias("published_differs"),
            _has_multiple_values("mentioned_foods").alias("foods_differ"),
        )
        .filter("row_count > 1")
    )


def _has_multiple_values(column: str) -> Column:
    """Return whether a group has more than one distinct value, counting null as a value."""
    partly_null = count(column).between(1, count("*") - 1)
    return partly_null | ~F.min(column).eqNullSafe(F.max(column))


def freshness(
    sources: Mapping[str, DataFrame],
    checked_at: datetime,
    max_age: timedelta = FRESHNESS_THRESHOLD,
) -> DataFrame:
    """Return each source's last arrival time, age in hours, recent row count and freshness flag."""

    def summarize_arrivals(name: str, df: DataFrame) -> DataFrame:
        arrived_at = col(ARRIVAL_COLUMNS[name])
        return df.agg(
            lit(name).alias("table_name"),
            F.max(arrived_at).alias("last_arrival"),
            count_if(arrived_at >= timestamp_ntz_literal(checked_at - max_age)).alias(
                "recent_rows"
            ),
        )

    age_seconds = (timestamp_ntz_literal(checked_at) - col("last_arrival")).cast(
        "decimal(20, 6)"
    )
    return union_by_name(
        summarize_arrivals(name, df) for name, df in sources.items()
    ).select(
        "table_name",
        "last_arrival",
        (age_seconds.cast("double") / 3600).alias("age_hours"),
        "recent_rows",
        (col("recent_rows") > 0).alias("is_fresh"),
    )


def find_name_conflicts(raw_foods: DataFrame) -> DataFrame:
    """Return names shared by several nutrition entries, the chosen entry and nutrient ranges."""
    min_max_aggs = [
        agg_func(nan_to_null(nutrient)).alias(f"{prefix}_{nutrient}")
        for nutrient in ("calories", "protein_g")
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    return (
        raw_foods.groupBy(normalize_name("food_name").alias("food_name_normalized"))
        .agg(
            count_distinct("fdc_id").alias("entry_count"),
            F.min("fdc_id").alias("chosen_fdc_id"),
            *min_max_aggs,
        )
        .filter("food_name_normalized != '' and entry_count > 1")
    )


def find_invalid_nutrients(raw_foods: DataFrame) -> DataFrame:
    """Return one row per entry and nutrient that is missing, negative or too large for 100 g."""

    def validate(nutrient: str, limit: int) -> Column:
        value = nan_to_null(nutrient)
        problem = (
            when(value.isNull(), "missing")
            .when(value < 0, "negative")
            .when(value > limit, "too_large")
        )
        return struct(
            lit(nutrient).alias("column_name"),
            problem.alias("problem"),
            value.alias("bad_value"),
        )

    results = array(
        *[validate(nutrient, limit) for nutrient, limit in NUTRIENT_LIMITS.items()]
    )
    return (
        raw_foods.select("fdc_id", inline(results))
        .filter("problem is not null")
        .distinct()
    )

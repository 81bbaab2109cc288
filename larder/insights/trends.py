"""Time-series aggregations of food mentions.

All windows run over daily, monthly or yearly aggregates, so their size is bounded by the calendar.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    flatten,
    format_string,
    get,
    getbit,
    inline,
    lit,
    make_date,
    posexplode,
    quarter,
    sequence,
    struct,
    transform,
    trunc,
    try_divide,
    unix_date,
    when,
)

from larder.functions.foods import food_category
from larder.models.calendar import CALENDAR, Calendar
from larder.operators.counting import union_by_name, total
from larder.operators.literals import literal_dataframe
from larder.operators.ranking import global_top_k
from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# Length of the rolling window, in calendar days.
ROLLING_WINDOW_DAYS = 28


def compute_yearly_trend(facts: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return the video count per food and calendar year, with the year-over-year change."""
    previous_count = get("counts", col("index") - 1)
    yoy_change = col("video_count") - previous_count
    return (
        _counts_by_year(facts, calendar)
        .select("*", posexplode("counts").alias("index", "video_count"))
        .select(
            "food_name",
            (calendar.first_year + col("index")).alias("year"),
            "video_count",
            yoy_change.alias("yoy_change"),
            try_divide(100 * yoy_change, previous_count).alias("yoy_pct"),
        )
    )


def get_fastest_growing_foods(
    facts: DataFrame, k: int = 10, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return the top `k` foods by the least-squares slope of their yearly counts."""
    counts = [col("counts")[index] for index in range(len(calendar.years))]
    mean_year = (calendar.first_year + calendar.last_year) / 2
    offsets = [year - mean_year for year in calendar.years]
    slope = try_divide(
        sum(offset * count for offset, count in zip(offsets, counts)),
        lit(sum(offset**2 for offset in offsets)),
    )
    rising_years = sum(
        ((curr > prev).cast("int") for prev, curr in pairwise(counts)), lit(0)
    )
    growth = _counts_by_year(facts, calendar).select(
        "food_name", slope.alias("yearly_growth"), rising_years.alias("rising_years")
    )
    return global_top_k(growth, [desc("yearly_growth"), "food_name"], k, "growth_rank")


def _counts_by_year(facts: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one row per food with a `counts` array holding one element per calendar year."""
    yearly_counts = [
        count_if(F.year("published_date") == year) for year in calendar.years
    ]
    return facts.groupBy("food_name").agg(array(*yearly_counts).alias("counts"))


def compute_rolling_totals(facts: DataFrame) -> DataFrame:
    """Return daily, rolling 28-calendar-day and cumulative video counts for each food."""
    window = Window.partitionBy("food_name").orderBy(unix_date("published_date"))
    daily_counts = facts.groupBy("food_name", "published_date").agg(
        F.count("*").alias("video_count")
    )
    return daily_counts.select(
        "*",
        F.sum("video_count")
        .over(window.rangeBetween(1 - ROLLING_WINDOW_DAYS, 0))
        .alias("videos_28d"),
        F.sum("video_count").over(window).alias("videos_to_date"),
    )


def compute_category_shares(
    facts: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return each food category's share of mentions per month."""
    counts = facts.groupBy(
        trunc("published_date", "month").alias("month_start"),
        food_category(col("food_name"), vocabulary).alias("category"),
    ).agg(
        F.count("*").alias("mention_count"),
        count_distinct("video_id").alias("video_count"),
    )
    monthly_total = F.sum("mention_count").over(Window.partitionBy("month_start"))
    return counts.withColumn("mention_share", col("mention_count") / monthly_total)


def compute_period_totals(facts: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Count mentions and distinct videos, channels and foods per month, quarter, year and overall.

    A rollup with three distinct counts would expand every fact row sixteen times. Instead, each
    video, channel and food is aggregated into bitmasks of the months in which it occurs, then
    counted once in every period that contains one of them. Mentions are pre-aggregated by month.
    """
    metric_keys = {
        "mention_count": trunc("published_date", "month").cast("string"),
        "video_count": col("video_id"),
        "channel_count": col("channel_title_normalized"),
        "food_count": col("food_name"),
    }
    month_bitmasks = [
        bit_or(when(col("year") == year, col("bit"))) for year in calendar.years
    ]
    weight = when(col("kind") == 0, col("facts")).otherwise(1)
    count_exprs = [
        F.sum(when(col("kind") == metric_index, weight)).alias(name)
        for metric_index, name in enumerate(metric_keys)
    ]
    periods = transform(_decode_month_bitmasks("month_bits", calendar), _rollup_periods)
    partial_counts = (
        facts.select(
            F.year("published_date").alias("year"),
            expr("shiftleft(1, month(published_date))").alias("bit"),
            posexplode(array(*metric_keys.values())).alias("kind", "member"),
        )
        .groupBy("kind", "member")
        .agg(array(*month_bitmasks).alias("month_bits"), F.count("*").alias("facts"))
        .groupBy("month_bits")
        .agg(*count_exprs)
        .select(*metric_keys, inline(array_distinct(flatten(periods))))
    )
    overall_rows = [{"period": "all", "period_kind": "all"}]
    overall = literal_dataframe(
        facts.sparkSession, overall_rows, "period string, period_kind string"
    )
    return (
        union_by_name([partial_counts, overall])
        .groupBy(*overall.columns)
        .agg(*map(total, metric_keys))
    )


def _decode_month_bitmasks(bitmasks_col: str, calendar: Calendar) -> Column:
    """Decode an array of month bitmasks, one per calendar year, into month start dates."""

    def decode_year(bitmask: Column, index: Column) -> Column:
        months = F.filter(
            sequence(lit(1), lit(12)), lambda month: getbit(bitmask, month) == 1
        )
        year = calendar.first_year + index
        month_starts = transform(months, lambda month: make_date(year, month, lit(1)))
        return when(bitmask.isNotNull(), month_starts).otherwise(array())

    return flatten(transform(bitmasks_col, decode_year))


def _rollup_periods(month: Column) -> Column:
    labels = {
        "month": format_string("%d-%02d", F.year(month), F.month(month)),
        "quarter": format_string("%d-Q%d", F.year(month), quarter(month)),
        "year": F.year(month).cast("string"),
        "all": lit("all"),
    }
    return array(
        *[
            struct(label.alias("period"), lit(kind).alias("period_kind"))
            for kind, label in labels.items()
        ]
    )

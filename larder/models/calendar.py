"""The reporting calendar and the date dimension that facts reference."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_distinct, date_add, lit, year

from larder.functions.times import date_key


@dataclass(frozen=True)
class Calendar:
    """Inclusive range of reporting years. Mentions outside it are excluded from the facts."""

    first_year: int = 2020
    last_year: int = 2026

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError("A calendar cannot end before it starts.")

    @property
    def first_day(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.last_year, 12, 31)

    @property
    def years(self) -> list[int]:
        return list(range(self.first_year, self.last_year + 1))

    def covers(self, date_col: str) -> Column:
        """Return whether a date or timestamp column is within the calendar; null for null input."""
        return year(date_col).between(self.first_year, self.last_year)

    def days(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension, with a date_key (YYYYMMDD) and full_date for every day."""
        offsets = spark.range(0, (self.last_day - self.first_day).days + 1, 1, 1)
        day = date_add(lit(self.first_day), col("id").cast("int"))
        return offsets.select(date_key(day).alias("date_key"), day.alias("full_date"))


CALENDAR = Calendar()


def count_videos_per_day(dim_date: DataFrame, staged: DataFrame) -> DataFrame:
    """Count the distinct videos published on each calendar day, including days with none."""
    daily_counts = staged.groupBy(col("published_date").alias("full_date")).agg(
        count_distinct("video_id").alias("video_count")
    )
    return dim_date.join(daily_counts, "full_date", "left").select(
        "date_key", "full_date", coalesce("video_count", lit(0)).alias("video_count")
    )

"""As-of (point-in-time) join of events to versioned records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    max_by,
    struct,
    when,
    xxhash64,
)

from larder.operators.counting import union_by_name
from larder.operators.ranking import RANGE_ID_COLUMN, range_partition


def join_as_of(
    events: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Join each event to the latest version with the same `key` where `since` <= `at`.

    A null `since` sorts before all timestamps, and `since` must be unique per key. Version columns
    are null for unmatched events.

    Each event is paired with at most one version. Both inputs are unioned into one timeline and
    range-partitioned evenly, so a hot key spans many tasks. Versions are forward-filled within
    each range, starting from the last version in the preceding ranges.
    """
    # Versions have a null `turn` and sort first on ties; the hash splits tied events across ranges.
    event_rows = events.select(
        key,
        col(at).alias("time"),
        xxhash64("*").alias("turn"),
        struct("*").alias("event"),
    )
    version_rows = versions.select(
        key, col(since).alias("time"), struct("*").alias("due")
    )
    sort_cols = [key, "time", "turn"]
    partitioned = range_partition(union_by_name([event_rows, version_rows]), sort_cols)

    # One row per shuffle partition: small enough for an unpartitioned window and a broadcast.
    version_order = when(col("turn").isNull(), struct(key, "time"))
    last_versions = partitioned.groupBy(RANGE_ID_COLUMN).agg(
        max_by("due", version_order).alias("closing")
    )
    preceding_window = Window.orderBy(RANGE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    initial_versions = last_versions.select(
        RANGE_ID_COLUMN, last("closing", True).over(preceding_window).alias("opening")
    )

    fill_window = (
        Window.partitionBy(RANGE_ID_COLUMN)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_version = coalesce(last("due", True).over(fill_window), "opening")
    return (
        partitioned.join(broadcast(initial_versions), RANGE_ID_COLUMN)
        .withColumn("due", latest_version)
        .filter(col("turn").isNotNull())
        .withColumn("due", when(col("due")[key] == col(key), col("due")))
        .select("event.*", *[f"due.{name}" for name in versions.columns if name != key])
    )

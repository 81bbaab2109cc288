"""Backfill multiple nights of responses, with the same result as sequential nightly loads.

Each run's watermark depends on what earlier runs inserted, so the naive approach is one extract
and load per run date, each rescanning the raw table. Instead, all dates are evaluated together
using estimated watermarks, which are recomputed from the result until they converge. Each
iteration finalizes at least one more date, so the result exactly matches the nightly loads. Extra
iterations are needed only when a video reappears with different publication timestamps.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, count, count_distinct, lit

from larder.ingest.extract import INITIAL_LOOKBACK, deduplicate_video_results
from larder.ingest.load import get_processed_ids, insert_videos, insert_ledger_entries
from larder.ingest.responses import ARRIVAL_ORDER, food_results, parse_responses
from larder.operators.literals import literal_dataframe
from larder.operators.merge import unseen_in_history
from larder.operators.ranking import first_per_key
from larder.operators.skew import lookup
from larder.scratch import materialize
from larder.session import run_in_parallel
from larder.sources.warehouse import Warehouse
from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# Scheduled time of the nightly load, in UTC.
NIGHTLY_RUN_TIME = time(2)


def load_nights(
    responses: DataFrame,
    warehouse: Warehouse,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Load `responses` as if each fetch date were a separate run; return a report row per date."""
    spark = warehouse.spark
    raw_table = warehouse["raw_videos"]
    existing_videos = raw_table.read()
    initial_version = raw_table.version().number
    run_date = col("fetched_at").cast("date").alias("run_date")
    results = food_results(parse_responses(responses), vocabulary).select("*", run_date)
    matched_results, run_dates, (latest_published_at, initial_row_count) = (
        run_in_parallel(
            spark,
            lambda: materialize(results, "food-results"),
            lambda: sorted(
                row.run_date for row in responses.select(run_date).distinct().collect()
            ),
            lambda: existing_videos.agg(F.max("published_at"), count("*")).first(),
        )
    )
    processed_ids = get_processed_ids(
        existing_videos, warehouse["processed_videos"].read()
    )
    # Only the first result per video, run date and publication timestamp can ever be inserted.
    dedup_keys = ["video_id", "run_date", "published_at"]
    first_arrivals = first_per_key(
        matched_results.select(*dedup_keys, *ARRIVAL_ORDER), dedup_keys, ARRIVAL_ORDER
    )
    unprocessed_ids = unseen_in_history(
        matched_results.select("video_id").distinct(), processed_ids, "video_id"
    )
    candidates = materialize(
        lookup(first_arrivals, unprocessed_ids, "video_id", "left_semi"), "insertable"
    )
    watermarks = _build_watermarks_df(
        spark, _resolve_watermarks(candidates, run_dates, latest_published_at)
    )

    extracted = _filter_by_watermark(matched_results, watermarks)
    batch = materialize(deduplicate_video_results(extracted, "run_date"), "batch")
    loaded_at = concat_ws(" ", "run_date", lit(NIGHTLY_RUN_TIME.isoformat())).cast(
        "timestamp_ntz"
    )
    insert_videos(batch, warehouse, loaded_at)
    insert_ledger_entries(batch, warehouse)
    return _build_nightly_report(
        watermarks,
        extracted,
        raw_table.read_added_since(initial_version),
        initial_row_count,
    )


def _resolve_watermarks(
    candidates: DataFrame, run_dates: list[date], latest_published_at: datetime | None
) -> dict[date, datetime]:
    watermarks = _compute_watermarks(run_dates, latest_published_at, {})
    while True:
        eligible = _filter_by_watermark(
            candidates, _build_watermarks_df(candidates.sparkSession, watermarks)
        )
        inserted = first_per_key(eligible, ["video_id"], ARRIVAL_ORDER)
        latest_by_run_date = (
            inserted.groupBy("run_date").agg(F.max("published_at")).collect()
        )
        updated_watermarks = _compute_watermarks(
            run_dates, latest_published_at, dict(latest_by_run_date)
        )
        if updated_watermarks == watermarks:
            return watermarks
        watermarks = updated_watermarks


def _compute_watermarks(
    run_dates: list[date],
    latest_published_at: datetime | None,
    latest_by_run_date: Mapping[date, datetime],
) -> dict[date, datetime]:
    """Compute each run's watermark from the latest `published_at` stored or inserted before it."""
    watermarks = {}
    for run_date in run_dates:
        watermarks[run_date] = (
            latest_published_at
            or datetime.combine(run_date, NIGHTLY_RUN_TIME) - INITIAL_LOOKBACK
        )
        latest_published_at = max(
            filter(None, [latest_published_at, latest_by_run_date.get(run_date)]),
            default=None,
        )
    return watermarks


def _build_watermarks_df(
    spark: SparkSession, watermarks: Mapping[date, datetime]
) -> DataFrame:
    rows = [
        {"run_date": run_date, "mark": watermark}
        for run_date, watermark in watermarks.items()
    ]
    return literal_dataframe(spark, rows, "run_date date, mark timestamp_ntz")


def _filter_by_watermark(results: DataFrame, watermarks: DataFrame) -> DataFrame:
    # Safe to broadcast: there is one watermark per day, regardless of response volume.
    return results.join(broadcast(watermarks), "run_date").filter(
        "published_at >= mark"
    )


def _build_nightly_report(
    watermarks: DataFrame,
    extracted: DataFrame,
    inserted: DataFrame,
    initial_row_count: int,
) -> DataFrame:
    """Build the backfill report. One row per run date keeps the unpartitioned window small."""
    extracted_counts = extracted.groupBy("run_date").agg(
        count_distinct("video_id").alias("extracted_videos")
    )
    inserted_counts = inserted.groupBy(
        col("loaded_at").cast("date").alias("run_date")
    ).agg(count("*").alias("inserted_videos"))
    cumulative_inserted = F.sum("inserted_videos").over(Window.orderBy("run_date"))
    return (
        watermarks.join(extracted_counts, "run_date", "left")
        .join(inserted_counts, "run_date", "left")
        .fillna(0)
        .withColumn("raw_rows", initial_row_count + cumulative_inserted)
    )

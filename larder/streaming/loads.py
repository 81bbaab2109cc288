"""Streaming jobs that merge micro-batches into warehouse tables using the batch jobs' logic.

Writes are idempotent: each micro-batch is checked against the stored data, so a retry writes no
duplicates. Each job returns the number of micro-batches it processed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from larder.ingest.extract import deduplicate_video_results, take_in
from larder.ingest.load import load
from larder.ingest.responses import food_results
from larder.models.calendar import CALENDAR, Calendar
from larder.plans.nutrition import apply_revisions
from larder.plans.star_schema import DIMENSIONS, Mode, StarSchema
from larder.scratch import materialize
from larder.sources.warehouse import Warehouse
from larder.streaming.runner import run_available_now
from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def ingest_responses(
    responses: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> int:
    """Load a stream of responses into the raw and processed video tables.

    The checkpoint tracks which files have been read, so there is no high-water mark and
    late-arriving videos are still stored.
    """

    def process_batch(batch_df: DataFrame) -> None:
        parsed, _ = take_in(batch_df, warehouse)
        videos = deduplicate_video_results(food_results(parsed, vocabulary))
        load(materialize(videos, "batch"), warehouse, run_time)

    return run_available_now(responses, warehouse, "ingest", process_batch)


def maintain_star_schema(
    raw_videos: DataFrame,
    raw_foods: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    calendar: Calendar = CALENDAR,
) -> int:
    """Update the dimension and fact tables from a possibly out-of-order stream of raw videos."""

    def process_batch(batch_df: DataFrame) -> None:
        videos = materialize(batch_df, "videos")
        star_schema = StarSchema(
            warehouse, videos, raw_foods, run_time, None, vocabulary, calendar
        )
        star_schema.build(DIMENSIONS, Mode.INSERT)
        star_schema.merge_facts()

    # Spark does not prune columns across foreachBatch, so null out the large, unused ones here.
    unused_columns = dict.fromkeys(["description", "url"], lit(None).cast("string"))
    return run_available_now(
        raw_videos.withColumns(unused_columns), warehouse, "star_schema", process_batch
    )


def maintain_nutrition(revisions: DataFrame, warehouse: Warehouse) -> int:
    """Apply a stream of revisions to the nutrition table, ignoring stale late arrivals."""
    table = warehouse["nutrition"]
    return run_available_now(
        revisions,
        warehouse,
        "nutrition",
        lambda batch_df: apply_revisions(table, batch_df),
    )

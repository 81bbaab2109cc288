"""Incremental extraction of the video batch for each run."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit, year

from larder.functions.times import format_iso_seconds, timestamp_ntz_literal
from larder.ingest.responses import (
    ARRIVAL_ORDER,
    food_results,
    parse_responses,
    result_count,
)
from larder.operators.counting import total
from larder.operators.ranking import first_per_key
from larder.scratch import materialize
from larder.session import run_in_parallel
from larder.sources.table import Table
from larder.sources.warehouse import Warehouse
from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary

log = logging.getLogger(__name__)

# A video's URL is this prefix followed by its ID.
VIDEO_URL_PREFIX = "https://video.example/watch?v="

# Lookback period for the first run, when there are no stored videos to derive a watermark from.
INITIAL_LOOKBACK = timedelta(days=7)


@dataclass(frozen=True)
class Skipped:
    """Counts of skipped responses and results. Duplicate deliveries are counted once."""

    unreadable_responses: int
    invalid_results: int


@dataclass(frozen=True)
class ExtractResult:
    """A staged batch, one row per video, with its metadata. Batches are numbered sequentially."""

    number: int
    batch: DataFrame
    size: int
    run_time: datetime
    mark: str
    skipped: Skipped


def get_latest_published_at(raw_videos: DataFrame) -> datetime | None:
    """Return the latest `published_at` in `raw_videos`, or None if there is none."""
    return raw_videos.agg(F.max("published_at")).first()[0]


def get_high_watermark(raw_videos: DataFrame, run_time: datetime) -> datetime:
    """Return the latest stored `published_at`, falling back to one week before `run_time`."""
    return get_latest_published_at(raw_videos) or run_time - INITIAL_LOOKBACK


def take_in(responses: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, Skipped]:
    """Parse and materialize `responses`, counting bad records instead of failing on them.

    Unparseable bodies are quarantined in the `unreadable_responses` table so they can be refetched.
    """
    parsed = parse_responses(responses).withColumn(
        "invalid_results", result_count(valid=False)
    )
    parsed = materialize(parsed, "responses")
    bad_responses = (
        parsed.filter("not is_readable or invalid_results > 0")
        .drop("results")
        .distinct()
    )
    counts_df = bad_responses.agg(
        count_if(~col("is_readable")), total("invalid_results")
    )
    counts, _ = run_in_parallel(
        warehouse.spark,
        counts_df.first,
        lambda: _quarantine_responses(bad_responses, warehouse),
    )
    log.info("Skipped %d unreadable responses and %d invalid results", *counts)
    return parsed, Skipped(*counts)


def _quarantine_responses(bad_responses: DataFrame, warehouse: Warehouse) -> None:
    table = warehouse["unreadable_responses"]
    unreadable = bad_responses.filter("not is_readable")
    rows = unreadable.select("response_id", "fetched_at", "search_phrase", "body")
    table.append(rows.subtract(table.read()) if table.exists() else rows)


def deduplicate_video_results(results: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep the first food result per video by arrival order and project it to the raw schema."""
    return first_per_key(results, ["video_id"], ARRIVAL_ORDER).select(
        "video_id",
        "title",
        "description",
        "channel_title",
        "published_at",
        concat(lit(VIDEO_URL_PREFIX), "video_id").alias("url"),
        "mentioned_foods",
        year("published_at").alias("year"),
        *extra_columns,
    )


def extract(
    responses: DataFrame,
    raw_videos: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> ExtractResult:
    """Stage food videos published at or after the high watermark in `extracted_videos`."""
    watermark, (parsed, skipped) = run_in_parallel(
        warehouse.spark,
        lambda: get_high_watermark(raw_videos, run_time),
        lambda: take_in(responses, warehouse),
    )
    recent_results = food_results(parsed, vocabulary).filter(
        col("published_at") >= timestamp_ntz_literal(watermark)
    )
    table = warehouse["extracted_videos"]
    row_count = table.replace(
        deduplicate_video_results(recent_results),
        run_time=run_time.isoformat(),
        mark=format_iso_seconds(watermark),
        skipped=asdict(skipped),
    )
    log.info(
        "Extracted %d videos published since %s",
        row_count,
        format_iso_seconds(watermark),
    )
    return _build_extract_result(table, row_count)


def read_latest_extract(warehouse: Warehouse) -> ExtractResult:
    """Read the most recently extracted batch using only persisted state."""
    table = warehouse["extracted_videos"]
    return _build_extract_result(table, table.read().count())


def _build_extract_result(table: Table, row_count: int) -> ExtractResult:
    version = table.version()
    return ExtractResult(
        number=version.number,
        batch=table.read(),
        size=row_count,
        run_time=datetime.fromisoformat(version.notes["run_time"]),
        mark=version.notes["mark"],
        skipped=Skipped(**version.notes["skipped"]),
    )

"""Load batches into the raw table idempotently and maintain the ledger of processed videos.

The raw table is written before the ledger. If a load fails between the two writes, retrying the
batch skips the videos already inserted and adds the missing ledger entries.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, substring, when

from larder.functions.times import timestamp_ntz_literal
from larder.operators.merge import unseen_in_history
from larder.scratch import materialize
from larder.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maximum length, in characters, of these text columns in the raw table.
TEXT_LIMITS = {"title": 500, "description": 5000, "channel_title": 200}

# Ledger status for a processed video.
SUCCESS = "SUCCESS"


def get_processed_ids(raw_videos: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the video IDs to skip: those in the raw table, or in the ledger with any status."""
    return raw_videos.select("video_id").union(ledger.select("video_id"))


def insert_videos(batch: DataFrame, warehouse: Warehouse, loaded_at: Column) -> int:
    """Append unprocessed videos to the raw table, truncating long text; return the insert count."""
    raw_table = warehouse["raw_videos"]
    existing_videos = raw_table.read()
    processed_ids = get_processed_ids(
        existing_videos, warehouse["processed_videos"].read()
    )
    truncated_cols = {
        name: substring(name, 1, limit) for name, limit in TEXT_LIMITS.items()
    }
    new_videos = unseen_in_history(batch, processed_ids, "video_id")
    rows = new_videos.withColumns({**truncated_cols, "loaded_at": loaded_at})
    inserted_count = raw_table.append(
        rows.select(*[name for name in existing_videos.columns if name in rows.columns])
    )
    log.info("Loaded %d videos", inserted_count)
    return inserted_count


def insert_ledger_entries(batch: DataFrame, warehouse: Warehouse) -> int:
    """Insert missing ledger entries for the batch's videos; return the insert count."""
    ledger = warehouse["processed_videos"]
    missing_ids = unseen_in_history(batch.select("video_id"), ledger.read(), "video_id")
    return ledger.append(_build_success_entries(missing_ids))


def load(batch: DataFrame, warehouse: Warehouse, run_time: datetime) -> int:
    """Load a staged batch with one row per video; return the number of videos inserted."""
    if batch.isEmpty():
        log.info("The batch is empty; nothing to load")
        return 0
    inserted_count = insert_videos(batch, warehouse, timestamp_ntz_literal(run_time))
    insert_ledger_entries(batch, warehouse)
    return inserted_count


def ledger_problems(raw_videos: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile the raw table and the ledger; return mismatched IDs with row counts in each."""
    tagged_ids = raw_videos.select("video_id", lit(True).alias("is_raw")).union(
        ledger.select("video_id", lit(False))
    )
    counts = tagged_ids.groupBy("video_id").agg(
        count_if("is_raw").alias("raw_rows"),
        count_if(~col("is_raw")).alias("ledger_rows"),
    )
    mismatch_type = (
        when(col("ledger_rows") == 0, "not_in_ledger")
        .when(col("raw_rows") == 0, "not_in_raw")
        .when(col("ledger_rows") > 1, "repeated_in_ledger")
    )
    return counts.select(
        "video_id", mismatch_type.alias("problem"), "raw_rows", "ledger_rows"
    ).filter(col("problem").isNotNull())


def repair_ledger(raw_videos: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert missing ledger entries without deleting any; return all mismatches found."""
    ledger = warehouse["processed_videos"]
    mismatches = materialize(
        ledger_problems(raw_videos, ledger.read()), "ledger-problems"
    )
    inserted_count = ledger.append(
        _build_success_entries(mismatches.filter(col("problem") == "not_in_ledger"))
    )
    log.info("Added %d ledger rows", inserted_count)
    return mismatches


def _build_success_entries(videos: DataFrame) -> DataFrame:
    return videos.select("video_id", lit(SUCCESS).alias("processing_status"))

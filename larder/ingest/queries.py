"""Named ingest queries. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from larder.ingest import audits
from larder.ingest.backfill import load_nights
from larder.ingest.extract import ExtractResult, extract, get_high_watermark, take_in
from larder.ingest.load import load, repair_ledger
from larder.ingest.responses import flatten_results
from larder.schedule import RUN_TIME
from larder.session import run_in_parallel
from larder.sources.inputs import read_input, read_repartitioned
from larder.sources.landing import read_landed_responses
from larder.sources.warehouse import LOADED_TABLES, Warehouse


def search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed responses into deduplicated, typed results with a validity flag."""
    parsed, _ = take_in(
        read_landed_responses(spark, data_dir), Warehouse.scratch(spark)
    )
    return flatten_results(parsed).distinct()


def extract_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nightly batch of food videos published at or after the high watermark."""
    return _run_extract(Warehouse.scratch(spark), data_dir).batch


def load_raw_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nightly batch and read back the rows inserted into the raw table."""
    warehouse = Warehouse.scratch(spark)
    extract_result, _ = run_in_parallel(
        spark,
        lambda: _run_extract(warehouse, data_dir),
        lambda: warehouse.seed(data_dir, *LOADED_TABLES),
    )
    seed_version = warehouse["raw_videos"].version().number
    load(extract_result.batch, warehouse, RUN_TIME)
    return warehouse["raw_videos"].read_added_since(seed_version)


def daily_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all responses in nightly batches and return each run's watermark and counts."""
    warehouse = Warehouse.scratch(spark).seed(data_dir, *LOADED_TABLES)
    return load_nights(_read_responses(spark, data_dir), warehouse)


def ledger_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids that differ between the ledger and raw table, with post-repair ledger counts."""
    warehouse = Warehouse.scratch(spark).seed(data_dir, "processed_videos")
    mismatches = repair_ledger(read_input(spark, data_dir, "raw_videos"), warehouse)
    repaired = warehouse["processed_videos"].read().groupBy("video_id")
    return mismatches.join(
        repaired.agg(count("*").alias("ledger_rows_after")), "video_id"
    )


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, malformed and empty responses per day to detect partial extractions."""
    return audits.count_outcomes_per_day(_read_responses(spark, data_dir))


def next_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start of each phrase's next search window so failed requests leave no gaps."""
    watermark = get_high_watermark(read_input(spark, data_dir, "raw_videos"), RUN_TIME)
    return audits.next_requests(_read_responses(spark, data_dir), watermark)


def first_results_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 results per search phrase and day."""
    return audits.get_first_results(_read_responses(spark, data_dir))


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keywords in each search result using the same substring matching as the loader."""
    return audits.get_hits_per_result(_read_responses(spark, data_dir))


def videos_missed_by_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving food videos that were skipped because they predate the high watermark."""
    raw_videos, ledger = [read_input(spark, data_dir, name) for name in LOADED_TABLES]
    return audits.find_late_arriving_videos(
        _read_responses(spark, data_dir), raw_videos, ledger
    )


def search_phrase_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search phrase's valid results and its total, new and exclusive food videos."""
    raw_videos = read_input(spark, data_dir, "raw_videos")
    return audits.compute_yield_per_phrase(_read_responses(spark, data_dir), raw_videos)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "search_responses")


def _run_extract(warehouse: Warehouse, data_dir: str) -> ExtractResult:
    responses = read_landed_responses(warehouse.spark, data_dir)
    raw_videos = read_input(warehouse.spark, data_dir, "raw_videos")
    return extract(responses, raw_videos, warehouse, RUN_TIME)

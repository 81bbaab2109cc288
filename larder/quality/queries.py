"""Named data quality queries. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.functions.times import timestamp_ntz_literal
from larder.models.facts import build_named_facts, get_rejected_mentions
from larder.models.staging import (
    get_channel_rows,
    get_latest_mentions,
    explode_mentions,
    stage_raw_videos,
)
from larder.plans.star_schema import StarSchema
from larder.quality import models, sources
from larder.quality.checks import find_failing_values, run_checks
from larder.quality.configured import EXAMPLE_TESTS, read_checks
from larder.quality.suite import declared_checks
from larder.schedule import EARLIER_RUN_TIME, RUN_TIME
from larder.sources.inputs import read_input
from larder.sources.warehouse import Warehouse


def declared_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count of each declared check on the sources and freshly built models."""
    results = run_checks(
        _build_model_tables(spark, data_dir), declared_checks()
    ).as_table(spark)
    return results.select(
        "table_name", "column_name", "check_name", "failures", "passed"
    )


def user_declared_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count and status of each check in the example configuration."""
    tables = Warehouse.scratch(spark).sources(data_dir) | _build_model_tables(
        spark, data_dir
    )
    results = run_checks(tables, read_checks(EXAMPLE_TESTS)).as_table(spark)
    return results.select("test_name", "severity", "failures", "status")


def declared_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail each declared check, for debugging."""
    return find_failing_values(_build_model_tables(spark, data_dir), declared_checks())


def raw_video_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined raw rows with their rejection reasons."""
    raw_videos = read_input(spark, data_dir, "raw_videos")
    _, quarantined = sources.quarantine(raw_videos, Warehouse.scratch(spark))
    return quarantined.select("video_id", "loaded_at", "reasons")


def duplicate_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids in the raw table, whether exact copies or conflicting loads."""
    return sources.find_duplicate_ids(read_input(spark, data_dir, "raw_videos"))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each source received data in the 48 hours before the run."""
    tables = {
        name: read_input(spark, data_dir, name) for name in sources.ARRIVAL_COLUMNS
    }
    return sources.freshness(tables, RUN_TIME)


def nutrition_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the food names that have multiple entries in the nutrition table."""
    return sources.find_name_conflicts(read_input(spark, data_dir, "raw_foods"))


def nutrition_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nutrition values that are missing or out of range for 100 g of food."""
    return sources.find_invalid_nutrients(read_input(spark, data_dir, "raw_foods"))


def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mentions excluded from the fact table for lacking a channel or calendar date."""
    return get_rejected_mentions(
        get_latest_mentions(stage_raw_videos(read_input(spark, data_dir, "raw_videos")))
    )


def channel_spelling_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per spelling for channel titles that have multiple case variants."""
    return models.find_spelling_collisions(
        stage_raw_videos(read_input(spark, data_dir, "raw_videos"))
    )


def stale_dimension_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foods and channels in the current facts but not in the earlier run's dimensions."""
    raw_videos = read_input(spark, data_dir, "raw_videos")
    earlier = stage_raw_videos(raw_videos).filter(
        col("loaded_at") < timestamp_ntz_literal(EARLIER_RUN_TIME)
    )
    return models.find_orphans(
        build_named_facts(raw_videos),
        explode_mentions(earlier),
        get_channel_rows(earlier),
    )


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-food drift between the append-only fact table and a full rebuild."""
    mentions = explode_mentions(
        stage_raw_videos(read_input(spark, data_dir, "raw_videos"))
    )
    return models.compute_incremental_drift(mentions, EARLIER_RUN_TIME)


def _build_model_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    inputs = [read_input(spark, data_dir, name) for name in ("raw_videos", "raw_foods")]
    star = StarSchema(Warehouse.scratch(spark), *inputs, RUN_TIME)
    star.build()
    return star.tables()

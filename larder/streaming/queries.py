"""Named streaming queries. Each takes a SparkSession and the input data directory.

Each query replays its input through a streaming job in several micro-batches, writes to a new
scratch warehouse, and returns the stored result once the job finishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.functions.foods import NUTRIENTS
from larder.plans.nutrition import init_nutrition_table
from larder.plans.queries import FACT_COLUMNS
from larder.plans.star_schema import read_named_facts
from larder.schedule import RUN_TIME
from larder.scratch import scratch_path
from larder.session import run_in_parallel
from larder.sources.inputs import read_input
from larder.sources.landing import land_responses, stream_landing_dir
from larder.sources.warehouse import LOADED_TABLES, Warehouse
from larder.streaming import counts, loads
from larder.streaming.replay import split_by_fetch_time, replay_as_stream


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos added to the raw table, restarting the stream for each landed batch."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = scratch_path(spark, "landing")
    response_batches, _ = run_in_parallel(
        spark,
        lambda: split_by_fetch_time(read_input(spark, data_dir, "search_responses")),
        lambda: warehouse.seed(data_dir, *LOADED_TABLES),
    )
    seed_version = warehouse["raw_videos"].version().number
    for responses in response_batches:
        land_responses(responses, landing_dir)
        loads.ingest_responses(
            stream_landing_dir(spark, landing_dir), warehouse, RUN_TIME
        )
    new_videos = warehouse["raw_videos"].read_added_since(seed_version)
    return new_videos.select(
        "video_id", "title", "channel_title", "published_at", "mentioned_foods"
    )


def stream_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all raw videos in micro-batches and return the resulting fact table."""
    warehouse = Warehouse.scratch(spark)
    raw_foods = read_input(spark, data_dir, "raw_foods")
    raw_videos = replay_as_stream(spark, data_dir, "raw_videos")
    loads.maintain_star_schema(raw_videos, raw_foods, warehouse, RUN_TIME)
    return read_named_facts(warehouse).select(*FACT_COLUMNS, "food_key", "channel_key")


def stream_nutrition_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all revisions in micro-batches and return the resulting nutrition table."""
    warehouse = Warehouse.scratch(spark)
    table = init_nutrition_table(warehouse, read_input(spark, data_dir, "raw_foods"))
    loads.maintain_nutrition(
        replay_as_stream(spark, data_dir, "food_revisions"), warehouse
    )
    return table.read().select(
        "fdc_id", "food_name", *NUTRIENTS, "fiber_g", "revision_id", "revised_at"
    )


def stream_food_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of videos that mention each food."""
    return _build_running_table(spark, data_dir, "running_food_counts")


def stream_weekly_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running weekly mention counts; late-arriving videos update past weeks."""
    return _build_running_table(spark, data_dir, "running_weekly_mentions")


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's running data quality report, by load date."""
    return _build_running_table(spark, data_dir, "running_load_quality")


def _build_running_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    counts.update_running_table(
        table_name, replay_as_stream(spark, data_dir, "raw_videos"), warehouse
    )
    return warehouse[table_name].read()

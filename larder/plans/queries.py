"""Named queries that write tables. Each takes a SparkSession and the input data directory.

Each query runs in a new scratch warehouse in the shared directory and reads its result from there.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, when

from larder.functions.foods import CLASS_FLAGS, NUTRIENTS
from larder.functions.times import timestamp_ntz_literal
from larder.models.calendar import count_videos_per_day
from larder.models.facts import filter_published_between
from larder.models.nutrition import build_version_history
from larder.operators.counting import count_table_rows
from larder.operators.merge import with_merge_action
from larder.plans.daily import run_daily
from larder.plans.drills import run_idempotency_drill, run_restart_drill
from larder.plans.nutrition import apply_revisions, init_nutrition_table
from larder.plans.restatement import (
    find_food_renames,
    restate_foods,
    build_restatement_report,
)
from larder.plans.star_schema import (
    DIMENSIONS,
    MODELS,
    Mode,
    StarSchema,
    read_named_facts,
)
from larder.plans.views import VIDEOS_WITHOUT_FOOD, run_sql, register_views
from larder.schedule import EARLIER_RUN_TIME, REPORT_QUARTER, RUN_TIME
from larder.sources.inputs import read_input
from larder.sources.warehouse import Warehouse

CHANNEL_VALUES = ("channel_title", "first_video_date", "total_videos")
CHANNEL_COLUMNS = ("channel_key", "channel_title_normalized", *CHANNEL_VALUES)
FACT_VALUES = ("date_key", "video_title", "published_at")
FACT_COLUMNS = ("video_id", "food_name", "channel_title_normalized", *FACT_VALUES)
MODELS_THROUGH_FACTS = (*DIMENSIONS, "fact_mentions")


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job and return the resulting food mart."""
    return _build_daily_warehouse(spark, data_dir)["food_mart"].read()


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily run report: new video count, table row counts and the top five foods."""
    runs = _build_daily_warehouse(spark, data_dir)["runs"].read()
    top_foods = array_join("top_foods", ", ").alias("top_foods")
    return runs.select("new_videos", "total_videos", "total_mentions", top_foods)


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per batch video after a daily run is interrupted twice and resumed."""
    return run_restart_drill(Warehouse.scratch(spark), data_dir, RUN_TIME)


def daily_run_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that change in each table when the daily job is rerun on the same input."""
    return run_idempotency_drill(Warehouse.scratch(spark), data_dir, RUN_TIME)


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh, register the two views and return each model's row count."""
    star = _create_star_schema(Warehouse.scratch(spark), data_dir, RUN_TIME)
    tables = {model: star.warehouse[model].read() for model in star.build()}
    views = star.views()
    register_views(views)
    return count_table_rows(views | tables)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with the number of videos published each day."""
    star = _build_models(spark, data_dir, ["dim_date"])
    return count_videos_per_day(star.warehouse["dim_date"].read(), star.staged)


def dim_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel dimension: one row and surrogate key per normalized channel title."""
    warehouse = _build_models(spark, data_dir, ["dim_channels"]).warehouse
    return warehouse["dim_channels"].read().select(*CHANNEL_COLUMNS)


def dim_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the food dimension: each mentioned food's surrogate key, class flags and nutrients."""
    foods = _build_models(spark, data_dir, ["dim_foods"]).warehouse["dim_foods"].read()
    return foods.select(
        "food_key",
        "food_name",
        "food_name_normalized",
        *CLASS_FLAGS,
        "usda_fdc_id",
        *NUTRIENTS,
    )


def fact_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table, one row per video and food, with names joined from the dimensions."""
    facts = read_named_facts(
        _build_models(spark, data_dir, MODELS_THROUGH_FACTS).warehouse
    )
    return facts.select(
        *FACT_COLUMNS, "mention_count", "food_key", "channel_key", "mention_key"
    )


def fact_clustered_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one quarter's facts from the clustered fact table without a full scan."""
    warehouse = _build_models(spark, data_dir, MODELS_THROUGH_FACTS).warehouse
    quarter_facts = filter_published_between(
        warehouse["fact_mentions"].read(), *REPORT_QUARTER
    )
    return read_named_facts(warehouse, quarter_facts).select(*FACT_COLUMNS)


def food_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the food mart: mention counts, active date range, nutrition and ranks per food."""
    return _build_models(spark, data_dir, ["food_mart"]).warehouse["food_mart"].read()


def dim_channels_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel dimension after two insert-only runs."""
    warehouse, _ = _build_in_two_runs(spark, data_dir, ["dim_channels"], Mode.INSERT)
    return warehouse["dim_channels"].read().select(*CHANNEL_COLUMNS, _added_in_run())


def dim_foods_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the food dimension after two insert-only runs."""
    warehouse, _ = _build_in_two_runs(spark, data_dir, ["dim_foods"], Mode.INSERT)
    foods = warehouse["dim_foods"].read()
    return foods.select(
        "food_key", "food_name", "usda_fdc_id", *NUTRIENTS, _added_in_run()
    )


def fact_mentions_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after two insert-only runs that skip videos with existing facts."""
    warehouse, _ = _build_in_two_runs(
        spark, data_dir, MODELS_THROUGH_FACTS, Mode.INSERT
    )
    return read_named_facts(warehouse).select(*FACT_COLUMNS, _added_in_run())


def dim_channels_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel dimension after two upsert runs (SCD Type 1) that keep surrogate keys."""
    warehouse, before_df = _build_in_two_runs(
        spark, data_dir, ["dim_channels"], Mode.UPSERT
    )
    after_df = warehouse["dim_channels"].read()
    return with_merge_action(
        after_df, before_df, "channel_title_normalized", CHANNEL_VALUES
    ).select(
        *CHANNEL_COLUMNS,
        "merge_action",
        col("before.channel_key").alias("first_run_key"),
    )


def dim_foods_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the food dimension after revisions overwrite its nutrients and add `fiber_g`."""
    star = _build_models(spark, data_dir, ["dim_foods"])
    star.revise_foods(read_input(spark, data_dir, "food_revisions"))
    is_revised = col("revision_id").isNotNull().alias("is_revised")
    foods = star.warehouse["dim_foods"].read()
    return foods.select(
        "food_key", "food_name", "usda_fdc_id", *NUTRIENTS, "fiber_g", is_revised
    )


def fact_late_foods_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after two upsert runs that merge late-arriving foods and corrections."""
    warehouse, before_df = _build_in_two_runs(
        spark, data_dir, MODELS_THROUGH_FACTS, Mode.UPSERT
    )
    after_df = warehouse["fact_mentions"].read()
    facts_with_action = with_merge_action(
        after_df, before_df, "mention_key", ["channel_key", *FACT_VALUES]
    )
    return read_named_facts(warehouse, facts_with_action).select(
        *FACT_COLUMNS, "merge_action"
    )


def nutrition_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nutrition table after upserting each entry's latest revision."""
    table = init_nutrition_table(
        Warehouse.scratch(spark), read_input(spark, data_dir, "raw_foods")
    )
    before_df = table.read()
    apply_revisions(table, read_input(spark, data_dir, "food_revisions"))
    action = when(col("revision_id").isNull(), "kept").when(
        col("was_stored"), "updated"
    )
    return (
        table.read()
        .join(
            before_df.select("fdc_id", lit(True).alias("was_stored")), "fdc_id", "left"
        )
        .withColumn("merge_action", action.otherwise("inserted"))
        .select("fdc_id", "food_name", *NUTRIENTS, "fiber_g", "merge_action")
    )


def nutrition_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each nutrition entry with its validity period (SCD Type 2)."""
    table = Warehouse.scratch(spark)["nutrition_history"]
    sources = [
        read_input(spark, data_dir, name) for name in ("raw_foods", "food_revisions")
    ]
    table.replace(build_version_history(*sources))
    return table.read()


def synonym_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart after merging the stored foods that `food_terms` lists as synonyms."""
    star = _build_models(spark, data_dir, MODELS)
    foods = star.warehouse["dim_foods"]
    mart = star.warehouse["food_mart"]
    old_foods, old_mart = foods.read(), mart.read()
    renames = find_food_renames(old_foods, read_input(spark, data_dir, "food_terms"))
    restate_foods(star, renames)
    return build_restatement_report(mart.read(), old_mart, old_foods, renames)


def sql_on_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged videos with no food mentions per year, using SQL on an empty warehouse."""
    return run_sql(VIDEOS_WITHOUT_FOOD, Warehouse.scratch(spark), data_dir)


def _build_daily_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    run_daily(spark, data_dir, warehouse.path, RUN_TIME)
    return warehouse


def _create_star_schema(
    warehouse: Warehouse, data_dir: str, run_time: datetime
) -> StarSchema:
    raw_videos = read_input(warehouse.spark, data_dir, "raw_videos")
    if run_time < RUN_TIME:
        raw_videos = raw_videos.filter(
            col("loaded_at") < timestamp_ntz_literal(run_time)
        )
    raw_foods = read_input(warehouse.spark, data_dir, "raw_foods")
    return StarSchema(warehouse, raw_videos, raw_foods, run_time)


def _build_models(
    spark: SparkSession, data_dir: str, models: Sequence[str]
) -> StarSchema:
    star = _create_star_schema(Warehouse.scratch(spark), data_dir, RUN_TIME)
    star.build(models)
    return star


def _build_in_two_runs(
    spark: SparkSession, data_dir: str, models: Sequence[str], mode: Mode
) -> tuple[Warehouse, DataFrame]:
    """Build `models` in two runs; return the warehouse and the last model's first-run snapshot."""
    warehouse = Warehouse.scratch(spark)
    _create_star_schema(warehouse, data_dir, EARLIER_RUN_TIME).build(models, mode)
    first_run_snapshot = warehouse[models[-1]].read()
    star = _create_star_schema(warehouse, data_dir, RUN_TIME)
    star.arrivals = star.raw_videos.filter(
        col("loaded_at") >= timestamp_ntz_literal(EARLIER_RUN_TIME)
    )
    star.build(models, mode)
    return warehouse, first_run_snapshot


def _added_in_run() -> Column:
    is_first_run = col("created_at") == timestamp_ntz_literal(EARLIER_RUN_TIME)
    return when(is_first_run, 1).otherwise(2).alias("added_in_run")

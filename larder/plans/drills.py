"""Drills that verify on real inputs that the daily job is restartable and idempotent."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, xxhash64

from larder.operators.counting import union_by_name, total
from larder.plans.daily import run_daily
from larder.plans.star_schema import MODELS
from larder.scratch import materialize
from larder.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DAILY_TABLES = ("raw_videos", "processed_videos", *MODELS)


class InjectedFailure(Exception):
    """Raised by a drill to deliberately interrupt the daily job."""


def stop_run_after(
    step: str, warehouse: Warehouse, input_dir: str, run_time: datetime
) -> None:
    """Run the daily job and inject a failure once `step` has committed."""

    def inject_failure(completed_step: str) -> None:
        if completed_step == step:
            raise InjectedFailure(step)

    try:
        run_daily(
            warehouse.spark,
            input_dir,
            warehouse.path,
            run_time,
            after_step=inject_failure,
        )
    except InjectedFailure:
        log.info("Stopped the run after the step %s", step)
    else:
        raise ValueError(f"The daily job has no step {step!r}.")


def run_restart_drill(
    warehouse: Warehouse,
    input_dir: str,
    run_time: datetime,
    failure_steps: Sequence[str] = ("raw_videos", "dimensions"),
) -> DataFrame:
    """Interrupt a run after each of `failure_steps`, then run it to completion.

    Returns per-table row counts for each video in the batch.
    """
    for step in failure_steps:
        stop_run_after(step, warehouse, input_dir, run_time)
    run_daily(warehouse.spark, input_dir, warehouse.path, run_time)

    batch_video_ids = warehouse["extracted_videos"].read().select("video_id")
    table_by_count_col = {
        "raw_rows": "raw_videos",
        "ledger_rows": "processed_videos",
        "fact_rows": "fact_mentions",
    }
    indicator_dfs = [
        warehouse[table].read().select("video_id", lit(1).alias(count_col))
        for count_col, table in table_by_count_col.items()
    ]
    batch_indicators = union_by_name(indicator_dfs).join(
        batch_video_ids, "video_id", "left_semi"
    )
    return (
        union_by_name([batch_video_ids, batch_indicators])
        .groupBy("video_id")
        .agg(*map(total, table_by_count_col))
    )


def run_idempotency_drill(
    warehouse: Warehouse, input_dir: str, run_time: datetime
) -> DataFrame:
    """Run the job twice; return per-table row counts after each run and how many rows differ."""
    run_job = partial(run_daily, warehouse.spark, input_dir, warehouse.path, run_time)
    run_job()
    first_fingerprints = materialize(fingerprints(warehouse), "fingerprints")
    run_job()
    return compare_fingerprints(first_fingerprints, fingerprints(warehouse))


def fingerprints(
    warehouse: Warehouse, tables: Sequence[str] = DAILY_TABLES
) -> DataFrame:
    """Return a 64-bit hash of each stored row, to compare tables without shuffling text columns."""

    def fingerprint_table(name: str) -> DataFrame:
        df = warehouse[name].read()
        # xxhash64 skips nulls, so without these flags a value could move to a null column undetected.
        null_flags = [isnull(column) for column in df.columns]
        return df.select(
            lit(name).alias("table_name"), xxhash64("*", *null_flags).alias("row")
        )

    return union_by_name(map(fingerprint_table, tables))


def compare_fingerprints(
    first_df: DataFrame, second_df: DataFrame, tables: Sequence[str] = DAILY_TABLES
) -> DataFrame:
    """Return per-table row counts for two fingerprint sets and for their symmetric difference."""
    table_names = first_df.sparkSession.range(1).select(
        explode(lit(list(tables))).alias("table_name")
    )
    indicator_dfs = [
        first_df.withColumn("rows_first", lit(1)),
        second_df.withColumn("rows_second", lit(1)),
    ]
    grouped_by_hash = union_by_name([table_names, *indicator_dfs]).groupBy(
        "table_name", "row"
    )
    hash_counts = grouped_by_hash.agg(total("rows_first"), total("rows_second"))
    return (
        hash_counts.withColumn(
            "changed_rows", F.abs(col("rows_first") - col("rows_second"))
        )
        .groupBy("table_name")
        .agg(*map(total, ["rows_first", "rows_second", "changed_rows"]))
    )

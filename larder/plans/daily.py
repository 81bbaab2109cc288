"""The daily job: extract, load, update the models, test and report.

Every step is idempotent and commits one table at a time, so a run interrupted at any point can be
resumed by rerunning it. A run ends by appending its report and batch number to the `runs` table,
so any batch with a higher number belongs to an incomplete run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession

from larder.functions.times import timestamp_ntz_literal
from larder.ingest.extract import ExtractResult, extract, read_latest_extract
from larder.ingest.load import insert_videos, load, insert_ledger_entries
from larder.insights.foods import get_top_foods_from_mart
from larder.models.calendar import CALENDAR, Calendar
from larder.operators.literals import literal_dataframe
from larder.plans.nutrition import get_current_nutrition
from larder.plans.star_schema import DIMENSIONS, Mode, StarSchema
from larder.quality.checks import Check, CheckResults
from larder.quality.running import run_incremental_checks, build_totals_metadata
from larder.quality.suite import declared_checks
from larder.session import run_in_parallel
from larder.sources.inputs import read_input
from larder.sources.landing import read_landed_responses
from larder.sources.warehouse import LOADED_TABLES, Warehouse
from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "run_time timestamp_ntz, mark string, unreadable_responses bigint, invalid_results bigint, "
    "new_videos bigint, total_videos bigint, total_mentions bigint, top_foods array<string>, "
    "failed_tests array<string>, warnings array<string>, passed boolean"
)


@dataclass(frozen=True)
class RunReport:
    """Summary of a run. `new_videos` is the batch size before deduplication against the ledger."""

    run_time: datetime
    mark: str
    unreadable_responses: int
    invalid_results: int
    new_videos: int
    total_videos: int
    total_mentions: int
    top_foods: list[str]
    failed_tests: list[str]
    warnings: list[str]
    passed: bool


def run_daily(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    run_time: datetime,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    calendar: Calendar = CALENDAR,
    extra_checks: Sequence[Check] = (),
    after_step: Callable[[str], None] = lambda step: None,
) -> RunReport:
    """Update the warehouse from the responses in `input_dir`, or resume an interrupted run.

    A new warehouse is seeded from the raw videos and the ledger in `input_dir`. The declared data
    tests run along with `extra_checks`; error-severity failures mark the report as failed but do
    not roll anything back. `after_step` is called with each step's name once it has committed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    extract_result = _get_or_extract_batch(warehouse, input_dir, run_time, vocabulary)
    after_step("extract")
    insert_videos(extract_result.batch, warehouse, timestamp_ntz_literal(run_time))
    after_step("raw_videos")
    insert_ledger_entries(extract_result.batch, warehouse)
    after_step("ledger")

    raw_table = warehouse["raw_videos"]
    raw_foods = get_current_nutrition(warehouse, input_dir)
    new_rows = _read_new_rows(warehouse, calendar)
    star = StarSchema(
        warehouse, raw_table.read(), raw_foods, run_time, new_rows, vocabulary, calendar
    )
    layers = {
        "dimensions": DIMENSIONS,
        "facts": ["fact_mentions"],
        "mart": ["food_mart"],
    }
    for step, models in layers.items():
        star.build(models, Mode.INSERT)
        after_step(step)

    tables = star.tables()
    tables_to_check = warehouse.sources(input_dir) | tables if extra_checks else tables
    checks = [*declared_checks(calendar), *extra_checks]
    check_results, top_foods = run_in_parallel(
        spark,
        lambda: _run_data_tests(star, tables_to_check, checks, extract_result),
        get_top_foods_from_mart(tables["food_mart"]).collect,
    )
    report = _build_run_report(star, extract_result, check_results, top_foods)
    after_step("tests")
    warehouse["runs"].append(
        literal_dataframe(spark, [asdict(report)], REPORT_SCHEMA),
        batch=extract_result.number,
        raw_version=raw_table.version().number,
        years=calendar.years,
    )
    log.log(logging.INFO if report.passed else logging.WARNING, "Finished: %s", report)
    return report


def _get_or_extract_batch(
    warehouse: Warehouse, input_dir: str, run_time: datetime, vocabulary: Vocabulary
) -> ExtractResult:
    """Extract a new batch, or reuse the first attempt's on retry, even if the watermark moved."""
    spark = warehouse.spark

    def seed_warehouse() -> None:
        warehouse.seed(input_dir, *LOADED_TABLES)

    last_completed_batch = warehouse["runs"].version().notes.get("batch", 0)
    if warehouse["extracted_videos"].version().number > last_completed_batch:
        seed_warehouse()
        pending_extract = read_latest_extract(warehouse)
        log.info("Taking up the unfinished run of %s", pending_extract.run_time)
        if pending_extract.run_time == run_time:
            return pending_extract
        load(pending_extract.batch, warehouse, pending_extract.run_time)

    raw_table = warehouse["raw_videos"]
    watermark_source = (
        raw_table.read_maximum()
        if raw_table.exists()
        else read_input(spark, input_dir, "raw_videos")
    )

    def extract_new_batch() -> ExtractResult:
        return extract(
            read_landed_responses(spark, input_dir),
            watermark_source,
            warehouse,
            run_time,
            vocabulary,
        )

    return run_in_parallel(spark, extract_new_batch, seed_warehouse)[0]


def _read_new_rows(warehouse: Warehouse, calendar: Calendar) -> DataFrame | None:
    """Return raw rows added since the last completed run, or None if all need reprocessing."""
    last_run_metadata = warehouse["runs"].version().notes
    if last_run_metadata.get("years") != calendar.years:
        return None
    return warehouse["raw_videos"].read_added_since(last_run_metadata["raw_version"])


def _run_data_tests(
    star: StarSchema,
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    extract_result: ExtractResult,
) -> CheckResults:
    """Run the data tests and store the results, along with baseline totals for the next run."""
    results_table = star.warehouse["test_results"]
    last_run_metadata = results_table.version().notes
    check_results = run_incremental_checks(
        star, tables, checks, last_run_metadata.get("totals")
    )
    if last_run_metadata.get("batch") != extract_result.number:
        results_df = check_results.as_table(results_table.spark).withColumn(
            "run_time", timestamp_ntz_literal(star.run_time)
        )
        results_table.append(
            results_df,
            batch=extract_result.number,
            totals=build_totals_metadata(star, check_results),
        )
    return check_results


def _build_run_report(
    star: StarSchema,
    extract_result: ExtractResult,
    check_results: CheckResults,
    top_foods: list[Row],
) -> RunReport:
    for food in top_foods:
        log.info("Top food %d: %s, %d videos, %s g protein, %s kcal", *food)
    return RunReport(
        run_time=star.run_time,
        mark=extract_result.mark,
        **asdict(extract_result.skipped),
        new_videos=extract_result.size,
        total_videos=star.warehouse["raw_videos"].count(),
        total_mentions=star.warehouse["fact_mentions"].count(),
        top_foods=[food.food_name for food in top_foods],
        failed_tests=[str(check) for check in check_results.failed],
        warnings=[str(check) for check in check_results.warned],
        passed=check_results.passed,
    )

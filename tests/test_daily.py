"""End-to-end tests for the daily job: initial run, incremental runs and failure recovery."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from larder.models.calendar import Calendar
from larder.plans.daily import RunReport, run_daily
from larder.plans.drills import compare_fingerprints, fingerprints, stop_run_after
from larder.plans.star_schema import MODELS, StarSchema, read_named_facts
from larder.quality.checks import run_checks
from larder.quality.suite import declared_checks
from larder.session import run_in_parallel
from larder.sources.inputs import read_input
from larder.sources.landing import land_responses
from larder.sources.warehouse import LOADED_TABLES, Warehouse
from tests.compare import collect_rows
from tests.rows import (
    at,
    food,
    make_dataframe,
    make_ledger_row,
    make_response_row,
    result,
    video,
    write_inputs,
)

TONIGHT = at("2026-11-06 02:00")
TOMORROW = at("2026-11-07 02:00")
STEPS = ("extract", "raw_videos", "ledger", "dimensions", "facts", "mart", "tests")
STORED_TABLES = (
    *LOADED_TABLES,
    *MODELS,
    "unreadable_responses",
    "test_results",
    "runs",
)

HISTORICAL_TABLES = {
    "raw_videos": [video("old", "rice,egg", "2026-11-01")],
    "processed_videos": [make_ledger_row("old")],
    "raw_foods": [food(1, "rice")],
}
RESPONSES = [
    make_response_row(
        1, [result("a", "Rice and milk", "2026-11-02T10:00:00Z"), result(None)]
    ),
    make_response_row(
        2, [result("b", "Milk", "2026-11-04T10:00:00Z", channelTitle="Aid Station")]
    ),
    make_response_row(3, "<html>"),
]


@pytest.fixture
def tonight(tmp_path) -> str:
    return write_inputs(
        tmp_path / "tonight", search_responses=RESPONSES, **HISTORICAL_TABLES
    )


@pytest.fixture
def tomorrow(spark, tmp_path) -> str:
    """Write the next run's input, with its responses as files in a landing directory."""
    input_dir = write_inputs(tmp_path / "tomorrow", **HISTORICAL_TABLES)
    results = [result("c", "Milk and pasta", "2026-11-06T10:00:00Z"), result("too old")]
    land_responses(
        make_dataframe(spark, "search_responses", [make_response_row(4, results)]),
        f"{input_dir}/landing",
    )
    return input_dir


def read_mart_rows(warehouse: Warehouse) -> list[tuple]:
    return collect_rows(
        warehouse["food_mart"].read(), "mention_rank", "food_name", "total_mentions"
    )


def test_consecutive_runs_load_incrementally(spark, warehouse, tonight, tomorrow):
    assert run_daily(spark, tonight, warehouse.path, TONIGHT) == RunReport(
        run_time=TONIGHT,
        mark="2026-11-01T00:00:00Z",
        unreadable_responses=1,
        invalid_results=1,
        new_videos=2,
        total_videos=3,
        total_mentions=5,
        top_foods=["milk", "rice", "egg"],
        failed_tests=[],
        warnings=[],
        passed=True,
    )
    initial_facts = set(collect_rows(warehouse["fact_mentions"].read()))

    report = run_daily(spark, tomorrow, warehouse.path, TOMORROW)
    assert (report.mark, report.new_videos, report.passed) == (
        "2026-11-04T10:00:00Z",
        1,
        True,
    )
    assert initial_facts < set(collect_rows(warehouse["fact_mentions"].read()))
    assert read_mart_rows(warehouse) == [
        (1, "milk", 3),
        (2, "rice", 2),
        (3, "egg", 1),
        (4, "pasta", 1),
    ]


def test_restart_after_any_step_matches_uninterrupted_run(spark, tonight, tmp_path):
    def run_and_collect(name: str, stop_steps=()) -> dict[str, list[tuple]]:
        warehouse = Warehouse(spark, tmp_path / name)
        for step in stop_steps:
            stop_run_after(step, warehouse, tonight, TONIGHT)
        run_daily(spark, tonight, warehouse.path, TONIGHT)
        return {table: collect_rows(warehouse[table].read()) for table in STORED_TABLES}

    restarts = [partial(run_and_collect, step, [step]) for step in STEPS]
    baseline, *restarted = run_in_parallel(
        spark, partial(run_and_collect, "unbroken"), *restarts
    )
    assert dict(zip(STEPS, restarted)) == dict.fromkeys(STEPS, baseline)


def test_next_run_completes_interrupted_run_first(spark, warehouse, tonight, tomorrow):
    stop_run_after("raw_videos", warehouse, tonight, TONIGHT)
    run_daily(spark, tomorrow, warehouse.path, TOMORROW)
    loads = collect_rows(warehouse["raw_videos"].read(), "video_id", "loaded_at")
    assert loads[:3] == [("a", TONIGHT), ("b", TONIGHT), ("c", TOMORROW)]
    assert warehouse["processed_videos"].read().count() == len(loads) == 4
    assert read_mart_rows(warehouse)[0] == (1, "milk", 3)


def test_prebuilt_models_do_not_change_mart(spark, warehouse, tonight):
    source_dfs = [
        read_input(spark, tonight, name) for name in ("raw_videos", "raw_foods")
    ]
    StarSchema(warehouse, *source_dfs, at("2026-11-02")).build()
    run_daily(spark, tonight, warehouse.path, TONIGHT)
    assert read_mart_rows(warehouse) == [(1, "milk", 2), (2, "rice", 2), (3, "egg", 1)]


def test_failed_checks_do_not_roll_back_and_pass_with_extended_calendar(
    spark, warehouse, tmp_path
):
    responses = [
        make_response_row(1, [result("new year", "Milk", "2027-01-01T10:00:00Z")])
    ]
    input_dir = write_inputs(
        tmp_path / "input", search_responses=responses, **HISTORICAL_TABLES
    )
    report = run_daily(spark, input_dir, warehouse.path, at("2027-01-02"))
    assert (report.passed, report.failed_tests) == (
        False,
        ["accepted_values(food_mentions.year)"],
    )
    assert (report.total_videos, report.total_mentions) == (2, 2)

    extended_calendar = Calendar(2020, 2027)
    assert run_daily(
        spark, input_dir, warehouse.path, at("2027-01-03"), calendar=extended_calendar
    ).passed
    assert ("new year", 20270101) in collect_rows(
        read_named_facts(warehouse), "video_id", "date_key"
    )


def test_incremental_check_totals_match_full_scan(spark, warehouse, tmp_path):
    history = [video("undated", published=None), video("early", published="2019-05-01")]
    input_dir = write_inputs(
        tmp_path / "input", raw_videos=[*history, *[video("twice")] * 2]
    )
    raw, facts, foods = (
        warehouse[name] for name in ("raw_videos", "fact_mentions", "dim_foods")
    )

    def assert_run_matches_full_scan(run_date: str) -> None:
        run_daily(spark, input_dir, warehouse.path, at(run_date))
        star_schema = StarSchema(
            warehouse, raw.read(), make_dataframe(spark, "raw_foods"), at(run_date)
        )
        full_scan_df = run_checks(star_schema.tables(), declared_checks()).as_table(
            spark
        )
        stored_df = (
            warehouse["test_results"].read().filter(f"date(run_time) = '{run_date}'")
        )
        assert collect_rows(stored_df, *full_scan_df.columns) == collect_rows(
            full_scan_df
        )

    assert_run_matches_full_scan("2026-11-06")
    # Fix one violation, repeat another, and inject new ones, including in the fact table.
    reloads = [
        video(video_id, loaded="2026-11-06")
        for video_id in ("early", "twice", "new", None)
    ]
    raw.append(make_dataframe(spark, "raw_videos", reloads))
    facts.append(facts.read().withColumn("channel_key", lit(-1).cast("bigint")))
    raw.compact()
    assert_run_matches_full_scan("2026-11-07")
    raw.append(make_dataframe(spark, "raw_videos", [video(None, loaded="2026-11-07")]))
    foods.replace(foods.read().withColumn("food_key", col("food_key") + 1))
    assert_run_matches_full_scan("2026-11-08")


def test_single_video_run_does_not_shuffle_historical_rows(
    spark, warehouse, tmp_path, tomorrow
):
    def run_and_count_shuffled_rows(input_dir: str, run_time) -> int:
        sc = spark.sparkContext
        job_group = f"night of {run_time}"
        sc.setJobGroup(job_group, "")
        run_daily(spark, input_dir, warehouse.path, run_time)
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return sum(
            status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )

    history = [video(f"v{n}", "rice,egg") for n in range(20_000)]
    assert (
        run_and_count_shuffled_rows(
            write_inputs(tmp_path / "input", raw_videos=history), TONIGHT
        )
        > 100_000
    )
    assert run_and_count_shuffled_rows(tomorrow, TOMORROW) < 10_000
    assert read_mart_rows(warehouse)[2:] == [(3, "milk", 1), (4, "pasta", 1)]


def test_fingerprints_detect_duplicates_and_swapped_column_values(spark, warehouse):
    def write_and_fingerprint(rows):
        warehouse["pairs"].replace(make_dataframe(spark, "a string, b string", rows))
        return fingerprints(warehouse, ["pairs"])

    first = write_and_fingerprint([("same", "same"), ("x", None)])
    second = write_and_fingerprint([("same", "same"), ("same", "same"), (None, "x")])
    assert collect_rows(compare_fingerprints(first, second, ["pairs"])) == [
        ("pairs", 2, 3, 3)
    ]

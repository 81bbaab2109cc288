"""Data skew tests: use Spark event log metrics to check that no task is overloaded by a hot key.

The jobs run in a separate process and session, configured to reproduce cluster-scale behavior on
small tables: automatic broadcast joins are disabled and partition size thresholds are a few KB.
"""

from __future__ import annotations

import json
import multiprocessing
from collections import Counter, defaultdict
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from datetime import timedelta
from itertools import starmap
from pathlib import Path

import pytest

from larder.catalog import get_named_queries
from larder.session import build_session
from larder.streaming.replay import REPLAY_BATCHES
from tests.rows import (
    at,
    food,
    make_ledger_row,
    make_response_row,
    result,
    make_revision_row,
    video,
    write_inputs,
)

ROWS = 18_000
HOT_ROWS = ROWS // 3
PARTITIONS = 32

QUERIES = (
    "daily_run_twice",
    "daily_load_history",
    "fact_mentions_incremental",
    "fact_late_foods_merge",
    "stream_food_counts",
    "stream_load_quality",
    "nutrition_history",
    "nutrition_upsert",
    "raw_video_quarantine",
    "search_phrase_yield",
    "first_results_per_search",
    "vocabulary_mentions",
    "channel_cohorts",
    "channel_nutrition_profile",
    "channel_top_foods",
    "publishing_rollup",
    "food_pairs",
    "nutrition_as_of_mentions",
    "synonym_restatement",
)

# Exact duplicates are removed before any shuffle, so also run these on a hot key with distinct rows.
VARIED_LOAD_QUERIES = (
    "daily_load_history",
    "fact_mentions",
    "fact_mentions_incremental",
    "stream_star_schema",
    "channel_rename_groups",
)
CASES = [
    *(f"{name}/copies" for name in QUERIES),
    *(f"{name}/loads" for name in VARIED_LOAD_QUERIES),
]

SCALED_DOWN_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.buffer.pageSize": "1m",
    "spark.sql.shuffle.partitions": str(PARTITIONS),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.openCostInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Spark measures partitions in bytes, and so few duplicates would compress to almost nothing.
    "spark.shuffle.compress": "false",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def make_skewed_tables() -> dict[str, list]:
    """Build tables where every third row shares a video, channel, food, FDC id or search phrase."""

    def is_hot(n: int) -> bool:
        return n % 3 == 0

    def make_video(n: int) -> dict:
        if is_hot(n):
            return video("hot", "egg,kale")
        channel = "Hot Channel" if n % 3 == 1 else f"Channel {n}"
        foods = "rice" if n % 3 == 2 else f"food {n % 997}"
        day = f"{2020 + n % 7}-01-{10 + n % 19}"
        return video(f"v{n}", foods, day, day, channel, title=foods)

    def make_response(n: int) -> dict:
        results = [
            result("new hot" if is_hot(k) else f"new {k}") for k in range(n, n + 6)
        ]
        return make_response_row(
            n, results, phrase="hot" if is_hot(n // 6) else f"phrase {n % 60}"
        )

    def make_revision(n: int) -> dict:
        revised_at = at("2024-01-01") + timedelta(minutes=n)
        return make_revision_row(
            n, 0 if is_hot(n) else n, str(revised_at), float(n % 2)
        )

    return {
        "raw_videos": list(map(make_video, range(ROWS))),
        "processed_videos": [
            make_ledger_row(make_video(n)["video_id"]) for n in range(ROWS)
        ],
        "search_responses": list(map(make_response, range(0, ROWS, 6))),
        "raw_foods": [
            food(n, "rice" if is_hot(n) else f"food {n}") for n in range(ROWS)
        ],
        "food_revisions": list(map(make_revision, range(ROWS))),
        "food_terms": [("rice", "rice"), *[(f"food {n}", "other") for n in range(997)]],
    }


def make_skewed_tables_with_varied_loads() -> dict[str, list]:
    """Like `make_skewed_tables`, but vary the hot video's food, timestamp and channel per row."""

    def vary_hot_row(n: int, row: dict) -> dict:
        if row["video_id"] != "hot":
            return row
        loaded_at = at("2024-12-20") + timedelta(minutes=n)
        published_at = loaded_at if n % 4 == 0 else at("2024-01-15")
        return video(
            "hot", f"own food {n}", str(published_at), str(loaded_at), f"Renamed {n}"
        )

    def make_result(n: int) -> dict:
        published_at = f"{at('2026-11-03') + timedelta(seconds=n):%Y-%m-%dT%H:%M:%SZ}"
        return result("new hot" if n % 3 == 0 else f"new {n}", published=published_at)

    tables = make_skewed_tables()
    return tables | {
        "raw_videos": list(starmap(vary_hot_row, enumerate(tables["raw_videos"]))),
        "search_responses": [
            make_response_row(n, list(map(make_result, range(n, n + 6))))
            for n in range(0, ROWS, 6)
        ],
    }


def run_logged(data_dir: Path, log_dir: Path, shared_dir: Path) -> None:
    dir_conf = {
        "spark.eventLog.dir": str(log_dir),
        "spark.checkpoint.dir": str(shared_dir),
    }
    spark = build_session("local[8]", SCALED_DOWN_SPARK_CONF | dir_conf)
    spark.sparkContext.setLogLevel("OFF")

    # Spark cannot split one map task's output, and one would otherwise scan most hot-key facts.
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.minPartitionNum", PARTITIONS)

    def run_case(case: str) -> None:
        spark.sparkContext.setLocalProperty("query", case)
        query_name, dataset = case.split("/")
        session = small_split_session if query_name == "stream_star_schema" else spark
        result_df = get_named_queries()[query_name](session, str(data_dir / dataset))
        result_df.write.format("noop").mode("append").save()

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(run_case, reversed(CASES)))
    spark.stop()


@pytest.fixture(scope="module")
def excess_rows(tmp_path_factory) -> Counter:
    """Return, per query, the most shuffle records a task read above an even split of its stage."""
    data_dir = tmp_path_factory.mktemp("hot")
    write_inputs(data_dir / "copies", **make_skewed_tables())
    write_inputs(data_dir / "loads", **make_skewed_tables_with_varied_loads())
    log_dir = tmp_path_factory.mktemp("events")
    shared_dir = tmp_path_factory.mktemp("shared")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(run_logged, data_dir, log_dir, shared_dir).result()

    case_by_stage = {}
    rows_read_by_stage = defaultdict(list)
    with next(log_dir.glob("local-*")).open() as event_log:
        for event in map(json.loads, event_log):
            if event["Event"] == "SparkListenerStageSubmitted":
                case_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"][
                    "query"
                ]
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                shuffle_metrics = event["Task Metrics"]["Shuffle Read Metrics"]
                rows_read_by_stage[event["Stage ID"]].append(
                    shuffle_metrics["Total Records Read"]
                )

    excess = Counter()
    for stage_id, rows_per_task in rows_read_by_stage.items():
        case = case_by_stage[stage_id]
        excess[case] = max(
            excess[case], max(rows_per_task) - sum(rows_per_task) // PARTITIONS
        )
    return excess


@pytest.mark.parametrize("case", CASES)
def test_task_skew_is_below_half_of_hot_key_rows(excess_rows, case):
    num_batches = REPLAY_BATCHES if case.startswith("stream") else 1
    assert 0 < excess_rows[case] < HOT_ROWS / num_batches / 2

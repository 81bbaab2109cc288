"""Test that streaming results match batch results across micro-batch boundaries and restarts."""

from __future__ import annotations

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from larder.plans.nutrition import init_nutrition_table
from larder.plans.queries import FACT_COLUMNS
from larder.plans.star_schema import read_named_facts
from larder.schedule import RUN_TIME
from larder.sources.inputs import read_input, stream_files
from larder.sources.landing import land_responses, stream_landing_dir
from larder.sources.table import Table
from larder.sources.warehouse import LOADED_TABLES
from larder.streaming import counts, loads, queries, sql
from larder.streaming.replay import split_by_fetch_time, replay_as_stream
from larder.streaming.runner import run_available_now
from tests.compare import assert_matches_sql, sort_rows, collect_rows
from tests.odd_tables import EDGE_CASE_TABLES
from tests.rows import make_arrow_table, make_dataframe, video


@pytest.fixture
def inbox(tmp_path) -> Path:
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


def write_input_batch(input_dir: Path, table_name: str, rows) -> None:
    pq.write_table(
        make_arrow_table(table_name, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def shuffle_and_split_rows(table_name: str) -> list[list]:
    rows = random.Random(5).sample(
        EDGE_CASE_TABLES[table_name], len(EDGE_CASE_TABLES[table_name])
    )
    return [rows[::2], rows[1::2]]


def crash_then_resume(job: Callable[[], int], table: Table, method_name: str) -> None:
    """Fail `job` after it writes to `table` but before the micro-batch commits, then restart it."""
    original_write = getattr(table, method_name)

    def write_then_fail(df):
        original_write(df)
        raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table, method_name, write_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job()
    assert [job(), job()] == [1, 0]


@pytest.mark.parametrize(
    "table, expected",
    [
        ("running_food_counts", sql.STREAM_FOOD_COUNTS),
        ("running_weekly_mentions", sql.STREAM_WEEKLY_MENTIONS),
        ("running_load_quality", sql.STREAM_LOAD_QUALITY),
    ],
    ids=counts.TABLES,
)
def test_counts_recover_from_crash_in_every_batch(
    spark, warehouse, inbox, odd_dir, table, expected
):
    def run_job() -> int:
        return counts.update_running_table(
            table, stream_files(spark, str(inbox), "raw_videos"), warehouse
        )

    for rows in shuffle_and_split_rows("raw_videos"):
        write_input_batch(inbox, "raw_videos", rows)
        crash_then_resume(run_job, warehouse[table], "upsert")
    assert_matches_sql(warehouse[table].read(), expected, odd_dir)


def test_revisions_recover_from_crash_in_every_batch(spark, warehouse, inbox, odd_dir):
    table = init_nutrition_table(warehouse, read_input(spark, odd_dir, "raw_foods"))
    columns = [*table.read().columns, "fiber_g", "revision_id", "revised_at"]
    stream = stream_files(spark, str(inbox), "food_revisions")
    for rows in shuffle_and_split_rows("food_revisions"):
        write_input_batch(inbox, "food_revisions", rows)
        crash_then_resume(
            lambda: loads.maintain_nutrition(stream, warehouse), table, "upsert"
        )
    assert_matches_sql(
        table.read().select(columns), sql.STREAM_NUTRITION_UPSERT, odd_dir
    )


def test_ingest_recovers_from_crash_between_raw_and_ledger_writes(
    spark, warehouse, inbox, odd_dir
):
    raw_table = warehouse.seed(odd_dir, *LOADED_TABLES)["raw_videos"]

    def run_job() -> int:
        return loads.ingest_responses(
            stream_landing_dir(spark, str(inbox)), warehouse, RUN_TIME
        )

    responses = read_input(spark, odd_dir, "search_responses")
    for predicate in ("fetched_at < '2026-11-06'", "fetched_at >= '2026-11-06'"):
        land_responses(responses.filter(predicate), str(inbox))
        crash_then_resume(run_job, raw_table, "append")
    columns = ("video_id", "title", "channel_title", "published_at", "mentioned_foods")
    added_df = raw_table.read_added_since(1).select(*columns)
    assert_matches_sql(added_df, sql.STREAM_INGEST, odd_dir)
    processed_ids = collect_rows(
        warehouse["processed_videos"].read_added_since(1), "video_id"
    )
    assert processed_ids == sorted([*collect_rows(added_df, "video_id"), ("newest",)])


def test_only_newer_records_update_or_delete_existing_facts(spark, warehouse, inbox):
    sources = stream_files(spark, str(inbox), "raw_videos"), make_dataframe(
        spark, "raw_foods"
    )

    def run_job() -> int:
        return loads.maintain_star_schema(*sources, warehouse, RUN_TIME)

    def ingest_and_collect_facts(*rows) -> list[tuple]:
        write_input_batch(inbox, "raw_videos", rows)
        crash_then_resume(run_job, warehouse["fact_mentions"], "upsert")
        return collect_rows(
            read_named_facts(warehouse), "food_name", "video_title", "food_key"
        )

    (_, _, egg_key), (_, _, rice_key) = ingest_and_collect_facts(
        video("v", "egg,rice", loaded="2024-02-01")
    )
    assert ingest_and_collect_facts(
        video("v", "egg", loaded="2024-04-01", channel=None),
        video("v", "rice", loaded="2024-03-01", title="edited"),
    ) == [("rice", "edited", rice_key)]
    kale_row, rice_row = ingest_and_collect_facts(
        video("v", "egg,rice,kale", loaded="2024-01-20", title="late")
    )
    assert rice_row == ("rice", "edited", rice_key)
    assert kale_row[:2] == ("kale", "late") and kale_row[2] > max(egg_key, rice_key)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_streamed_facts_match_batch_results(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    facts = queries.stream_star_schema(spark, input_dir)
    assert_matches_sql(facts.select(*FACT_COLUMNS), sql.FACTS_WITHOUT_KEYS, input_dir)
    for key_columns in (
        ("food_name", "food_key"),
        ("channel_title_normalized", "channel_key"),
    ):
        key_pairs = set(collect_rows(facts, *key_columns))
        assert (
            len(key_pairs)
            == len(dict(key_pairs))
            == len({key for _, key in key_pairs} - {None})
        )


def test_replay_delivers_each_row_exactly_once_across_batches(
    spark, warehouse, odd_dir
):
    received_rows = []
    stream = replay_as_stream(spark, odd_dir, "raw_videos")
    assert (
        run_available_now(
            stream,
            warehouse,
            "copy",
            lambda batch_df: received_rows.extend(collect_rows(batch_df)),
        )
        == 3
    )
    assert sort_rows(received_rows) == collect_rows(
        read_input(spark, odd_dir, "raw_videos")
    )


@pytest.mark.parametrize("configured", [None, "3"])
def test_shuffle_partitions_use_default_parallelism_unless_configured(
    spark, warehouse, inbox, configured
):
    config_key = "spark.sql.shuffle.partitions"
    session = spark.newSession()
    observed_values = []
    session.conf.unset(config_key)
    if configured:
        session.conf.set(config_key, configured)
    write_input_batch(inbox, "raw_videos", [video("v")])
    stream = stream_files(session, str(inbox), "raw_videos")

    def record_shuffle_partitions(batch_df) -> None:
        observed_values.append(batch_df.sparkSession.conf.get(config_key))

    run_available_now(stream, warehouse, "settings", record_shuffle_partitions)
    assert observed_values == [configured or str(spark.sparkContext.defaultParallelism)]
    assert session.conf.get(config_key, None) == configured


def test_responses_are_replayed_in_fetch_order(spark, sample_dir):
    responses = read_input(spark, sample_dir, "search_responses")
    batches = [
        collect_rows(batch_df, "fetched_at")
        for batch_df in split_by_fetch_time(responses)
    ]
    assert len(batches) == 3 and all(batches)
    assert sum(batches, []) == collect_rows(responses, "fetched_at")

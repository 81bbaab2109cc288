"""Tests for the tables and metrics that extract and load produce, beyond the query results."""

from __future__ import annotations

import hashlib
import json
import random

import pytest

from larder.ingest import queries, sql
from larder.ingest.audits import next_requests
from larder.ingest.extract import Skipped, extract, read_latest_extract, take_in
from larder.ingest.load import load, repair_ledger
from larder.ingest.responses import flatten_results, parse_responses
from larder.sources.landing import land_responses, read_landing_dir
from larder.vocabulary import Vocabulary
from tests.compare import assert_matches_sql, collect_rows
from tests.odd_tables import SEARCH_RESPONSES
from tests.rows import (
    at,
    make_dataframe,
    make_ledger_row,
    make_response_row,
    result,
    video,
    write_inputs,
)

RUN_TIME = at("2026-11-10 02:00")


@pytest.fixture
def extracted(spark, warehouse):
    """Provide a function that seeds the raw table and ledger, then extracts from `results`."""

    def run_extract(results, videos=(), ledger=(), **options):
        warehouse["raw_videos"].replace(make_dataframe(spark, "raw_videos", videos))
        warehouse["processed_videos"].replace(
            make_dataframe(spark, "processed_videos", ledger)
        )
        responses_df = make_dataframe(
            spark, "search_responses", [make_response_row(1, results)] * 2
        )
        return extract(
            responses_df, warehouse["raw_videos"].read(), warehouse, RUN_TIME, **options
        )

    return run_extract


def test_landing_round_trip_preserves_responses(spark, tmp_path):
    edge_case_row = make_response_row(99, "a\nb\r\n\x00", "2026-03-08 02:30:00.000001")
    responses_df = make_dataframe(
        spark, "search_responses", [*SEARCH_RESPONSES, edge_case_row]
    )
    land_responses(responses_df, str(tmp_path))
    assert collect_rows(read_landing_dir(spark, str(tmp_path))) == collect_rows(
        responses_df
    )


def test_malformed_bodies_and_lines_are_quarantined_once(spark, warehouse, tmp_path):
    # The first line's body and the entire second line are intentionally malformed.
    lines = [json.dumps({"response_id": 7, "body": "<html>"}), '{"response_id": 8, "bo']
    landing_file = tmp_path / "night.json"
    landing_file.write_text("\n".join(lines * 2))
    for _ in range(2):
        _, skipped = take_in(read_landing_dir(spark, str(landing_file)), warehouse)
        assert skipped == Skipped(unreadable_responses=2, invalid_results=0)
    quarantined = dict(
        collect_rows(warehouse["unreadable_responses"].read(), "body", "response_id")
    )
    assert set(quarantined) == {"<html>", lines[1]} and quarantined["<html>"] == 7
    assert warehouse["unreadable_responses"].read().count() == 2


def test_unexpected_json_field_types_do_not_fail_job(spark):
    bodies = [
        [result("a"), 17],
        [{"id": "a", "snippet": []}],
        '{"items": "none"}',
        [result("b")],
    ]
    responses_df = make_dataframe(
        spark,
        "search_responses",
        [make_response_row(*pair) for pair in enumerate(bodies)],
    )
    parsed_df = parse_responses(responses_df)
    assert collect_rows(parsed_df, "is_readable") == [(True,)] * len(bodies)
    assert ("b",) in collect_rows(
        flatten_results(parsed_df).filter("is_valid"), "video_id"
    )


def test_first_run_uses_one_week_lookback(extracted):
    boundary_results = [result("in", published="2026-11-03T02:00:00Z"), result(None)]
    extraction = extracted(
        [*boundary_results, result("out", published="2026-11-03T01:59:59Z")]
    )
    assert (extraction.mark, extraction.size, extraction.skipped) == (
        "2026-11-03T02:00:00Z",
        1,
        Skipped(0, 1),
    )
    assert collect_rows(extraction.batch, "video_id", "url") == [
        ("in", "https://video.example/watch?v=in")
    ]


def test_batch_can_be_recovered_from_warehouse(extracted, warehouse):
    extraction = extracted(
        [result("a", "Tofu"), result("b")], vocabulary=Vocabulary(["tofu"])
    )
    recovered = read_latest_extract(warehouse)
    assert (recovered.number, recovered.size, recovered.run_time, recovered.mark) == (
        1,
        1,
        RUN_TIME,
        extraction.mark,
    )
    assert collect_rows(recovered.batch, "video_id", "mentioned_foods") == [
        ("a", "tofu")
    ]


def test_load_deduplicates_against_ledger_and_raw_table(extracted, warehouse):
    results = [result("new"), result("stored"), result("failed")]
    extraction = extracted(
        results, [video("stored")] * 2, [make_ledger_row("failed", "FAILED")]
    )
    assert [load(extraction.batch, warehouse, RUN_TIME) for _ in range(2)] == [1, 0]
    assert collect_rows(warehouse["raw_videos"].read(), "video_id", "loaded_at") == [
        ("new", RUN_TIME),
        *[("stored", at("2024-06-01"))] * 2,
    ]
    expected_ledger = [("failed", "FAILED"), ("new", "SUCCESS"), ("stored", "SUCCESS")]
    assert collect_rows(warehouse["processed_videos"].read()) == expected_ledger


def test_empty_batch_writes_no_files(extracted, warehouse, tmp_path):
    extraction = extracted([result("a", "Shoes")])
    files_before = set(tmp_path.rglob("*"))
    assert load(extraction.batch, warehouse, RUN_TIME) == 0
    assert set(tmp_path.rglob("*")) == files_before


def test_repair_ledger_adds_missing_rows_once_and_preserves_existing_rows(
    spark, warehouse
):
    ledger = warehouse["processed_videos"]
    ledger.replace(
        make_dataframe(spark, "processed_videos", [make_ledger_row("stray", "FAILED")])
    )
    for _ in range(2):
        repair_ledger(make_dataframe(spark, "raw_videos", [video("a")] * 2), warehouse)
    assert collect_rows(ledger.read()) == [("a", "SUCCESS"), ("stray", "FAILED")]


def test_next_requests_resume_from_per_phrase_watermark(spark):
    def build_requests(rows, previous_requests_df=None):
        responses_df = make_dataframe(spark, "search_responses", rows)
        vocabulary = Vocabulary(search_phrases=["brand new", "working"])
        return next_requests(
            responses_df, at("2026-11-05"), vocabulary, previous_requests_df
        )

    error_body = '{"error": {"code": 403}}'
    first_batch = [
        make_response_row(1, [], "2026-11-01", "failing"),
        make_response_row(2, "", "2026-11-01", "never"),
    ]
    second_batch = [
        make_response_row(3, error_body, "2026-11-06", "failing"),
        make_response_row(4, error_body, "2026-11-06", "never"),
        make_response_row(5, [result("a")], "2026-11-06", "working"),
    ]
    for requests_df in (
        build_requests(first_batch + second_batch),
        build_requests(second_batch, build_requests(first_batch)),
    ):
        assert collect_rows(requests_df, "search_phrase", "published_after") == [
            ("brand new", "2026-11-05T00:00:00Z"),
            ("failing", "2026-11-01T00:00:00Z"),
            ("never", "2026-10-25T00:00:00Z"),
            ("working", "2026-11-05T00:00:00Z"),
        ]


def test_body_with_content_outside_json_object_is_unreadable(spark):
    # These bodies are crafted to spoof or close the JSON wrapper that the parser adds.
    valid_body = json.dumps({"items": [result("a")]})
    sentinel = json.dumps({"error": hashlib.md5(valid_body.encode()).hexdigest()})
    bodies = [
        f'{valid_body},{{"error":"end of body"}}',
        f"{valid_body},{sentinel}",
        f"{valid_body},{sentinel}]}}",
        f'{{}}],"bodies":[{sentinel},{valid_body}',
        f'{valid_body}],"other":[{{}}',
        f"{valid_body},{valid_body}",
        None,
    ]
    responses_df = make_dataframe(
        spark,
        "search_responses",
        [make_response_row(*pair) for pair in enumerate(bodies)],
    )
    assert (
        collect_rows(parse_responses(responses_df), "is_readable", "results")
        == [(False, None)] * 7
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_multi_day_load_matches_sequential_daily_loads(spark, tmp_path, seed):
    """A few videos recur with new timestamps, so each run's watermark depends on the previous run."""
    rng = random.Random(seed)

    def make_random_result(day: int) -> dict:
        published_at = (
            f"2026-11-{day + rng.randint(-3, 3)}T{rng.randint(10, 12)}:00:00Z"
        )
        return result(f"v{rng.randrange(25)}", published=published_at)

    days = [rng.randint(13, 27) for _ in range(30)]
    responses = [
        make_response_row(
            response_id, [make_random_result(day) for _ in range(3)], f"2026-11-{day}"
        )
        for response_id, day in enumerate(days)
    ]
    input_dir = write_inputs(
        tmp_path, search_responses=responses, processed_videos=[make_ledger_row("v3")]
    )
    assert_matches_sql(
        queries.daily_load_history(spark, input_dir), sql.DAILY_LOAD_HISTORY, input_dir
    )

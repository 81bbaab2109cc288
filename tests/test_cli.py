"""CLI tests, run in-process with the test Spark session."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pytest

from larder.catalog import get_named_queries
from larder.cli import EXIT_DATA_TESTS_FAILED, main
from larder.insights import sql
from larder.plans.reports import REPORTS
from larder.vocabulary import SEARCH_PHRASES
from tests.compare import assert_matches_sql, collect_rows
from tests.rows import (
    food,
    make_dataframe,
    make_response_row,
    result,
    make_revision_row,
    video,
    write_inputs,
)


@pytest.fixture
def larder(warehouse, tmp_path, capsys):
    """Provide a function that runs a command on small, valid input and returns (exit code, stdout)."""
    input_dir = write_inputs(
        tmp_path / "input",
        raw_videos=[video("old", title="Tofu")],
        search_responses=[make_response_row(1, [result("new")])],
        raw_foods=[food(1, "rice")],
        food_revisions=[make_revision_row(1, 1, "2024-01-01", 7.0)],
    )

    def run_command(command: str, *extra_args: str) -> tuple[int, str]:
        path_args = ["--input", input_dir, "--warehouse", warehouse.path]
        exit_code = main(
            [command, *path_args, "--run-time", "2026-11-06T03:00+01:00", *extra_args]
        )
        return exit_code, capsys.readouterr().out

    return run_command


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory) -> list[str]:
    """Build a warehouse from the edge-case tables and return its CLI path arguments."""
    path_args = [
        "--input",
        odd_dir,
        "--warehouse",
        str(tmp_path_factory.mktemp("built")),
    ]
    assert main(["build", *path_args]) == 0
    return path_args


def test_daily_run_prints_report_and_refreshes_sources(larder):
    assert larder("check-freshness")[0] == EXIT_DATA_TESTS_FAILED
    exit_code, output = larder("daily-run")
    report = json.loads(output)
    assert (exit_code, report["run_time"], report["total_videos"]) == (
        0,
        "2026-11-06 02:00:00",
        2,
    )
    assert larder("check-freshness")[0] == 0


def test_failed_data_tests_return_dedicated_exit_code(built, capsys):
    assert main(["check", *built]) == EXIT_DATA_TESTS_FAILED
    assert "unique(raw_videos.video_id): 6" in capsys.readouterr().out


def test_custom_tests_fail_run_only_at_error_severity(larder, tmp_path):
    def write_test_config(**overrides: str) -> str:
        test = {"name": "logged", "table": "raw_videos", "test": "relationships"}
        test |= {"column": "video_id", "to": "processed_videos", **overrides}
        (tmp_path / "tests.json").write_text(json.dumps([test]))
        return str(tmp_path / "tests.json")

    exit_code, output = larder(
        "daily-run", "--tests", write_test_config(severity="warn")
    )
    assert (exit_code, json.loads(output)["warnings"]) == (0, ["logged"])
    exit_code, output = larder(
        "check", "--tests", write_test_config(field="processing_status")
    )
    assert (exit_code, output.strip()) == (
        EXIT_DATA_TESTS_FAILED,
        "1 of 59 data tests failed; logged: 2",
    )


def test_sql_views_work_on_empty_warehouse_and_reflect_new_loads(larder):
    statement = "SELECT count(*) FROM food_mentions JOIN stage_videos USING (video_id)"
    assert "|1 " in larder("sql", statement)[1]
    larder("load-nights")
    assert "|2 " in larder("sql", statement)[1]


def test_requests_are_stored_for_configured_and_used_phrases(larder, warehouse):
    assert [larder("next-requests")[0] for _ in range(2)] == [0, 0]
    phrases = collect_rows(warehouse["search_requests"].read(), "search_phrase")
    assert phrases == sorted((phrase,) for phrase in (*SEARCH_PHRASES, "race food"))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_from_stored_models_match_sql_on_raw_videos(
    spark, built, odd_dir, tmp_path, name
):
    output_dir = str(tmp_path / "report")
    assert main(["report", name, *built, "--output", output_dir]) == 0
    assert_matches_sql(
        spark.read.parquet(output_dir), getattr(sql, name.upper()), odd_dir
    )


def test_revisions_propagate_to_mart_and_persist_after_rebuild(
    larder, warehouse, capsys
):
    larder("build")
    assert json.loads(larder("revise-nutrition")[1])["dim_foods"] == 1
    assert "|7.0" in larder("sql", "SELECT usda_protein_g FROM food_mart")[1]
    larder("build")
    assert collect_rows(warehouse["food_mart"].read(), "usda_protein_g") == [(7.0,)]
    assert main(["compact", "dim_foods", "--warehouse", warehouse.path]) == 0
    assert (
        capsys.readouterr().out.split() == warehouse["dim_foods"].unused_folders() != []
    )


def test_maintenance_commands_update_stored_tables(larder, warehouse, tmp_path):
    vocabulary_path = tmp_path / "words.json"
    vocabulary_path.write_text(json.dumps({"keywords": ["rice", "tofu"]}))
    larder("load-nights")
    larder("repair-ledger")
    larder("backfill-keywords", "--vocabulary", str(vocabulary_path))
    video_foods = collect_rows(
        warehouse["raw_videos"].read(), "video_id", "mentioned_foods"
    )
    assert video_foods == [("new", "rice"), ("old", "rice,tofu")]
    assert collect_rows(warehouse["processed_videos"].read(), "video_id") == [
        ("new",),
        ("old",),
    ]


def test_quarantine_counts_rows_by_reason(built, capsys):
    assert main(["quarantine", *built]) == 0
    assert "missing_channel,year_out_of_range" in capsys.readouterr().out


def test_trained_model_is_reused_without_labels(spark, odd_dir, tmp_path, capsys):
    unlabelled_dir = write_inputs(
        tmp_path / "input", raw_foods=[food(1, "PROTEIN BAR", 30.0, 38.0)]
    )
    for input_dir in (odd_dir, unlabelled_dir):
        assert (
            main(
                [
                    "classify-foods",
                    "--input",
                    input_dir,
                    "--model",
                    str(tmp_path / "model"),
                ]
            )
            == 0
        )
        assert "sports_nutrition" in capsys.readouterr().out


def test_stream_processes_only_new_files(spark, larder, warehouse, tmp_path):
    source_dir = str(tmp_path / "inbox")
    for video_id in "ab":
        make_dataframe(spark, "raw_videos", [video(video_id)]).write.mode(
            "append"
        ).parquet(source_dir)
        larder("stream", "running_load_quality", "--source", source_dir)
    assert collect_rows(
        warehouse["running_load_quality"].read(), "row_count", "passed"
    ) == [(2, True)]


def test_named_queries_are_listed_and_run(spark, odd_dir, capsys):
    assert main(["list-queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(get_named_queries())
    assert main(["query", "top_foods", "--input", odd_dir]) == 0
    assert "rice" in capsys.readouterr().out


def test_documented_queries_match_catalog():
    markdown = (Path(__file__).parent.parent / "QUERIES.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)`", markdown, re.MULTILINE) == list(
        get_named_queries()
    )


def test_invalid_argument_prints_error_message(larder, capsys):
    with pytest.raises(SystemExit):
        larder("build", "--calendar", "2026-2020")
    assert "cannot end before it starts" in capsys.readouterr().err

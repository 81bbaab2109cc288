"""Test the physical plan properties that determine whether jobs scale."""

from __future__ import annotations

import re

import pytest

from larder.catalog import get_named_queries
from larder.models.facts import build_named_facts
from larder.sources.inputs import read_input, read_repartitioned

QUERIES = get_named_queries()


@pytest.fixture
def explained(capsys):
    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, sample_dir, explained):
    return lambda name: explained(QUERIES[name](spark, sample_dir))


def steps(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_facts_are_deduplicated_before_single_shuffle(spark, sample_dir, explained):
    operators = steps(
        explained(build_named_facts(read_input(spark, sample_dir, "raw_videos")))
    )
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_staging_has_no_shuffle_and_pushes_down_filters(plan_of):
    plan = plan_of("stage_videos")
    assert "Exchange" not in steps(plan)
    assert "PushedFilters: [IsNotNull(title), IsNotNull(published_at)]" in plan


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("food_mentions", 1),
        ("approx_food_reach", 1),
        ("macronutrient_mentions", 2),
        ("top_real_foods", 2),
        ("food_trend_by_year", 2),
        ("fastest_growing_foods", 2),
        ("top_channels", 3),
        ("rolling_food_mentions", 3),
        ("publishing_rollup", 4),
    ],
)
def test_reports_scan_once_prune_columns_and_avoid_python_udfs(plan_of, name, shuffles):
    plan = plan_of(name)
    (read_schema,) = re.findall("ReadSchema: .*", plan)
    assert "description" not in read_schema and "url" not in read_schema
    assert steps(plan).count("Exchange") == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["keyword_hits", "response_audit", "first_results_per_search"]
)
def test_each_json_body_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_only_small_tables_are_repartitioned(spark, large_dir, explained, monkeypatch):
    assert "Exchange" in steps(
        explained(read_repartitioned(spark, large_dir, "raw_videos"))
    )
    monkeypatch.setattr("larder.sources.inputs.ROW_GROUP_BYTES", 2 * 1024 * 1024)
    assert "Exchange" not in steps(
        explained(read_repartitioned(spark, large_dir, "raw_videos"))
    )


def test_fact_range_read_prunes_partitions_and_row_groups(plan_of):
    plan = plan_of("fact_clustered_read")
    assert re.search(r"PartitionFilters: .*published_year#\d+ >= 2025", plan)
    assert (
        "GreaterThanOrEqual(date_key,20250401), LessThanOrEqual(date_key,20250630)"
        in plan
    )


@pytest.mark.parametrize(
    "name", ["fact_mentions", "channel_nutrition_profile", "food_pairs"]
)
def test_unbounded_tables_respect_broadcast_threshold(plan_of, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "BroadcastExchange" not in steps(plan_of(name))

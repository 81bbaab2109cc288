"""Test data quality checks and quarantining of invalid rows."""

from __future__ import annotations

from collections import Counter

import pytest

from larder.quality.checks import (
    DataTestsFailed,
    accepted_values,
    expression_is_true,
    not_null,
    find_failing_values,
    relationship,
    run_checks,
    unique,
)
from larder.quality.configured import parse_check
from larder.quality.sources import quarantine
from larder.quality.suite import declared_checks
from larder.sources.inputs import read_input
from tests.compare import sort_rows, collect_rows
from tests.rows import make_dataframe

CHECKS = [
    *not_null("meals", "id"),
    *unique("meals", "id"),
    accepted_values("meals", "kind", ["snack", "runner's \\ lunch"]),
    relationship("meals", "id", "menu"),
    expression_is_true("meals", "low", "<= id"),
    *not_null("menu", "kind"),
]


@pytest.fixture
def tables(spark):
    meals = [
        *[(1, "snack", 0)] * 3,
        *[(2, "feast", 3)] * 2,
        (3, "runner's \\ lunch", None),
        *[(None, None, 9)] * 4,
    ]
    menu = [(1, "snack"), (1, "snack"), (None, "snack"), (7, "unused")]
    return {
        "meals": make_dataframe(spark, "id int, kind string, low int", meals),
        "menu": make_dataframe(spark, "id bigint, kind string", menu),
    }


def test_all_checks_run_and_nulls_fail_only_not_null(tables):
    results = run_checks(tables, CHECKS)
    assert {str(check): count for check, count in results.failures.items()} == {
        "not_null(meals.id)": 4,
        "unique(meals.id)": 2,
        "accepted_values(meals.kind)": 2,
        "relationships(meals.id)": 3,
        "expression_is_true(meals.low)": 2,
        "not_null(menu.kind)": 0,
    }
    with pytest.raises(DataTestsFailed, match="5 of 6"):
        results.raise_if_failed()


def test_clean_data_passes(tables):
    results = run_checks(tables, not_null("menu", "kind"))
    assert results.passed
    results.raise_if_failed()


def test_failing_values_are_listed_with_row_counts(tables):
    failures_df = find_failing_values(tables, CHECKS)
    assert collect_rows(failures_df, "check_name", "offending_value", "row_count") == [
        ("accepted_values", "feast", 2),
        ("expression_is_true", "3", 2),
        ("not_null", None, 4),
        ("relationships", "2", 2),
        ("relationships", "3", 1),
        ("unique", "1", 3),
        ("unique", "2", 2),
    ]


def test_parent_field_name_can_differ_and_warnings_do_not_fail_run(tables):
    common_config = {"table": "meals", "severity": "warn"}
    check_configs = [
        {
            "name": "known",
            "test": "relationships",
            "column": "low",
            "to": "meals",
            "field": "id",
        },
        {
            "name": "ordered",
            "test": "expression_is_true",
            "expression": "low < id OR kind = 'x'",
        },
    ]
    results = run_checks(
        tables, [parse_check(config | common_config) for config in check_configs]
    )
    assert list(results.failures.values()) == [7, 2]
    assert results.passed and list(map(str, results.warned)) == ["known", "ordered"]


@pytest.mark.parametrize(
    "fault", [{"name": ""}, {"severity": "fatal"}, {"test": "sorted"}, {"colum": "id"}]
)
def test_invalid_check_config_is_rejected(fault):
    with pytest.raises(ValueError):
        parse_check(
            {"name": "once", "table": "meals", "test": "unique", "column": "id"} | fault
        )


def test_declared_suite_covers_every_source_and_model():
    checks = declared_checks()
    assert len(set(map(str, checks))) == 58
    assert Counter(check.name for check in checks) == {
        "not_null": 38,
        "unique": 10,
        "accepted_values": 5,
        "relationships": 3,
        "expression_is_true": 2,
    }
    assert Counter(check.table for check in checks) == {
        "raw_videos": 3,
        "raw_foods": 2,
        "dim_date": 2,
        "food_mentions": 8,
        "dim_channels": 7,
        "dim_foods": 14,
        "fact_mentions": 12,
        "food_mart": 10,
    }


def test_union_of_valid_and_quarantined_rows_equals_input(spark, warehouse, odd_dir):
    raw_videos_df = read_input(spark, odd_dir, "raw_videos")
    valid_df, quarantined_df = quarantine(raw_videos_df, warehouse)
    assert sort_rows(
        collect_rows(valid_df) + collect_rows(quarantined_df.drop("reasons"))
    ) == collect_rows(raw_videos_df)
    raw_checks = [check for check in declared_checks() if check.table == "raw_videos"]
    assert (
        not valid_df.isEmpty()
        and run_checks({"raw_videos": valid_df}, raw_checks).passed
    )

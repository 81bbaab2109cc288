"""Test reports against hand-calculated results, focusing on boundary cases."""

from __future__ import annotations

from datetime import date

import pytest

from larder.insights import queries
from larder.quality.queries import incremental_drift, stale_dimension_orphans
from tests.compare import collect_rows
from tests.rows import food, video, write_inputs


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, videos, foods=()) -> list[tuple]:
        return collect_rows(
            query(spark, write_inputs(tmp_path, raw_videos=videos, raw_foods=foods))
        )

    return run_report


def make_videos_per_food(
    counts: dict[str, int], published: str = "2024-01-15"
) -> list[dict]:
    """Build the given number of video rows for each food."""
    return [
        video(f"{name} {published} {n}", name, published)
        for name, count in counts.items()
        for n in range(count)
    ]


def test_macronutrient_mentions_match_exact_names_and_break_ties_by_name(report):
    videos = make_videos_per_food(
        {"protein": 2, "fat": 2, "carbs": 1, "carb": 2, "protein bar": 9}
    )
    assert report(queries.macronutrient_mentions, videos * 2) == [
        ("carbohydrates", 3, 1),
        ("fat", 2, 2),
        ("protein", 2, 3),
    ]


def test_top_real_foods_breaks_tenth_place_tie_by_name(report):
    videos = make_videos_per_food(
        {"protein": 5, "gels": 2} | dict.fromkeys("kjihgfedcba", 1)
    )
    assert report(queries.top_real_foods, videos) == [
        (1, "energy gel", 2, True),
        *[(rank, name, 1, False) for rank, name in enumerate("abcdefghi", 2)],
    ]


def test_overlooked_foods_mention_and_calorie_thresholds_are_inclusive(report):
    videos = make_videos_per_food(
        {"rice": 40, "turkey": 2, "tuna": 3, "tofu": 1, "water": 1}
    )
    foods = [
        food(1, "turkey", 25.0, calories=200.0),
        food(2, "tuna", 25.0, calories=100.0),
        food(3, "tofu", 25.0, calories=200.5),
        food(4, "water", 0.0, calories=0.0),
        food(5, "Tofu", 25.0, calories=100.0),
    ]
    assert report(queries.overlooked_foods, videos, foods) == [
        ("turkey", 2, 25, 200, 50)
    ]


def test_top_channels_require_three_videos_regardless_of_mention_count(report):
    channel_names = ["Zed", " zed", "ZED", "Abe", "Abe", "Abe", "Two", "Two"]
    foods = ["rice,egg", "rice", "kale", "rice", "rice", "rice", "a,b,c", "d,e"]
    videos = [
        video(f"v{n}", foods[n], channel=name) for n, name in enumerate(channel_names)
    ]
    assert report(queries.top_channels, videos) == [
        (1, "abe", 3, 3, 1),
        (2, "zed", 3, 4, 3),
    ]


def test_channel_top_foods_returns_top_three_with_share_of_all_mentions(report):
    assert report(
        queries.channel_top_foods,
        make_videos_per_food({"d": 1, "c": 1, "b": 2, "a": 4}),
    ) == [
        ("trail notes", 1, "a", 4, 0.5),
        ("trail notes", 2, "b", 2, 0.25),
        ("trail notes", 3, "c", 1, 0.125),
    ]


def test_percent_change_is_null_when_previous_year_has_no_mentions(report):
    counts = {"2019-12-31": 7, "2020-01-01": 2, "2021-12-31": 3, "2023-06-01": 1}
    videos = [
        row
        for day, count in counts.items()
        for row in make_videos_per_food({"rice": count}, day)
    ]
    assert [row[1:] for row in report(queries.food_trend_by_year, videos)] == [
        (2020, 2, None, None),
        (2021, 3, 1, 50),
        (2022, 0, -3, -100),
        (2023, 1, 1, None),
        (2024, 0, -1, -100),
        (2025, 0, 0, None),
        (2026, 0, 0, None),
    ]


def test_growth_is_regression_slope_over_all_seven_years(report):
    videos = make_videos_per_food({"early": 7}, "2020-06-01") + make_videos_per_food(
        {"steady": 7}, "2023-06-01"
    )
    videos += make_videos_per_food({"late": 1}, "2024-06-01") + make_videos_per_food(
        {"late": 2}, "2026-06-01"
    )
    assert report(queries.fastest_growing_foods, videos) == [
        (1, "late", 0.25, 2),
        (2, "steady", 0, 1),
        (3, "early", -0.75, 0),
    ]


def test_protein_myth_does_not_flag_equal_carbohydrate_and_protein(report):
    videos = make_videos_per_food(
        {"bar": 2, "protein shake": 1, "protein": 1, "rice": 1}
    )
    foods = [food(1, "Protein Bar", 30.0, 38.0), food(2, "protein shake", 20.0, 20.0)]
    assert report(queries.protein_myth, videos, foods) == [
        ("protein", 1, False, 0, 0, False),
        ("protein bar", 2, True, 30, 38, True),
        ("protein shake", 1, True, 20, 20, False),
    ]


def test_rolling_window_includes_day_28_and_excludes_day_29(report):
    videos = make_videos_per_food({"rice": 4}, "2024-02-02") + make_videos_per_food(
        {"rice": 2}, "2024-02-29"
    )
    assert report(
        queries.rolling_food_mentions,
        videos + make_videos_per_food({"rice": 1}, "2024-03-01"),
    ) == [
        ("rice", date(2024, 2, 2), 4, 4, 4),
        ("rice", date(2024, 2, 29), 2, 6, 6),
        ("rice", date(2024, 3, 1), 1, 3, 7),
    ]


def test_cohort_retention_counts_distinct_channels_not_videos(report):
    rows = [("A", 2019), ("B", 2019), ("a ", 2021), ("A", 2021), ("C", 2021)]
    videos = [
        video(f"v{n}", None, f"{row[1]}-06-01", channel=row[0])
        for n, row in enumerate(rows)
    ]
    assert report(queries.channel_cohorts, videos) == [
        (2019, 2019, 2, 2, 1),
        (2019, 2021, 1, 2, 0.5),
        (2021, 2021, 1, 1, 1),
    ]


RELOADED_VIDEOS = [
    video("gains", "rice", loaded="2024-12-31 23:59:59"),
    video("gains", "kale", "2024-02-01", loaded="2025-01-01", channel="Renamed"),
    video("loses", "rice", loaded="2024-06-01"),
    video("loses", "rice", loaded="2025-06-01", channel=None),
    video("new", "kale,rice", "2025-05-01", loaded="2025-06-01"),
]


def test_drift_counts_added_foods_and_removed_facts_for_existing_videos(report):
    assert report(incremental_drift, RELOADED_VIDEOS) == [
        ("kale", 1, 2, 1, 0),
        ("rice", 3, 2, 0, 1),
    ]


def test_orphans_are_names_first_loaded_at_or_after_previous_run(report):
    assert report(stale_dimension_orphans, RELOADED_VIDEOS) == [
        ("dim_channels", "renamed", 1, date(2024, 2, 1)),
        ("dim_foods", "kale", 2, date(2024, 2, 1)),
    ]

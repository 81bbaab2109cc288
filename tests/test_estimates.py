"""Tests that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from larder.insights import estimates, queries, sql
from tests.compare import collect_rows, fetch_sql_rows


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_food_reach_is_within_tolerance(spark, folder):
    estimated = collect_rows(queries.approx_food_reach(spark, folder))
    exact = sorted(fetch_sql_rows(sql.EXACT_FOOD_REACH, folder))
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[0] == expected[0] and all(
            map(is_close, actual[1:], expected[1:])
        ), (actual, expected)


def test_approx_reach_rollup_is_within_tolerance(spark, folder):
    estimated = collect_rows(queries.approx_reach_rollup(spark, folder))
    exact = sorted(fetch_sql_rows(sql.EXACT_REACH_ROLLUP, folder))
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:3] == expected[:3] and is_close(actual[3], expected[3]), (
            actual,
            expected,
        )


def test_approx_load_lag_percentiles_are_within_tolerance(spark, folder):
    estimated = collect_rows(queries.approx_load_lag(spark, folder))
    exact = sorted(fetch_sql_rows(sql.EXACT_LOAD_LAGS, folder))
    for actual, (year, lags) in zip(estimated, exact, strict=True):
        assert actual[:4] == (year, len(lags), lags[0], lags[-1])
        for quantile, lag in zip((0.5, 0.9, 0.99), actual[4:], strict=True):
            assert bisect_left(lags, lag) / len(lags) <= quantile + 0.005
            assert bisect_right(lags, lag) / len(lags) >= quantile - 0.005


def assert_heavy_hitter_channels(estimated: list[tuple], exact: dict[str, int]) -> None:
    total = sum(exact.values())
    heavy_hitters = {
        channel for channel, row_count in exact.items() if row_count >= 0.005 * total
    }
    assert heavy_hitters <= {channel for channel, *_ in estimated}
    for channel, row_count, total_rows in estimated:
        assert total_rows == total
        assert abs(row_count - exact[channel]) <= 0.0025 * total <= exact[channel]


def test_approx_heavy_channels_finds_all_heavy_hitters(spark, folder):
    estimated = collect_rows(queries.approx_heavy_channels(spark, folder))
    assert_heavy_hitter_channels(
        estimated, dict(fetch_sql_rows(sql.EXACT_CHANNEL_ROWS, folder))
    )


def test_finds_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    """Ten channels have exactly 0.5% of the rows, ten have 0.2%, and all others have one row."""
    bucket = col("id") % 1000
    channel = when(bucket < 50, -1 - bucket % 10).when(bucket < 70, -11 - bucket % 10)
    title = channel.otherwise(col("id")).cast("string").alias("channel_title")
    videos_df = spark.range(0, 100_000, 1, 13).select(title)
    exact = dict(videos_df.groupBy("channel_title").count().collect())
    assert_heavy_hitter_channels(
        collect_rows(estimates.find_heavy_hitter_channels(videos_df)), exact
    )

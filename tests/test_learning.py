"""Test ML models against holdout data and naive baselines, and with insufficient training data."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path
from statistics import mean, median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, upper, when

from larder.insights.channels import CHANNEL_KEY, food_counts
from larder.learning import queries
from larder.learning.food_classes import classify, score
from larder.learning.forecast import backtest, forecast, monthly_counts
from larder.learning.segments import describe_segments, segment_channels
from larder.learning.sentiment import score_mention_sentiment, aggregate_food_sentiment
from larder.models.facts import build_named_facts
from larder.models.staging import stage_raw_videos
from larder.sources.inputs import read_input
from tests.compare import assert_same_rows, collect_rows
from tests.odd_tables import RAW_FOODS
from tests.rows import food, make_dataframe, video, write_inputs

START_DATE = date(2026, 1, 1)
MONTHLY_SCHEMA = "food_name string, month_start date, videos bigint"
CHANNEL_FOODS_SCHEMA = f"{CHANNEL_KEY} string, food_name string, video_count bigint"


@pytest.fixture(params=["sample_dir", "large_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_classifier_beats_majority_class_baseline_on_holdout(spark, folder):
    labels = dict(collect_rows(read_input(spark, folder, "food_labels")))
    rows = queries.food_class_model(spark, folder).collect()
    holdout = [row for row in rows if row.data_role == "holdout"]
    class_counts = Counter(
        labels[row.fdc_id] for row in rows if row.data_role == "train"
    )
    accuracy = mean(row.predicted_class == labels[row.fdc_id] for row in holdout)
    baseline_accuracy = mean(
        max(class_counts, key=class_counts.get) == labels[row.fdc_id] for row in holdout
    )
    assert accuracy >= baseline_accuracy + 0.25
    assert all(row.fdc_id % 5 == 0 for row in holdout)
    assert all(
        row.predicted_class in class_counts and 0 <= row.confidence <= 1 for row in rows
    )


def test_saved_model_ignores_holdout_labels_case_and_whitespace(
    spark, sample_dir, tmp_path
):
    foods_df, labels_df = [
        read_input(spark, sample_dir, name) for name in ("raw_foods", "food_labels")
    ]
    original = classify(foods_df, labels_df, str(tmp_path / "plain"))
    masked_label = when(col("fdc_id") % 5 == 0, "hidden").otherwise(col("food_class"))
    unnormalized_df = foods_df.withColumn(
        "food_name", concat(lit(" "), upper("food_name"))
    )
    altered = classify(
        unnormalized_df,
        labels_df.withColumn("food_class", masked_label),
        str(tmp_path / "altered"),
    )
    rescored_df = score(foods_df.distinct(), str(tmp_path / "plain"))

    columns = ("fdc_id", "predicted_class")
    assert collect_rows(altered.predictions, *columns) == collect_rows(
        original.predictions, *columns
    )
    assert collect_rows(rescored_df, *columns) == collect_rows(
        original.predictions, *columns
    )
    assert (
        original.accuracy > original.commonest_class_accuracy and altered.accuracy == 0
    )


def test_food_class_model_logs_saved_model_path(spark, odd_dir, caplog):
    with caplog.at_level("INFO", "larder"):
        queries.food_class_model(spark, odd_dir)
    (path,) = [
        record.args[0]
        for record in caplog.records
        if record.msg.startswith("Saved the")
    ]
    assert str(Path(path).parent) == spark.conf.get("spark.checkpoint.dir")
    assert not score(read_input(spark, odd_dir, "raw_foods"), path).isEmpty()


@pytest.mark.parametrize(
    "labels, expected", [([], (None, None)), ([(6, "other")], ("other", 1))]
)
def test_classifier_handles_zero_or_one_label(spark, tmp_path, labels, expected):
    tables = make_dataframe(spark, "raw_foods", RAW_FOODS), make_dataframe(
        spark, "food_labels", labels
    )
    rows = collect_rows(classify(*tables, str(tmp_path / "model")).predictions)
    assert [row[0] for row in rows] == sorted({entry["fdc_id"] for entry in RAW_FOODS})
    assert {row[2:] for row in rows} == {expected}


def test_calorie_estimates_beat_median_baseline_on_holdout(spark, folder):
    rows = queries.calorie_estimates(spark, folder).collect()
    train_median = median(
        row.known_calories for row in rows if row.data_role == "train"
    )
    holdout = [row for row in rows if row.data_role == "holdout"]
    mae = mean(abs(row.estimated_calories - row.known_calories) for row in holdout)
    assert mae <= 0.7 * mean(abs(train_median - row.known_calories) for row in holdout)
    assert all(0 <= row.estimated_calories <= 900 for row in rows)


def test_each_food_name_has_one_data_role_and_calorie_estimate(spark, tmp_path):
    foods = [
        food(5, "Rice", calories=130.0),
        food(6, "rice "),
        food(7, "oats", calories=380.0),
        food(8, "lard", calories=3700.0),
        food(9, " "),
    ]
    input_dir = write_inputs(
        tmp_path, raw_foods=foods, raw_videos=[video("v", "rice,kale")]
    )
    assert collect_rows(queries.calorie_estimates(spark, input_dir)) == [
        ("kale", "unknown", None, 380),
        ("lard", "unknown", None, 380),
        ("oats", "train", 380, 380),
        ("rice", "holdout", 130, 380),
    ]


def test_segmentation_reduces_within_cluster_sum_of_squares(spark, folder):
    segments = dict(
        collect_rows(queries.channel_segments(spark, folder), CHANNEL_KEY, "segment")
    )
    counts = food_counts(
        build_named_facts(read_input(spark, folder, "raw_videos"))
    ).toPandas()
    pivoted = counts.pivot(
        index=CHANNEL_KEY, columns="food_name", values="video_count"
    ).fillna(0)
    pivoted = pivoted[pivoted.sum(axis=1) >= 5]
    shares = pivoted.div(pivoted.sum(axis=1), axis=0)

    def sum_squared_deviations(profiles) -> float:
        return ((profiles - profiles.mean()) ** 2).to_numpy().sum()

    assert set(segments) == set(shares.index) and set(segments.values()) == set(
        range(5)
    )
    assert sum(
        sum_squared_deviations(group) for _, group in shares.groupby(segments)
    ) <= 0.8 * sum_squared_deviations(shares)


def test_segmentation_handles_fewer_distinct_profiles_than_clusters(spark):
    rows = [
        ("a", "egg", 5),
        ("b", "egg", 50),
        ("c", "rice", 6),
        ("c", "kale", 2),
        ("d", "egg", 4),
    ]
    counts_df = make_dataframe(spark, CHANNEL_FOODS_SCHEMA, rows)
    summary_df = describe_segments(segment_channels(counts_df), counts_df).drop(
        "segment"
    )
    assert collect_rows(summary_df) == [
        (1, 1, "rice", 0.75),
        (1, 2, "kale", 0.25),
        (2, 1, "egg", 1),
    ]


def test_niche_foods_can_determine_segments(spark):
    rows = [(f"channel {n}", f"common {k}", 1) for n in range(100) for k in range(64)]
    rows += [(f"channel {n}", f"niche {n % 5}", 60) for n in range(100)]
    counts_df = make_dataframe(spark, CHANNEL_FOODS_SCHEMA, rows)
    summary_df = describe_segments(segment_channels(counts_df), counts_df, foods=1)
    assert_same_rows(
        collect_rows(summary_df, "food_name", "channel_count", "mean_share"),
        [(f"niche {n}", 20, 60 / 124) for n in range(5)],
    )


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    facts_df = build_named_facts(read_input(spark, folder, "raw_videos"))
    counts = Counter(
        {(name, month): n for name, month, n in monthly_counts(facts_df).collect()}
    )
    result = backtest(facts_df, START_DATE)
    rows = result.months.collect()
    assert len(rows) == 6 * len({name for name, month in counts if month < START_DATE})
    assert all(
        actual == counts[name, month] and predicted >= 0
        for name, month, actual, predicted in rows
    )

    error = sum(abs(predicted - actual) for _, _, actual, predicted in rows)
    baseline_error = sum(
        abs(counts[name, month.replace(2025)] - actual)
        for name, month, actual, _ in rows
    )
    assert (result.error, result.year_earlier_error) == (error, baseline_error)
    assert error <= baseline_error


def test_forecast_captures_trend_and_seasonality_without_data_leakage(spark):
    months = [
        date(year, month, 1) for year in (2023, 2024, 2025) for month in range(1, 13)
    ]
    rows = [("growing", month, 100 + 10 * n) for n, month in enumerate(months)]
    rows += [("seasonal", month, 900 if month.month == 4 else 100) for month in months]
    rows += [
        ("gone", date(2020, 1, 1), 50),
        ("gone", START_DATE, 999),
        ("future", START_DATE, 5),
    ]
    forecast_df = forecast(
        make_dataframe(spark, MONTHLY_SCHEMA, rows), START_DATE
    ).withColumn("month", F.month("month_start"))
    predictions = {
        row[:2]: row[2]
        for row in collect_rows(forecast_df, "food_name", "month", "forecast_videos")
    }
    assert [predictions["growing", month] for month in (1, 6)] == pytest.approx(
        [460, 510], abs=1
    )
    assert [predictions["seasonal", month] for month in (3, 4)] == pytest.approx(
        [100, 900], rel=0.01
    )
    assert predictions["gone", 1] == 0 and ("future", 1) not in predictions


def test_sentiment_is_attributed_to_food_in_same_clause(spark):
    # Synthetic text -> expected sentiment for (energy gel, rice).
    expected = {
        "Rice was great but gels gave me cramps.": (-1, 1),
        "Gels are not bad. I don&#39;t recommend rice!": (1, -1),
        "Don't skip rice.\nWith gel, never again.": (-1, 1),
        "Is rice overrated? The price is terrible.": (0, 0),
        "I love rice. Rice ruined my race.": (0, 0),
    }
    videos = [
        video(text, "rice,gel", title="Week 3", description=text) for text in expected
    ]
    scored_df = score_mention_sentiment(
        stage_raw_videos(make_dataframe(spark, "raw_videos", videos * 2))
    )
    assert collect_rows(scored_df, "video_id", "food_name", "sentiment") == sorted(
        (text, name, sentiment)
        for text, sentiments in expected.items()
        for name, sentiment in zip(("energy gel", "rice"), sentiments)
    )
    assert collect_rows(aggregate_food_sentiment(scored_df, prior_videos=1)) == [
        ("energy gel", 5, 1, 2, 2, -0.25),
        ("rice", 5, 2, 1, 2, 0.25),
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.food_class_model,
        queries.calorie_estimates,
        queries.channel_segments,
        queries.mention_forecast,
        queries.food_sentiment,
    ],
)
def test_queries_handle_edge_case_and_empty_inputs(spark, odd_dir, empty_dir, query):
    edge_case_df = query(spark, odd_dir)
    empty_df = query(spark, empty_dir)
    assert edge_case_df.dtypes == empty_df.dtypes
    assert collect_rows(edge_case_df) and not collect_rows(empty_df)

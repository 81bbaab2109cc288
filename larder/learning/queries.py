"""Named queries backed by ML models. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from larder.insights.channels import food_counts
from larder.learning.calories import estimate_calories
from larder.learning.food_classes import classify
from larder.learning.forecast import backtest
from larder.learning.segments import describe_segments, segment_channels
from larder.learning.sentiment import score_mention_sentiment, aggregate_food_sentiment
from larder.models.facts import build_named_facts
from larder.models.staging import explode_mentions, stage_raw_videos
from larder.schedule import FORECAST_START
from larder.scratch import persistent_path, materialize
from larder.sources.inputs import read_input, read_repartitioned

log = logging.getLogger(__name__)


def food_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the food classifier and return the predicted class of every nutrition entry."""
    tables = [
        read_input(spark, data_dir, name) for name in ("raw_foods", "food_labels")
    ]
    return classify(
        *tables, model_dir=persistent_path(spark, "food-class-model")
    ).predictions


def calorie_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calories estimated from the food name alone, with known values where available."""
    mentions = explode_mentions(
        stage_raw_videos(read_input(spark, data_dir, "raw_videos"))
    )
    return estimate_calories(
        mentions, read_input(spark, data_dir, "raw_foods")
    ).estimates


def channel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into five segments by their distribution of food mentions."""
    facts = build_named_facts(read_input(spark, data_dir, "raw_videos"))
    counts = materialize(food_counts(facts), "channel-foods")
    assignments = segment_channels(counts)
    for row in sorted(describe_segments(assignments, counts).collect()):
        log.info("Segment %d, %d channels: food %s is %s, mean share %s", *row)
    return assignments


def mention_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six months of forecast and actual mentions per food and month."""
    return backtest(
        build_named_facts(read_input(spark, data_dir, "raw_videos")), FORECAST_START
    ).months


def food_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive and negative video counts and a net sentiment score for each food."""
    return aggregate_food_sentiment(video_food_sentiment(spark, data_dir))


def video_food_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's sentiment towards each food it lists."""
    return score_mention_sentiment(
        stage_raw_videos(read_repartitioned(spark, data_dir, "raw_videos"))
    )

"""Estimate calories from the food name, for foods missing from the nutrition table.

The model is a ridge regression on the name's word unigrams, bigrams and character 4-grams. The
4-grams let misspellings and plurals share features with the words they resemble.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    lit,
    percentile_approx,
    regexp_extract_all,
    stddev_pop,
    when,
)

from larder.functions.foods import NUTRIENT_LIMITS
from larder.learning.features import data_role, tokenize_name, build_token_hasher
from larder.models.nutrition import deduplicate_entries_by_name
from larder.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

MAX_CALORIES = float(NUTRIENT_LIMITS["calories"])


@dataclass(frozen=True)
class CalorieEstimates:
    """Calorie estimates per food name, with the holdout MAE of the model and a median baseline."""

    estimates: DataFrame
    holdout_rows: int
    error: float | None
    median_guess_error: float | None


def estimate_calories(mentions: DataFrame, raw_foods: DataFrame) -> CalorieEstimates:
    """Fit on the training split and predict calories for every food name in either input."""
    label = col("known_calories")
    train_label = when(col("data_role") == "train", label)
    dataset, train_stats = materialize_with_metrics(
        _build_name_dataset(mentions, raw_foods),
        "food-names",
        examples=count(train_label),
        median=percentile_approx(train_label, 0.5),
        spread=stddev_pop(train_label),
    )
    is_holdout = col("data_role") == "holdout"

    def holdout_mae(prediction: Column) -> Column:
        return avg(when(is_holdout, F.abs(prediction - label)))

    estimates, metrics = materialize_with_metrics(
        _with_estimates(dataset, **train_stats),
        "calorie-estimates",
        holdout_rows=count_if(is_holdout),
        error=holdout_mae(col("estimated_calories")),
        median_guess_error=holdout_mae(lit(train_stats["median"])),
    )
    log.info("Calorie estimates on the holdout names: %s", metrics)
    return CalorieEstimates(estimates, **metrics)


def _build_name_dataset(mentions: DataFrame, raw_foods: DataFrame) -> DataFrame:
    is_plausible = (col("calories") > 0) & (col("calories") <= MAX_CALORIES)
    return (
        deduplicate_entries_by_name(raw_foods)
        .join(mentions.select("food_name").distinct(), "food_name", "full")
        .withColumn("known_calories", when(is_plausible, col("calories")))
        .withColumn("data_role", data_role("known_calories", "unknown"))
        .select("food_name", "data_role", "known_calories")
    )


def _with_estimates(
    dataset: DataFrame, examples: int, median: float | None, spread: float | None
) -> DataFrame:
    if not spread:
        return dataset.withColumn("estimated_calories", lit(median).cast("double"))
    char_ngrams = regexp_extract_all("food_name", lit(r"(?=(\p{L}{4}))"), 1)
    tokenized = dataset.withColumn(
        "tokens", concat(tokenize_name("food_name"), char_ngrams)
    )
    # Spark divides regParam by the label standard deviation and weighs it against the mean loss.
    reg_param = spread * max(2 / examples, 1e-4)
    regression = LinearRegression(
        labelCol="known_calories", regParam=reg_param, standardization=False, maxIter=30
    )
    train = tokenized.filter("data_role = 'train'")
    model = Pipeline(stages=[build_token_hasher(), regression]).fit(train)
    clipped = least(greatest("prediction", lit(0.0)), lit(MAX_CALORIES))
    return model.transform(tokenized).select(
        *dataset.columns, clipped.alias("estimated_calories")
    )

"""Classify nutrition entries as whole food, sports nutrition or other, using manual labels.

The model is a logistic regression on name tokens and binned nutrient values. Binning captures
non-linear effects (e.g. high protein suggests meat, but very high protein suggests sports
nutrition) and gives missing or out-of-range values their own bin, so they do not act as outliers.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    concat,
    concat_ws,
    count_if,
    floor,
    lit,
    sqrt,
    when,
)

from larder.functions.foods import NUTRIENT_LIMITS, nan_to_null
from larder.learning.features import data_role, tokenize_name, build_token_hasher
from larder.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Number of bins across each nutrient's valid range. Bins are narrower near zero.
NUTRIENT_BINS = 10


@dataclass(frozen=True)
class ClassificationResult:
    """The predicted class of every entry, with holdout evaluation metrics."""

    predictions: DataFrame
    holdout_rows: int
    accuracy: float | None
    commonest_class_accuracy: float | None


def classify(
    raw_foods: DataFrame, food_labels: DataFrame, model_dir: str
) -> ClassificationResult:
    """Fit on the training split, save to the new directory `model_dir`, and score all entries."""
    labelled = raw_foods.distinct().join(food_labels, "fdc_id", "left")
    role = data_role("food_class", "unlabelled")
    entries = materialize(labelled.withColumn("data_role", role), "entries")
    train = entries.filter("data_role = 'train'")
    class_counts = dict(train.groupBy("food_class").count().collect())
    classes = sorted(class_counts, key=lambda name: (-class_counts[name], name))
    if not classes:
        log.warning("No entry has a train label; nothing can be predicted")
        null_predictions = [
            "string(NULL) AS predicted_class",
            "double(NULL) AS confidence",
        ]
        return _evaluate_predictions(entries.selectExpr("*", *null_predictions), None)

    # A binary model's training summary references the session, so it cannot be serialized to
    # tasks. The saved model has no summary, and scoring with it also verifies that it reloads.
    _fit(train, classes).save(model_dir)
    log.info("Saved the food class model in %s", model_dir)
    return _evaluate_predictions(score(entries, model_dir), classes[0])


def score(entries: DataFrame, model_dir: str) -> DataFrame:
    """Add `predicted_class` and its probability, `confidence`, using the saved model."""
    confidence = array_max(vector_to_array("probability")).alias("confidence")
    scored = PipelineModel.load(model_dir).transform(_with_tokens(entries))
    return scored.select(*entries.columns, "predicted_class", confidence)


def _fit(train: DataFrame, classes: list[str]) -> PipelineModel:
    label = (array_position(lit(classes), col("food_class")) - 1).alias("label")
    classifier = LogisticRegression(
        family="multinomial", regParam=0.002, standardization=False, maxIter=20
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_class", labels=classes
    )
    examples = _with_tokens(train).select("tokens", label)
    return Pipeline(stages=[build_token_hasher(), classifier, label_decoder]).fit(
        examples
    )


def _with_tokens(entries: DataFrame) -> DataFrame:
    bin_tokens = [
        _nutrient_bin_token(nutrient, limit)
        for nutrient, limit in NUTRIENT_LIMITS.items()
    ]
    nutrient_tokens = array(*bin_tokens, concat(*bin_tokens))
    return entries.withColumn(
        "tokens", concat(tokenize_name("food_name"), nutrient_tokens)
    )


def _nutrient_bin_token(nutrient: str, limit: int) -> Column:
    value = nan_to_null(nutrient)
    bin_index = when(
        value.between(0, limit), floor(NUTRIENT_BINS * sqrt(value / limit))
    )
    return concat_ws("=", lit(nutrient), bin_index)


def _evaluate_predictions(
    scored: DataFrame, majority_class: str | None
) -> ClassificationResult:
    is_holdout = col("data_role") == "holdout"

    def holdout_accuracy(prediction: Column) -> Column:
        return avg(when(is_holdout, (col("food_class") == prediction).cast("int")))

    predictions, metrics = materialize_with_metrics(
        scored.select(
            "fdc_id", "data_role", "predicted_class", "confidence", "food_class"
        ),
        "food-classes",
        holdout_rows=count_if(is_holdout),
        accuracy=holdout_accuracy(col("predicted_class")),
        commonest_class_accuracy=holdout_accuracy(lit(majority_class)),
    )
    log.info("Food classes on the holdout entries: %s", metrics)
    return ClassificationResult(predictions.drop("food_class"), **metrics)

"""Forecast monthly mentions per food from the last three years of history.

The forecast is last year's level plus growth, multiplied by a seasonal factor:

* Growth is the smaller in magnitude of the last two yearly changes, or zero if their signs differ.
  This avoids extrapolating a one-off level shift, such as an expansion of the keyword list.
* The seasonal factor is each calendar month's ratio to the trend. It is shrunk towards 1 and only
  applies where the variation exceeds sampling noise, so rare foods get no seasonal adjustment.
* The point forecast is the Poisson median for that mean, which minimizes absolute error.

All foods are fitted at once, using window functions over twelve rows per food.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    months_between,
    sequence,
    sort_array,
    struct,
    trunc,
    try_divide,
)

from larder.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

HORIZON_MONTHS = 6

# Chi-squared critical value for seasonality across twelve months (11 degrees of freedom, p = 0.05).
CHANCE_DEVIATION = 19.7


@dataclass(frozen=True)
class BacktestResult:
    """Forecasts and actuals, with total absolute error for the model and a seasonal naive baseline."""

    months: DataFrame
    error: float | None
    year_earlier_error: int | None


def monthly_counts(facts: DataFrame) -> DataFrame:
    """Count `videos` per food and month. Months with no videos are omitted."""
    month_start = trunc("published_date", "month").alias("month_start")
    return facts.groupBy("food_name", month_start).agg(count("*").alias("videos"))


def forecast(
    monthly: DataFrame, start: date, horizon_months: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast up to 12 months from `start` for each food mentioned before that date."""
    if start.day != 1 or not 1 <= horizon_months <= 12:
        raise ValueError(
            "A forecast starts on the first of a month and covers 1 to 12 months."
        )
    food_window = Window.partitionBy("food_name")
    total_lag1, total_lag2, total_lag3 = [
        F.sum(f"back_{years}").over(food_window) for years in (1, 2, 3)
    ]
    growth = col("growth")
    midyear_offset = (col("step") - 5.5) / 12
    observed = col("back_1") + col("back_2") + col("back_3")
    expected = (col("three_years") + 3 * growth * midyear_offset) / 12

    seasonal_effect = coalesce(try_divide(observed, expected) - 1, lit(0.0))
    chi_squared = F.sum(seasonal_effect**2 * expected).over(food_window)
    seasonal_weight = 1 - CHANCE_DEVIATION / greatest(
        chi_squared, lit(CHANCE_DEVIATION)
    )
    mean = (
        (col("level") + growth * (1 + midyear_offset))
        / 12
        * (1 + seasonal_weight * seasonal_effect)
    )
    return (
        _compute_seasonal_lags(monthly, start)
        .withColumns(
            {
                "level": total_lag1,
                "three_years": total_lag1 + total_lag2 + total_lag3,
                "growth": _median(
                    total_lag1 - total_lag2, total_lag2 - total_lag3, lit(0)
                ),
            }
        )
        .withColumn(
            "forecast_videos", floor(greatest(mean, lit(0.0)) + 1 / 3).cast("double")
        )
        .filter(col("step") < horizon_months)
        .select(
            "food_name",
            add_months(lit(start), "step").alias("month_start"),
            "forecast_videos",
            col("back_1").alias("year_earlier_videos"),
        )
    )


def _compute_seasonal_lags(monthly: DataFrame, start: date) -> DataFrame:
    """Return counts lagged by 1, 2 and 3 years per food and `step` (0 to 11 months from `start`)."""
    offset = months_between("month_start", lit(start)).cast("int")
    counts = map_from_entries(collect_list(struct(offset, "videos"))).alias("counts")
    lag_columns = {
        f"back_{years}": coalesce(col("counts")[col("step") - 12 * years], lit(0))
        for years in (1, 2, 3)
    }
    return (
        monthly.filter(col("month_start") < start)
        .groupBy("food_name")
        .agg(counts)
        .withColumn("step", explode(sequence(lit(0), lit(11))))
        .withColumns(lag_columns)
        .drop("counts")
    )


def _median(first: Column, second: Column, third: Column) -> Column:
    return sort_array(array(first, second, third))[1]


def backtest(
    facts: DataFrame, start: date, horizon_months: int = HORIZON_MONTHS
) -> BacktestResult:
    """Forecast using only facts before `start` and evaluate against actuals from `start` onward."""
    monthly = materialize(monthly_counts(facts), "monthly-counts")
    with_actuals = (
        forecast(monthly, start, horizon_months)
        .join(
            monthly.filter(col("month_start") >= start),
            ["food_name", "month_start"],
            "left",
        )
        .withColumn("actual_videos", coalesce("videos", lit(0)))
    )
    materialized, errors = materialize_with_metrics(
        with_actuals,
        "forecast",
        error=F.sum(F.abs(col("forecast_videos") - col("actual_videos"))),
        year_earlier_error=F.sum(
            F.abs(col("year_earlier_videos") - col("actual_videos"))
        ),
    )
    log.info("Summed absolute errors of the forecast from %s: %s", start, errors)
    results = materialized.select(
        "food_name", "month_start", "actual_videos", "forecast_videos"
    )
    return BacktestResult(results, **errors)

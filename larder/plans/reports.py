"""Standard reports, computed from the warehouse models instead of from raw videos."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from larder.insights import channels, foods, trends
from larder.plans.star_schema import StarSchema, read_named_facts

# Each report takes the facts, joined to their dimension names, and the source star schema.
REPORTS: dict[str, Callable[[DataFrame, StarSchema], DataFrame]] = {
    "top_foods": lambda _, star: foods.get_top_foods_from_mart(
        star.warehouse["food_mart"].read()
    ),
    "macronutrient_mentions": lambda facts, star: foods.rank_macronutrients(
        facts, star.vocabulary
    ),
    "top_real_foods": lambda facts, star: foods.rank_non_macronutrient_foods(
        facts, vocabulary=star.vocabulary
    ),
    "overlooked_foods": lambda facts, star: foods.find_overlooked_protein_foods(
        facts, _read_nutrition_entries(star)
    ),
    "protein_myth": lambda facts, star: foods.find_protein_named_foods(
        facts, _read_nutrition_entries(star)
    ),
    "top_channels": lambda facts, _: channels.get_most_active_channels(facts),
    "channel_top_foods": lambda facts, _: channels.get_top_foods_per_channel(facts),
    "food_trend_by_year": lambda facts, star: trends.compute_yearly_trend(
        facts, star.calendar
    ),
    "fastest_growing_foods": lambda facts, star: trends.get_fastest_growing_foods(
        facts, calendar=star.calendar
    ),
    "rolling_food_mentions": lambda facts, _: trends.compute_rolling_totals(facts),
    "category_share_by_month": lambda facts, star: trends.compute_category_shares(
        facts, star.vocabulary
    ),
    "publishing_rollup": lambda facts, star: trends.compute_period_totals(
        facts, star.calendar
    ),
}


def build_warehouse_report(name: str, star: StarSchema) -> DataFrame:
    """Build the report `name`, with the same columns as the corresponding named query."""
    return REPORTS[name](read_named_facts(star.warehouse), star)


def _read_nutrition_entries(star: StarSchema) -> DataFrame:
    """Read nutrition entries from the food dimension, which already has revisions applied."""
    dim_foods = star.warehouse["dim_foods"].read()
    return dim_foods.withColumnRenamed("usda_fdc_id", "fdc_id").filter(
        "fdc_id is not null"
    )

"""Reports on food mention counts and how they compare with nutritional content.

The inputs are named facts, built from raw videos or read from the warehouse. Each report first
aggregates to one row per food, so skew (such as one food with a third of all facts) adds no cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from larder.functions.foods import CALORIES_PER_GRAM, calorie_pct
from larder.models.mart import food_rank_order, usda_columns
from larder.models.nutrition import with_nutrition
from larder.operators.ranking import global_top_k
from larder.scratch import materialize_with_metrics
from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary

TOP_FOOD_COLUMNS = (
    "mention_rank",
    "food_name",
    "video_mention_count",
    "usda_protein_g",
    "usda_calories",
)


def count_mentions(facts: DataFrame) -> DataFrame:
    """Count the videos that mention each food."""
    return facts.groupBy("food_name").agg(count("*").alias("video_mention_count"))


def get_top_foods_from_mart(mart: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most mentioned foods with their protein and calories from a stored mart."""
    top_foods = mart.filter(col("mention_rank") <= k).select(*TOP_FOOD_COLUMNS)
    return top_foods.orderBy("mention_rank").limit(k)


def get_top_foods_from_facts(
    facts: DataFrame, raw_foods: DataFrame, k: int = 5
) -> DataFrame:
    """Return the same rows as `get_top_foods_from_mart` without building or ranking the full mart."""
    top_foods = global_top_k(
        count_mentions(facts), food_rank_order(), k, "mention_rank"
    )
    return _with_usda_columns(top_foods, raw_foods).select(*TOP_FOOD_COLUMNS)


def rank_macronutrients(
    facts: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Rank macronutrients by the number of videos that mention them."""
    names = vocabulary.macronutrients
    counts = count_mentions(facts.filter(col("food_name").isin(*names)))
    ranked = global_top_k(counts, food_rank_order(), len(names), "rank_within_category")
    return ranked.select(*counts.columns, "rank_within_category")


def rank_non_macronutrient_foods(
    facts: DataFrame, k: int = 10, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the `k` most mentioned foods, excluding macronutrients."""
    food_name = col("food_name")
    counts = count_mentions(facts.filter(~food_name.isin(*vocabulary.macronutrients)))
    ranked = global_top_k(counts, food_rank_order(), k, "rank_within_category")
    return ranked.withColumn(
        "is_sports_nutrition", food_name.isin(*vocabulary.sports_nutrition)
    )


def find_overlooked_protein_foods(
    facts: DataFrame,
    raw_foods: DataFrame,
    min_protein_pct: float = 50,
    rarity_factor: int = 20,
) -> DataFrame:
    """Find high-protein foods with at most 1 / `rarity_factor` of the top food's mention count.

    A food is high-protein if at least `min_protein_pct` percent of its calories come from protein.
    """
    counts, metrics = materialize_with_metrics(
        count_mentions(facts), "food-counts", highest=F.max("video_mention_count")
    )
    protein = col("usda_protein_g")
    calories = col("usda_calories")
    max_calories_per_protein_gram = (
        100 * CALORIES_PER_GRAM["protein_g"] / min_protein_pct
    )
    return (
        _with_usda_columns(counts, raw_foods)
        .filter((calories > 0) & (calories <= max_calories_per_protein_gram * protein))
        .filter(col("video_mention_count") * rarity_factor <= metrics["highest"])
        .select(
            *counts.columns,
            protein,
            calories,
            calorie_pct("protein_g", protein, calories).alias("protein_calorie_pct"),
        )
    )


def find_protein_named_foods(facts: DataFrame, raw_foods: DataFrame) -> DataFrame:
    """Find foods with "protein" in their name and flag those with more carbs than protein."""
    counts = count_mentions(facts.filter(col("food_name").contains("protein")))
    return _with_usda_columns(counts, raw_foods).select(
        *counts.columns,
        col("usda_fdc_id").isNotNull().alias("has_nutrition"),
        "usda_protein_g",
        "usda_carbs_g",
        (col("usda_carbs_g") > col("usda_protein_g")).alias("more_carbs_than_protein"),
    )


def _with_usda_columns(foods: DataFrame, raw_foods: DataFrame) -> DataFrame:
    return with_nutrition(foods, raw_foods).select(
        *foods.columns, "usda_fdc_id", *usda_columns()
    )

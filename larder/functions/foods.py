"""Canonical food names, food classes and nutrient calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl, when

from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary

NUTRIENTS = ("protein_g", "carbs_g", "fat_g", "calories")
CLASS_FLAGS = ("is_macronutrient", "is_sports_nutrition", "is_whole_food")

# Kilocalories per gram of each macronutrient.
CALORIES_PER_GRAM = {"protein_g": 4, "carbs_g": 4, "fat_g": 9}

# Upper bound for each nutrient per 100 g of food.
NUTRIENT_LIMITS = {"protein_g": 100, "carbs_g": 100, "fat_g": 100, "calories": 900}


def canonical_food(name: Column, vocabulary: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Map a normalized food name to its canonical name, leaving unmapped names unchanged."""
    synonym_cases = [
        when(name.isin(*synonyms), canonical)
        for canonical, synonyms in vocabulary.synonyms.items()
    ]
    return coalesce(*synonym_cases, name)


def class_flags(
    food_name: Column, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> dict[str, Column]:
    """Return the three class flags for a canonical food name, keyed by column name."""
    classes = (
        vocabulary.macronutrients,
        vocabulary.sports_nutrition,
        vocabulary.whole_foods,
    )
    return {flag: food_name.isin(*foods) for flag, foods in zip(CLASS_FLAGS, classes)}


def food_category(
    food_name: Column, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> Column:
    """Return the first matching category: macronutrient, sports_nutrition, whole_food or other."""
    labels = [
        when(flag, name.removeprefix("is_"))
        for name, flag in class_flags(food_name, vocabulary).items()
    ]
    return coalesce(*labels, lit("other"))


def nan_to_null(nutrient: Column | str) -> Column:
    """Replace NaN nutrient values with null, since Spark sorts NaN above every number."""
    return nanvl(nutrient, lit(None).cast("double"))


def nutrient_or_zero(nutrient: Column | str) -> Column:
    """Replace null or NaN nutrient values with 0."""
    return coalesce(nan_to_null(nutrient), lit(0.0))


def calorie_pct(nutrient: str, grams: Column | str, calories: Column | str) -> Column:
    """Return the percentage of `calories` from `grams` of `nutrient`; null unless calories > 0."""
    total_calories = nan_to_null(calories)
    return when(
        total_calories > 0,
        100 * CALORIES_PER_GRAM[nutrient] * nan_to_null(grams) / total_calories,
    )

"""Tests for column expressions and configuration objects."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql.functions import col

from larder.functions import foods, text, times
from larder.models.calendar import Calendar
from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from tests.compare import collect_rows
from tests.rows import at, make_dataframe


def assert_expression_results(
    spark, expression, expected: dict, data_type: str = "string"
) -> None:
    """Assert that `expression`, evaluated on column x, maps each key of `expected` to its value."""
    input_df = make_dataframe(spark, f"x {data_type}", [(value,) for value in expected])
    assert dict(input_df.select("x", expression).collect()) == expected


def test_normalize_name_only_trims_spaces_and_lowercases(spark):
    expected = {
        "  Sweet  POTATO ": "sweet  potato",
        "\tÉgg\xa0": "\tégg\xa0",
        " ": "",
        None: None,
    }
    assert_expression_results(spark, text.normalize_name("x"), expected)


def test_list_membership_matches_only_whole_entries(spark):
    matches = ["energy gel", " , ,  Energy GEL  ", "rice , energy gel,"]
    non_matches = ["energy gels", "energy,gel", "energy  gel", "\tenergy gel", "", None]
    expected = dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False)
    assert_expression_results(
        spark, text.lists(text.normalize_name_list(col("x")), "energy gel"), expected
    )


def test_substring_hits_match_inside_words_and_preserve_keyword_order(spark):
    expected = {
        "price of carbs": "carb,carbs,rice",
        "veggie bagel": "egg,gel,bagel",
        "protein bar, protein bar": "protein,bar,protein bar",
        "shoes": "",
    }
    assert_expression_results(
        spark, text.substring_hits(col("x"), DEFAULT_VOCABULARY.keywords), expected
    )


def test_whole_word_match_rejects_adjacent_letters_and_digits(spark):
    matches = ["rice", "(rice)", "price or rice", "rice_cake", "😀rice😀", "a\nrice"]
    non_matches = ["price", "rices", "2rice", "érice", "𝐀rice", "rice𝐀", ""]
    expected = dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False)
    assert_expression_results(spark, text.has_whole_word(col("x"), "rice"), expected)


def test_whole_word_match_escapes_regex_metacharacters(spark):
    assert_expression_results(
        spark, text.has_whole_word(col("x"), "b.c+"), {"a b.c+ d": True, "bxcc": False}
    )


def test_canonical_food_maps_synonyms_and_preserves_other_names(spark):
    expected = {
        **dict.fromkeys(
            ["carb", "carbs", "carbohydrate", "carbohydrates"], "carbohydrates"
        ),
        **dict.fromkeys(["bar", "bars", "energy bar", "protein bar"], "protein bar"),
        **dict.fromkeys(["gel", "gels", "energy gels", "energy gel"], "energy gel"),
        "eggs": "eggs",
    }
    assert_expression_results(spark, foods.canonical_food(col("x")), expected)


def test_each_food_has_one_category(spark):
    expected = {
        "fat": "macronutrient",
        "sports drink": "sports_nutrition",
        "coffee": "whole_food",
        "quinoa": "other",
    }
    assert_expression_results(spark, foods.food_category(col("x")), expected)


def test_parses_only_valid_complete_iso_timestamps(spark):
    expected = {
        "2024-02-29T23:59:59Z": at("2024-02-29 23:59:59"),
        "2024-03-10T02:30:00.75-08:00": at("2024-03-10 02:30"),
        **dict.fromkeys(
            ["2023-02-29T10:00:00Z", "2024-01-01T24:00:00Z", "2024-01-01T23:59:60Z"]
        ),
        **dict.fromkeys(
            ["2024-01-01", "2024-01-01 10:00:00", " 2024-01-01T10:00:00", "", None]
        ),
    }
    assert_expression_results(spark, times.parse_iso_seconds(col("x")), expected)


def test_formats_timestamps_without_timezone_conversion(spark):
    expected = {at("2024-03-10 02:30:00.9"): "2024-03-10T02:30:00Z"}
    assert_expression_results(
        spark, times.format_iso_seconds_column(col("x")), expected, "timestamp_ntz"
    )
    assert {
        timestamp: times.format_iso_seconds(timestamp) for timestamp in expected
    } == expected


def test_calendar_has_one_row_per_day(spark):
    days = collect_rows(Calendar().days(spark))
    assert len(set(days)) == len(days) == 2557
    assert (days[0], days[-1]) == (
        (20200101, date(2020, 1, 1)),
        (20261231, date(2026, 12, 31)),
    )


def test_calendar_rejects_end_before_start():
    with pytest.raises(ValueError):
        Calendar(2026, 2020)


@pytest.mark.parametrize(
    "keywords", [[], [""], ["Rice"], [" rice"], ["a,b"], ["egg", "egg"]]
)
def test_vocabulary_rejects_invalid_keywords(keywords):
    with pytest.raises(ValueError):
        Vocabulary(keywords)


@pytest.mark.parametrize(
    "lists",
    [{"whole_foods": "egg"}, {"whole_foods": ["Egg"]}, {"synonyms": {"egg": ["Eggs"]}}],
)
def test_vocabulary_rejects_invalid_category_and_synonym_lists(lists):
    with pytest.raises(ValueError):
        Vocabulary(**lists)


def test_vocabulary_file_overrides_only_specified_lists(tmp_path):
    path = tmp_path / "words.json"
    path.write_text(json.dumps({"keywords": ["tofu"]}))
    vocabulary = Vocabulary.from_file(path)
    assert (vocabulary.keywords, vocabulary.synonyms) == (
        ["tofu"],
        DEFAULT_VOCABULARY.synonyms,
    )

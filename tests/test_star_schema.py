"""Test star schema models on handwritten rows: initial builds and subsequent builds in each mode."""

from __future__ import annotations

from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from larder.functions.foods import CLASS_FLAGS, NUTRIENTS
from larder.models.calendar import Calendar
from larder.models.facts import build_named_facts
from larder.models.staging import food_mentions, stage_raw_videos
from larder.plans.star_schema import MODELS, Mode, StarSchema, read_named_facts
from larder.plans.views import register_views
from larder.sources.inputs import read_input
from larder.vocabulary import Vocabulary
from tests.compare import collect_rows
from tests.rows import at, food, make_dataframe, make_revision_row, video

FIRST, SECOND = at("2025-01-01"), at("2025-01-02")
MODELS_THROUGH_FACTS = MODELS[:-1]


@pytest.fixture
def star(spark, warehouse):
    """Return a factory that creates a StarSchema on the test warehouse from the given rows."""

    def make_star_schema(videos, foods=(), run_time=FIRST, **options) -> StarSchema:
        sources = make_dataframe(spark, "raw_videos", videos), make_dataframe(
            spark, "raw_foods", foods
        )
        return StarSchema(warehouse, *sources, run_time, **options)

    return make_star_schema


def test_staging_derives_date_parts_and_preserves_source_year(spark):
    rows = [
        video("v", " egg,,", "2024-11-03 23:30", title=" Eggs\t ", year=1999),
        video("untitled", title=None),
        video("undated", published=None),
    ]
    (row,) = stage_raw_videos(make_dataframe(spark, "raw_videos", rows)).collect()
    assert (row.title_clean, row.extracted_foods) == ("Eggs\t", [" egg", "", ""])
    assert (row.year, row.year_int, row.quarter) == (2024, 1999, 4)
    assert (row.published_date, row.month_name, row.day_of_week) == (
        date(2024, 11, 3),
        "Nov",
        0,
    )


def test_food_mentions_deduplicates_foods_and_drops_blanks(spark):
    rows = [
        video("v", "milk, Gels,,gel, ,kale"),
        video("blank", ""),
        video("null", None),
    ]
    mentions = food_mentions(
        stage_raw_videos(make_dataframe(spark, "raw_videos", rows))
    )
    assert collect_rows(mentions, "food_name") == [
        ("energy gel",),
        ("kale",),
        ("milk",),
    ]


def test_food_mentions_keeps_latest_by_published_date_then_load_time(spark):
    rows = [
        video("v", "egg,milk", "2024-01-01 23:00", "2024-09-01", title="earlier date"),
        video("v", "egg", "2024-01-02 23:00", "2024-02-01", title="earlier load"),
        video("v", "egg", "2024-01-02 01:00", "2024-03-01", title="winner"),
    ]
    mentions = food_mentions(
        stage_raw_videos(make_dataframe(spark, "raw_videos", rows))
    )
    expected = [("egg", "winner"), ("milk", "earlier date")]
    assert collect_rows(mentions, "food_name", "title_clean") == expected


def test_facts_use_custom_vocabulary_and_calendar(spark):
    rows = [video("in", "spud,gel", "2010-05-01"), video("out", "spud", "2024-05-01")]
    vocabulary = Vocabulary(synonyms={"potato": ["spud"]})
    facts = build_named_facts(
        make_dataframe(spark, "raw_videos", rows), vocabulary, Calendar(2010, 2011)
    )
    assert collect_rows(facts, "video_id", "food_name") == [
        ("in", "gel"),
        ("in", "potato"),
    ]


def test_dim_channels_deduplicates_and_inserts_only_new_channels(star, warehouse):
    columns = ("channel_title", "first_video_date", "total_videos", "created_at")
    history = [
        video("a", published="2022-04-01", channel="HILL REPEATS"),
        video("b", published="2021-02-03", channel=" Hill Repeats "),
        video("b", published="2021-02-03", loaded="2024-07-01", channel="hill repeats"),
        video("c", channel=None),
    ]
    star(history).build(["dim_channels"])
    initial_row = ("Hill Repeats", date(2021, 2, 3), 2, FIRST)
    assert collect_rows(warehouse["dim_channels"].read(), *columns) == [initial_row]

    new_videos = [video("d", channel="Hill Repeats"), video("e", channel="Aid Station")]
    star(history + new_videos, run_time=SECOND).build(["dim_channels"], Mode.INSERT)
    sorted_channels = (
        warehouse["dim_channels"].read().orderBy("channel_key").select(*columns)
    )
    assert sorted_channels.collect() == [
        initial_row,
        ("Aid Station", date(2024, 1, 15), 1, SECOND),
    ]


def test_dim_foods_classifies_enriches_and_inserts_only_new_foods(star, warehouse):
    columns = ("food_name", *CLASS_FLAGS, "usda_fdc_id", *NUTRIENTS)
    usda_foods = [food(8, "MILK ", 3.4, 5.0, None, 61.0), food(9, "milk")]
    star([video("a", "carbs,bar,milk")], usda_foods).build(["dim_foods"])
    initial_rows = [
        ("carbohydrates", True, False, False, None, 0, 0, 0, 0),
        ("milk", False, False, True, 8, 3.4, 5.0, 0, 61.0),
        ("protein bar", False, True, False, None, 0, 0, 0, 0),
    ]
    assert collect_rows(warehouse["dim_foods"].read(), *columns) == initial_rows

    second_run = star(
        [video("b", "milk,tofu")], [food(1, "milk"), food(2, "tofu")], SECOND
    )
    assert second_run.build(["dim_foods"], Mode.INSERT) == {"dim_foods": 1}
    inserted_row = ("tofu", False, False, False, 2, 1.0, 2.0, 3.0, 40.0)
    assert collect_rows(warehouse["dim_foods"].read(), *columns) == [
        *initial_rows,
        inserted_row,
    ]


def test_facts_reference_stored_dimension_keys(star, warehouse):
    star([video("a", "egg,rice"), video("b", "egg", "2026-12-31", channel="")]).build(
        MODELS_THROUGH_FACTS
    )
    food_keys = dict(
        collect_rows(warehouse["dim_foods"].read(), "food_name", "food_key")
    )
    channel_keys = dict(
        collect_rows(warehouse["dim_channels"].read(), "channel_title", "channel_key")
    )
    egg_key = food_keys["egg"]
    rice_key = food_keys["rice"]
    columns = (
        "mention_key",
        "food_key",
        "channel_key",
        "date_key",
        "mention_count",
        "created_at",
    )
    assert set(collect_rows(warehouse["fact_mentions"].read(), *columns)) == {
        (f"a_{egg_key}", egg_key, channel_keys["Trail Notes"], 20240115, 1, FIRST),
        (f"a_{rice_key}", rice_key, channel_keys["Trail Notes"], 20240115, 1, FIRST),
        (f"b_{egg_key}", egg_key, channel_keys[""], 20261231, 1, FIRST),
    }


@pytest.mark.parametrize(
    "mode, expected",
    [
        (
            Mode.INSERT,
            [("a", "egg", "old"), ("b", "egg", "new"), ("gone", "egg", "old")],
        ),
        (
            Mode.REBUILD,
            [("a", "egg", "new"), ("a", "kale", "new"), ("b", "egg", "new")],
        ),
        (
            Mode.UPSERT,
            [
                ("a", "egg", "new"),
                ("a", "kale", "new"),
                ("b", "egg", "new"),
                ("gone", "egg", "old"),
            ],
        ),
    ],
)
def test_build_mode_controls_fact_updates_and_preserves_keys(
    star, warehouse, mode, expected
):
    identity_columns = ("food_name", "food_key", "created_at")
    star([video("a", "egg", title="old"), video("gone", "egg", title="old")]).build(
        MODELS_THROUGH_FACTS
    )
    (egg_row,) = collect_rows(warehouse["dim_foods"].read(), *identity_columns)

    second_run = star(
        [video("a", "egg,kale", title="new"), video("b", "egg", title="new")],
        (),
        SECOND,
    )
    second_run.build(MODELS_THROUGH_FACTS, mode)
    assert (
        collect_rows(
            read_named_facts(warehouse), "video_id", "food_name", "video_title"
        )
        == expected
    )
    assert egg_row in collect_rows(warehouse["dim_foods"].read(), *identity_columns)
    if mode is not Mode.REBUILD:
        assert set(second_run.build(MODELS_THROUGH_FACTS, mode).values()) == {0}


def test_incremental_build_evaluates_new_rows_with_their_history(
    spark, star, warehouse
):
    history = [video("a", "egg", "2024-05-01", channel=None), video("b", "egg")]
    star(history).build(MODELS_THROUGH_FACTS)
    new_rows = [video(video_id, "egg,kale", loaded="2025-01-02") for video_id in "abc"]
    second_run = star(
        history + new_rows, arrivals=make_dataframe(spark, "raw_videos", new_rows)
    )
    second_run.build(MODELS_THROUGH_FACTS, Mode.INSERT)
    expected = [("a", "kale"), ("b", "egg"), ("c", "egg"), ("c", "kale")]
    assert (
        collect_rows(read_named_facts(warehouse), "video_id", "food_name") == expected
    )


def test_mart_builds_dependencies_and_breaks_ties_by_name(spark, star):
    run = star(
        [video("a", "rice,fat,egg", "2024-01-01"), video("b", "rice,egg", "2024-01-31")]
    )
    assert list(run.build(["food_mart"])) == list(MODELS)
    register_views(run.tables())
    columns = "food_name, video_mention_count, days_active, rank_within_category"
    ranked = spark.sql(f"SELECT {columns} FROM food_mart ORDER BY mention_rank")
    assert ranked.collect() == [("egg", 2, 30, 1), ("rice", 2, 30, 2), ("fat", 1, 0, 1)]


def test_build_rejects_unknown_model(star):
    with pytest.raises(ValueError, match="dim_shoes"):
        star([]).build(["dim_shoes"])


def test_revise_foods_adds_fiber_and_preserves_keys_and_flags(spark, star, warehouse):
    run = star([video("a", "rice,kale")], [food(1, "rice"), food(2, "kale")])
    run.build(["dim_foods"])
    preserved_columns = ("food_name", "food_key", *CLASS_FLAGS)
    original_rows = collect_rows(warehouse["dim_foods"].read(), *preserved_columns)
    revisions = make_dataframe(
        spark,
        "food_revisions",
        [make_revision_row(1, 1, "2024-01-01", None, fiber=0.4)],
    )
    assert [run.revise_foods(revisions), run.revise_foods(revisions)] == [1, 0]

    revised_df = warehouse["dim_foods"].read()
    assert collect_rows(revised_df, *preserved_columns) == original_rows
    expected = [("kale", 1.0, None), ("rice", 0.0, 0.4)]
    assert collect_rows(revised_df, "food_name", "protein_g", "fiber_g") == expected


def test_fact_files_have_non_overlapping_time_ranges(
    spark, warehouse, sample_dir, many_partitions
):
    sources = [
        read_input(spark, sample_dir, name) for name in ("raw_videos", "raw_foods")
    ]
    StarSchema(warehouse, *sources, FIRST).build(MODELS_THROUGH_FACTS)
    per_file = warehouse["fact_mentions"].read().groupBy(input_file_name())
    ranges_df = per_file.agg(
        F.min("published_at").alias("start"), F.max("published_at").alias("end")
    )
    ranges = collect_rows(ranges_df, "start", "end")
    assert len(ranges) > len(Calendar().years)
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(ranges))

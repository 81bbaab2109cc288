"""Test nutrition table revisions, version history and as-of joins."""

from __future__ import annotations

import random

from larder.models.queries import nutrition_as_of_mentions
from larder.operators.as_of import join_as_of
from larder.plans import queries, sql
from larder.plans.nutrition import apply_revisions, init_nutrition_table
from tests.compare import assert_matches_sql, sort_rows, collect_rows
from tests.rows import at, food, make_dataframe, make_revision_row, video, write_inputs


def test_revisions_add_fiber_column_and_skip_replayed_or_stale_updates(
    spark, warehouse
):
    table = init_nutrition_table(
        warehouse, make_dataframe(spark, "raw_foods", [food(1, "rice")] * 2)
    )
    assert "fiber_g" not in table.read().columns

    newer_df = make_dataframe(
        spark,
        "food_revisions",
        [make_revision_row(1, 1, "2024-01-01", None, fiber=0.4)],
    )
    older_df = make_dataframe(
        spark, "food_revisions", [make_revision_row(2, 1, "2023-01-01", 9.0)]
    )
    assert [
        apply_revisions(table, batch_df) for batch_df in (newer_df, newer_df, older_df)
    ] == [1, 0, 0]
    assert collect_rows(table.read(), "fdc_id", "protein_g", "fiber_g") == [
        (1, None, 0.4)
    ]


def test_history_handles_hot_key_spanning_many_partitions(
    spark, tmp_path, many_partitions
):
    """Long runs of unchanged values produce range partitions in which no version starts."""
    rng = random.Random(3)
    runs = [[rng.choice([1.0, 2.0, None])] * rng.choice([1, 2, 90]) for _ in range(14)]
    values = [value for run in runs for value in run]
    hot_key_revisions = [
        make_revision_row(n, 5, f"{2000 + n}-01-01", value)
        for n, value in enumerate(values)
    ]
    other_revisions = [
        make_revision_row(-n, n, "2024-01-01", 2.0) for n in range(1, 10)
    ]
    input_dir = write_inputs(
        tmp_path,
        raw_foods=[food(5, "rice")],
        food_revisions=hot_key_revisions + other_revisions,
    )
    assert_matches_sql(
        queries.nutrition_history(spark, input_dir), sql.NUTRITION_HISTORY, input_dir
    )


def test_fact_joins_to_version_valid_at_publish_time(spark, tmp_path):
    revised_at = at("2024-03-01")
    videos = [
        video("before", "rice,kale", "2024-02-29 23:59:59.999999"),
        video("instant", "rice", "2024-03-01"),
    ]
    revisions = [
        make_revision_row(1, 5, "2024-03-01", None),
        make_revision_row(2, 9, "2020-01-01", name="kale"),
    ]
    foods = [food(5, " Rice", 2.5), food(6, "rice", 9.0)]
    input_dir = write_inputs(
        tmp_path, raw_videos=videos, raw_foods=foods, food_revisions=revisions
    )
    columns = (
        "video_id",
        "usda_fdc_id",
        "version",
        "valid_from",
        "valid_to",
        "protein_g",
    )
    assert collect_rows(nutrition_as_of_mentions(spark, input_dir), *columns) == [
        ("before", None, None, None, None, 0),
        ("before", 5, 1, None, revised_at, 2.5),
        ("instant", 5, 2, revised_at, None, 0),
    ]


def test_as_of_join_forward_fills_versions_across_partitions(spark, many_partitions):
    rng = random.Random(5)
    keys = [1, 2, 2, 2, 3, 4, None]
    events = [(n, rng.choice(keys), rng.randrange(50)) for n in range(600)]
    version_starts = [
        (1, 20),
        (2, None),
        (2, 7),
        (2, 8),
        (2, 45),
        (4, 10),
        (5, 0),
        (None, 3),
    ]
    versions = [
        (version, key, valid_from)
        for version, (key, valid_from) in enumerate(version_starts)
    ]

    def get_version_as_of(key, time):
        candidates = [
            version
            for version, version_key, valid_from in versions
            if version_key == key and (valid_from or 0) <= time
        ]
        return max(candidates, default=None) if key else None

    events_df = make_dataframe(spark, "event int, k int, t int", events)
    versions_df = make_dataframe(spark, "version int, k int, s int", versions)
    expected = sort_rows((n, get_version_as_of(key, time)) for n, key, time in events)
    assert (
        collect_rows(
            join_as_of(events_df, versions_df, "k", at="t", since="s"),
            "event",
            "version",
        )
        == expected
    )

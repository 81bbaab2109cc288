"""Test merging existing foods after new synonyms are added to the terms table."""

from __future__ import annotations

import json

from larder.cli import main
from larder.plans import queries
from larder.plans.star_schema import MODELS, read_named_facts
from tests.compare import collect_rows
from tests.rows import at, food, make_dataframe, video, write_inputs

TABLES = {
    "raw_videos": [
        video("a", "spud,rice", "2024-03-01", loaded="2024-03-02"),
        video("a", "tater,basmati", "2024-04-01", loaded="2024-04-02"),
        video("b", "rice,basmati,ping"),
    ],
    "raw_foods": [food(1, "Potato", calories=77.0)],
    "food_terms": [
        ("spud", "tater"),
        ("tater", "potato"),
        ("basmati", "rice"),
        ("ping", "pong"),
        ("pong", "ping"),
    ],
}


def test_merged_facts_are_deduplicated_keeping_latest_timestamp(spark, tmp_path):
    mart_df = queries.synonym_restatement(spark, write_inputs(tmp_path, **TABLES))
    columns = ("last_mentioned", "usda_calories", "source_foods", "count_before")
    assert collect_rows(
        mart_df, "mention_rank", "food_name", "video_mention_count", *columns
    ) == [
        (1, "rice", 2, at("2024-04-01").date(), 0, 2, 2),
        (2, "ping", 1, at("2024-01-15").date(), 0, 1, 1),
        (3, "potato", 1, at("2024-04-01").date(), 77, 2, 0),
    ]
    assert collect_rows(mart_df.filter("key_before = food_key"), "food_name") == [
        ("ping",),
        ("rice",),
    ]


def test_restatement_is_idempotent_and_keys_are_not_reused(
    spark, warehouse, tmp_path, capsys
):
    def run_cli(*command: str) -> dict:
        assert (
            main([*command, "--input", input_dir, "--warehouse", warehouse.path]) == 0
        )
        return json.loads(capsys.readouterr().out)

    def get_food_keys() -> dict[str, int]:
        return dict(
            collect_rows(warehouse["dim_foods"].read(), "food_name", "food_key")
        )

    def ingest_mention(name: str) -> None:
        warehouse["raw_videos"].append(
            make_dataframe(spark, "raw_videos", [video(name, name)])
        )
        run_cli("build", "--mode", "insert")

    input_dir = write_inputs(tmp_path / "input", food_terms=TABLES["food_terms"])
    ingest_mention("rice")
    ingest_mention("basmati")
    keys_before = get_food_keys()
    assert run_cli("restate-synonyms") == {
        "dim_foods": 1,
        "fact_mentions": 2,
        "food_mart": 1,
    }
    assert get_food_keys() == {"rice": keys_before["rice"]}
    assert collect_rows(read_named_facts(warehouse), "mention_key", "food_name") == [
        (f"{video_id}_{keys_before['rice']}", "rice")
        for video_id in ("basmati", "rice")
    ]

    snapshot = [collect_rows(warehouse[model].read()) for model in MODELS]
    assert run_cli("restate-synonyms") == {
        "dim_foods": 0,
        "fact_mentions": 0,
        "food_mart": 1,
    }
    assert [collect_rows(warehouse[model].read()) for model in MODELS] == snapshot
    ingest_mention("kale")
    assert get_food_keys()["kale"] > keys_before["basmati"] > keys_before["rice"]

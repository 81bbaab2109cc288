"""Test keyword backfill and keyword discovery."""

from __future__ import annotations

import pytest

from larder.matching import queries
from larder.matching.discovery import propose_keywords
from larder.matching.keywords import backfill_keywords
from larder.sources.inputs import read_input
from larder.vocabulary import KEYWORDS, Vocabulary
from tests.compare import collect_rows
from tests.rows import food, make_dataframe, video, write_inputs


def test_backfill_updates_only_mentioned_foods_and_is_idempotent(warehouse, odd_dir):
    table = warehouse.seed(odd_dir, "raw_videos")["raw_videos"]
    before_df = table.read()
    updated_rows = collect_rows(
        backfill_keywords(before_df, table), "video_id", "loaded_at", "mentioned_foods"
    )
    after_df = table.read()
    assert collect_rows(after_df.drop("mentioned_foods")) == collect_rows(
        before_df.drop("mentioned_foods")
    )
    changed_df = after_df.subtract(before_df)
    assert (
        updated_rows
        and collect_rows(changed_df, "video_id", "loaded_at", "mentioned_foods")
        == updated_rows
    )
    assert backfill_keywords(after_df, table).isEmpty()


def test_discovery_recovers_held_out_keywords(spark, sample_dir):
    held_out = {"banana", "coffee", "oatmeal", "sports drink", "sweet potato", "yogurt"}
    reduced_vocab = Vocabulary(
        [keyword for keyword in KEYWORDS if keyword not in held_out]
    )
    raw_videos_df = read_input(spark, sample_dir, "raw_videos")
    empty_lookups = make_dataframe(spark, "food_terms"), make_dataframe(
        spark, "raw_foods"
    )
    proposed = {
        row.phrase
        for row in propose_keywords(
            raw_videos_df, *empty_lookups, reduced_vocab
        ).collect()
    }
    assert held_out <= proposed
    assert not proposed & {
        *reduced_vocab.keywords,
        "the",
        "marathon",
        "run",
        "socks",
        "the night",
    }


def test_proposal_requires_evidence_min_frequency_and_no_existing_keyword(
    spark, tmp_path
):
    text = "Tofu, barley, scrambled eggs and vanilla"
    videos = [video(f"v{n}", "barley,vanilla", title=text) for n in range(3)]
    videos += [video("alone", title="TOFU or kale")] * 3 + [
        video("null", None, title=None)
    ]
    terms = [(name, name) for name in ("Tofu ", "kale", "scrambled eggs")]
    input_dir = write_inputs(
        tmp_path,
        raw_videos=videos,
        food_terms=terms,
        raw_foods=[food(1, "Barley, pearled")],
    )
    assert collect_rows(queries.keyword_discovery(spark, input_dir)) == [
        ("barley", "lists,nutrition", 3, 0),
        ("tofu", "terms", 4, 1),
    ]


def test_proposes_long_name_from_nutrition_table(spark, tmp_path):
    videos = [
        video(f"v{n}", "tart cherry juice", title="Tart cherry juice!")
        for n in range(3)
    ]
    foods = [food(1, "Tart Cherry Juice, bottled")]
    input_dir = write_inputs(tmp_path, raw_videos=videos, raw_foods=foods)
    proposals = collect_rows(queries.keyword_discovery(spark, input_dir))
    assert proposals == [("tart cherry juice", "lists,nutrition", 3, 3)]


@pytest.mark.parametrize("wording", ["{food} {word} today", "runners {word} {food}"])
def test_proposes_long_phrase_from_usage_at_text_start_or_end(spark, tmp_path, wording):
    foods = ["rice", "pasta", "coffee", "sweet potato", "salmon", "cold brew green tea"]
    context_words = ["need", "want", "like", "pack", "buy", "choose"]
    titles = [
        wording.format(food=name, word=word) for name in foods for word in context_words
    ]
    input_dir = write_inputs(
        tmp_path, raw_videos=[video(text, None, title=text) for text in titles]
    )
    proposals = collect_rows(queries.keyword_discovery(spark, input_dir))
    assert proposals == [("cold brew green tea", "usage", 6, 6)]


def test_proposes_nothing_without_videos(spark, empty_dir):
    assert queries.keyword_discovery(spark, empty_dir).isEmpty()

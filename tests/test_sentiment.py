"""Test sentiment scoring on synthetic, hand-labelled sentences."""

from __future__ import annotations

from statistics import mean

from larder.learning import queries
from larder.learning.lexicon import Lexicon
from larder.learning.sentiment import score_mention_sentiment
from larder.models.staging import stage_raw_videos
from tests.compare import collect_rows
from tests.rows import make_dataframe, video, write_inputs

GEL = "energy gel"

# Sentences that exercise each scoring rule, with the expected polarity for each food.
RULE_CASES = {
    "Rice was great, gels gave me cramps and nausea.": {"rice": 1, GEL: -1},
    "I love rice and hate gels.": {"rice": 1, GEL: -1},
    "I love sweet potatoes.": {"sweet potato": 1},
    "Cherries are wonderful.": {"cherry": 1},
    "Bananas are fantastic and awesome.": {"banana": 1},
    "Gels are nasty and made me vomit.": {GEL: -1},
    "I love rice, pasta and bread and I hate gels.": {
        "rice": 1,
        "pasta": 1,
        "bread": 1,
        GEL: -1,
    },
    "Rice was great, milk and gels made me sick.": {"rice": 1, "milk": -1, GEL: -1},
    "I had a bagel and felt terrible.": {"bagel": -1},
    "Oatmeal, no cramps at all.": {"oatmeal": 1},
}

# Everyday sentences written independently of the lexicon. Some cannot be scored correctly by any lexicon.
NATURAL_LANGUAGE_CASES = {
    "Honestly the smoothie was so refreshing after that heat.": {"smoothie": 1},
    "That coffee tasted burnt and gave me heartburn.": {"coffee": -1},
    "We picked up some bread on the way home.": {"bread": 0},
    "Salmon has become my favourite dinner.": {"salmon": 1},
    "I really can't stand quinoa.": {"quinoa": -1},
    "The pasta was overcooked and bland.": {"pasta": -1},
    "Eggs keep me full until lunch.": {"egg": 1},
    "Not a fan of yogurt before a session.": {"yogurt": -1},
    "Cook the rice for twelve minutes.": {"rice": 0},
    "Avocado on toast never disappoints.": {"avocado": 1},
    "Milk wrecks my gut every single time.": {"milk": -1},
    "These bars are overpriced, but the nuts are superb.": {
        "protein bar": -1,
        "nuts": 1,
    },
    "Should you eat a banana before running?": {"banana": 0},
    "The chicken turned out beautifully.": {"chicken": 1},
    "Oh great, another gel that tastes like glue.": {GEL: -1},
    "I would not recommend that sports drink to anyone.": {"sports drink": -1},
    "Berries are packed with vitamins and super healthy.": {"berries": 1},
    "My coach packs fruit and two bagels.": {"fruit": 0, "bagel": 0},
    "Oatmeal sat like a brick.": {"oatmeal": -1},
    "Pasta the night before really improved my long runs.": {"pasta": 1},
}


def compare_sentiment_to_labels(
    spark, input_dir, labels: dict[str, dict[str, int]]
) -> dict[tuple, bool]:
    videos = [
        video(text, ",".join(foods), title=text) for text, foods in labels.items()
    ]
    scored_df = queries.video_food_sentiment(
        spark, write_inputs(input_dir, raw_videos=videos)
    )
    rows = collect_rows(scored_df, "video_id", "food_name", "sentiment")
    assert len(rows) == sum(map(len, labels.values()))
    return {
        (text, name, polarity): polarity == labels[text][name]
        for text, name, polarity in rows
    }


def test_sentiment_cue_applies_to_nearest_food_or_food_list(spark, tmp_path):
    assert [
        case
        for case, is_correct in compare_sentiment_to_labels(
            spark, tmp_path, RULE_CASES
        ).items()
        if not is_correct
    ] == []


def test_accuracy_on_natural_language_meets_threshold(spark, tmp_path):
    assert (
        mean(
            compare_sentiment_to_labels(
                spark, tmp_path, NATURAL_LANGUAGE_CASES
            ).values()
        )
        >= 0.8
    )


def test_supports_custom_lexicon(spark, tmp_path):
    (tmp_path / "de.json").write_text(
        '{"favourable": ["lecker"], "negations": ["nicht"]}'
    )
    videos = [video("v", "reis,brot", title="Reis ist lecker, Brot nicht so lecker")]
    german_lexicon = Lexicon.from_file(tmp_path / "de.json")
    scored_df = score_mention_sentiment(
        stage_raw_videos(make_dataframe(spark, "raw_videos", videos)),
        lexicon=german_lexicon,
    )
    assert collect_rows(scored_df, "food_name", "sentiment") == [
        ("brot", -1),
        ("reis", 1),
    ]

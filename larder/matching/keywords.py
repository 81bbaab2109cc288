"""Match the loader's keywords against stored videos, as substrings and as whole words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    lower,
    nullif,
    split,
    try_divide,
    when,
)

from larder.functions.text import (
    with_pushdown_barrier,
    has_whole_word,
    lists,
    normalize_name_list,
    searchable_text,
    substring_hits,
)
from larder.operators.counting import union_by_name, total
from larder.operators.literals import literal_dataframe
from larder.scratch import materialize
from larder.sources.table import Table
from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def find_whole_word_hits(
    raw_videos: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return each video's whole-word keyword matches, flagging those that occur in the title."""
    in_title = coalesce(_is_whole_word_match(lower("title"), vocabulary), lit(False))
    return (
        _explode_substring_hits(raw_videos, vocabulary)
        .filter(_is_whole_word_match(col("text"), vocabulary))
        .groupBy("video_id", "keyword")
        .agg(bool_or(in_title).alias("in_title"))
    )


def compute_false_hit_rates(
    raw_videos: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return, per keyword, the count and share of matching videos with no whole-word match."""
    video_hits = (
        _explode_substring_hits(raw_videos, vocabulary)
        .groupBy("video_id", "keyword")
        .agg(
            lit(1).alias("substring_videos"),
            F.max(_is_whole_word_match(col("text"), vocabulary).cast("int")).alias(
                "whole_word_videos"
            ),
        )
    )
    keyword_rows = [{"keyword": keyword} for keyword in vocabulary.keywords]
    false_hit_count = col("substring_videos") - col("whole_word_videos")
    return (
        union_by_name(
            [
                literal_dataframe(
                    raw_videos.sparkSession, keyword_rows, "keyword string"
                ),
                video_hits,
            ]
        )
        .groupBy("keyword")
        .agg(total("substring_videos"), total("whole_word_videos"))
        .withColumn("inside_word_videos", false_hit_count)
        .withColumn(
            "inside_word_share", try_divide(false_hit_count, "substring_videos")
        )
    )


def _explode_substring_hits(raw_videos: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per input row and keyword in its `text`. Only these few need a regex check."""
    hits = split(substring_hits(col("text"), vocabulary.keywords), ",")
    return (
        raw_videos.select("video_id", "title", searchable_text().alias("text"))
        .withColumn("keyword", explode(hits))
        .filter("keyword != ''")
    )


def _is_whole_word_match(text: Column, vocabulary: Vocabulary) -> Column:
    """Check whether the row's `keyword` occurs as a whole word in `text`.

    Each keyword gets its own branch so that its pattern is a literal and is compiled only once.
    """
    branches = [
        when(col("keyword") == keyword, has_whole_word(text, keyword))
        for keyword in vocabulary.keywords
    ]
    return coalesce(*branches)


def add_missing_keywords(
    raw_videos: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Append unlisted keywords found in the text to `mentioned_foods`; record them in `added_foods`."""
    missing = [
        when(col("_text").contains(keyword) & ~lists(col("_listed"), keyword), keyword)
        for keyword in vocabulary.keywords
    ]
    existing = col("mentioned_foods")
    added = col("added_foods")
    extended = concat_ws(",", nullif(existing, lit("")), added)
    return (
        raw_videos.withColumns(
            {"_text": searchable_text(), "_listed": normalize_name_list(existing)}
        )
        .withColumn("added_foods", with_pushdown_barrier(concat_ws(",", *missing)))
        .withColumn("mentioned_foods", when(added != "", extended).otherwise(existing))
        .drop("_text", "_listed")
    )


def backfill_keywords(
    raw_videos: DataFrame, target: Table, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Overwrite `target` with `raw_videos` plus missing keywords; return the loads that changed.

    `raw_videos` may be read from `target`: the old rows stay readable until the new ones commit.
    """
    backfilled = materialize(add_missing_keywords(raw_videos, vocabulary), "completed")
    target.replace(backfilled.drop("added_foods"))
    changed = backfilled.filter("added_foods != ''")
    return changed.select(
        "video_id", "loaded_at", "added_foods", "mentioned_foods"
    ).distinct()

"""Search audits: failed requests, yield per phrase and videos missed by the watermark."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    first,
    least,
    lit,
    size,
    split,
    when,
)

from larder.functions.times import format_iso_seconds_column, timestamp_ntz_literal
from larder.ingest.extract import INITIAL_LOOKBACK, get_latest_published_at
from larder.ingest.load import get_processed_ids
from larder.ingest.responses import (
    ARRIVAL_ORDER,
    flatten_results,
    food_results,
    parse_responses,
    result_count,
    with_keyword_hits,
)
from larder.operators.counting import union_by_name, total
from larder.operators.literals import literal_dataframe
from larder.operators.merge import unseen, unseen_in_history
from larder.operators.ranking import top_k_per_key
from larder.scratch import materialize
from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# Maximum number of results per search phrase in one run.
RESULTS_PER_SEARCH = 50

OUTCOMES = ("unreadable", "answered", "failed", "no_results")


def outcome() -> Column:
    """Classify a parsed response as the first matching value in OUTCOMES."""
    return (
        when(~col("is_readable"), "unreadable")
        .when(size("results") > 0, "answered")
        .when(col("has_error"), "failed")
        .otherwise("no_results")
    )


def count_outcomes_per_day(responses: DataFrame) -> DataFrame:
    """Count responses by outcome, duplicate deliveries and results for each fetch date."""
    classified = parse_responses(responses).select(
        col("fetched_at").cast("date").alias("fetch_date"),
        "response_id",
        outcome().alias("outcome"),
        result_count(valid=True).alias("valid"),
        result_count(valid=False).alias("invalid"),
    )
    delivery_counts = classified.groupBy(*classified.columns).count()
    return delivery_counts.groupBy("fetch_date").agg(
        count("*").alias("responses"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        *[count_if(col("outcome") == name).alias(name) for name in OUTCOMES],
        F.sum("valid").alias("valid_results"),
        F.sum("invalid").alias("invalid_results"),
    )


def next_requests(
    responses: DataFrame,
    watermark: datetime,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    previous_requests: DataFrame | None = None,
) -> DataFrame:
    """Build the fetcher's next request for each configured or previously used search phrase.

    A request normally starts at the high watermark. If the phrase's last successful search is
    older, other phrases advanced the watermark while it was failing, so it resumes from that search.
    A phrase that has only failed starts one lookback period before its first failure.
    `previous_requests`, the output of the last call, preserves both timestamps for responses that
    are no longer available.
    """
    is_success = outcome().isin("answered", "no_results")
    searches = parse_responses(responses).select(
        "search_phrase",
        when(is_success, col("fetched_at")).alias("last_success_at"),
        when(~is_success, col("fetched_at")).alias("first_failure_at"),
    )
    configured_phrases = [
        {"search_phrase": phrase} for phrase in vocabulary.search_phrases
    ]
    phrase_dfs = [
        searches,
        literal_dataframe(
            responses.sparkSession, configured_phrases, "search_phrase string"
        ),
    ]
    if previous_requests is not None:
        phrase_dfs.append(previous_requests.select(*searches.columns))

    resume_from = coalesce(
        "last_success_at", col("first_failure_at") - INITIAL_LOOKBACK
    )
    return (
        union_by_name(phrase_dfs)
        .filter(col("search_phrase").isNotNull())
        .groupBy("search_phrase")
        .agg(
            F.max("last_success_at").alias("last_success_at"),
            F.min("first_failure_at").alias("first_failure_at"),
        )
        .withColumn(
            "published_after",
            format_iso_seconds_column(
                least(resume_from, timestamp_ntz_literal(watermark))
            ),
        )
        .withColumn("max_results", lit(RESULTS_PER_SEARCH))
    )


def get_first_results(
    responses: DataFrame, limit: int = RESULTS_PER_SEARCH
) -> DataFrame:
    """Return the first `limit` results per search phrase and fetch date, including invalid ones."""
    fetch_date = col("fetched_at").cast("date").alias("fetch_date")
    results = flatten_results(parse_responses(responses)).select(
        "search_phrase", fetch_date, *ARRIVAL_ORDER, "video_id", "is_valid"
    )
    partition_cols = ["search_phrase", "fetch_date"]
    return top_k_per_key(
        results.distinct(), partition_cols, ARRIVAL_ORDER, limit, "result_rank"
    ).select(
        *partition_cols,
        "result_rank",
        "response_id",
        "item_position",
        "video_id",
        "is_valid",
    )


def get_hits_per_result(
    responses: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the matched keywords for each valid result with at least one match."""
    matched_results = food_results(parse_responses(responses), vocabulary)
    return (
        matched_results.select(
            "response_id", "item_position", "video_id", "mentioned_foods"
        )
        .distinct()
        .withColumn("hit_count", size(split("mentioned_foods", ",")))
    )


def find_late_arriving_videos(
    responses: DataFrame,
    raw_videos: DataFrame,
    ledger: DataFrame,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Find unprocessed food videos that will never be loaded because they predate the watermark."""
    watermark = get_latest_published_at(raw_videos)
    videos = (
        food_results(parse_responses(responses), vocabulary)
        .groupBy("video_id")
        .agg(
            F.max("published_at").alias("published_at"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
    )
    is_late = (
        col("published_at") < timestamp_ntz_literal(watermark)
        if watermark
        else lit(False)
    )
    return unseen(
        videos.filter(is_late),
        get_processed_ids(raw_videos, ledger).distinct(),
        "video_id",
    )


def compute_yield_per_phrase(
    responses: DataFrame,
    raw_videos: DataFrame,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Count each search phrase's valid results and its total, new and exclusive food videos."""
    results = with_keyword_hits(flatten_results(parse_responses(responses)), vocabulary)
    has_hits = (col("mentioned_foods") != "").alias("has_hits")
    phrase_videos = materialize(
        results.select(
            "search_phrase", "video_id", "response_id", "item_position", has_hits
        )
        .distinct()
        .groupBy("search_phrase", "video_id")
        .agg(count("*").alias("valid_results"), bool_or("has_hits").alias("has_hits")),
        "phrase-videos",
    )
    food_videos = phrase_videos.filter("has_hits")
    exclusive_videos = (
        food_videos.groupBy("video_id")
        .agg(count("*").alias("phrases"), first("search_phrase").alias("search_phrase"))
        .filter("phrases = 1")
    )
    new_videos = unseen_in_history(food_videos, raw_videos, "video_id")
    metric_dfs = [
        responses.select("search_phrase"),
        phrase_videos.select("search_phrase", "valid_results"),
        food_videos.select("search_phrase", lit(1).alias("food_videos")),
        new_videos.select("search_phrase", lit(1).alias("new_videos")),
        exclusive_videos.select("search_phrase", lit(1).alias("sole_videos")),
    ]
    agg_exprs = map(
        total, ["valid_results", "food_videos", "new_videos", "sole_videos"]
    )
    return union_by_name(metric_dfs).groupBy("search_phrase").agg(*agg_exprs)

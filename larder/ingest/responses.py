"""Parse search responses into typed results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    md5,
    posexplode,
    size,
    struct,
    transform,
    try_parse_json,
    when,
)

from larder.functions.text import with_pushdown_barrier, searchable_text, substring_hits
from larder.functions.times import parse_iso_seconds
from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# Only the response body fields used downstream; other fields are ignored.
BODY_SCHEMA = """struct<
    items: array<struct<
        id: struct<videoId: string>,
        snippet: struct<
            publishedAt: string, title: string, description: string, channelTitle: string
        >
    >>,
    error: string
>"""

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Sort keys that order results by arrival.
ARRIVAL_ORDER = ("fetched_at", "response_id", "item_position")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into `is_readable`, `has_error` and an array of typed `results`.

    A response is readable if its body is a single well-formed JSON object. The raw body is kept
    only for unreadable responses. Deduplication is left to the caller, which can often do it after
    the large body text has been dropped.
    """
    # Spark stops parsing after the first JSON value, so wrap the body in an array between two
    # sentinels to detect leading or trailing text. Sentinels use the body's hash so that the body
    # cannot spoof them.
    sentinel = concat(lit('{"error":"'), "digest", lit('"}'))
    wrapped = concat(
        lit('{"bodies":['), concat_ws(",", sentinel, "body", sentinel), lit("]}")
    )
    schema = f"bodies array<{BODY_SCHEMA}>, fault string"
    hashed = responses.withColumn("digest", md5("body"))
    parsed = hashed.withColumn(
        "parsed", from_json(wrapped, schema, STRICT_JSON_OPTIONS)
    )

    opening, body, closing = (get("parsed.bodies", index) for index in range(3))
    sentinels_match = (opening["error"] == col("digest")) & (
        closing["error"] == col("digest")
    )
    # A type mismatch also fills the corrupt record column, but the rest of the body is usable.
    is_well_formed = (
        col("parsed.fault").isNull() | try_parse_json("parsed.fault").isNotNull()
    )
    is_readable = body.isNotNull() & sentinels_match.eqNullSafe(True) & is_well_formed
    return parsed.withColumn("is_readable", is_readable).select(
        "response_id",
        "fetched_at",
        "search_phrase",
        "is_readable",
        (col("is_readable") & body["error"].isNotNull()).alias("has_error"),
        when(col("is_readable"), transform(body["items"], _parse_result)).alias(
            "results"
        ),
        when(~col("is_readable"), col("body")).alias("body"),
    )


def _parse_result(item: Column) -> Column:
    snippet = item["snippet"]
    return struct(
        item["id"]["videoId"].alias("video_id"),
        snippet["title"].alias("title"),
        coalesce(snippet["description"], lit("")).alias("description"),
        snippet["channelTitle"].alias("channel_title"),
        parse_iso_seconds(snippet["publishedAt"]).alias("published_at"),
    )


def is_valid(result: Column) -> Column:
    """Check that a result has all the fields required for a raw video row."""
    return (
        result["video_id"].isNotNull()
        & result["title"].isNotNull()
        & result["channel_title"].isNotNull()
        & result["published_at"].isNotNull()
    )


def result_count(valid: bool) -> Column:
    """Count a parsed response's valid results, or its invalid results if `valid` is False."""
    return size(F.filter(_results_or_empty(), lambda result: is_valid(result) == valid))


def _results_or_empty() -> Column:
    return coalesce("results", array())


def flatten_results(parsed: DataFrame) -> DataFrame:
    """Explode each parsed response into one row per result, valid or not, with 1-based positions."""
    # Exploding the bare column would make Spark add a non-empty filter that reparses each body.
    exploded = parsed.select(
        "*", posexplode(_results_or_empty()).alias("index", "result")
    )
    return exploded.select(
        "response_id",
        (col("index") + 1).alias("item_position"),
        "search_phrase",
        "fetched_at",
        "result.*",
        is_valid(col("result")).alias("is_valid"),
    )


def with_keyword_hits(
    results: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return valid results with their matched keywords in `mentioned_foods` ('' if none match)."""
    with_text = results.filter("is_valid").withColumn("text", searchable_text())
    hits = substring_hits(col("text"), vocabulary.keywords)
    return with_text.withColumn("mentioned_foods", with_pushdown_barrier(hits)).drop(
        "text"
    )


def food_results(
    parsed: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return valid results whose title or description contains a keyword as a substring."""
    return with_keyword_hits(flatten_results(parsed), vocabulary).filter(
        "mentioned_foods != ''"
    )

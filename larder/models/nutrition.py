"""Nutrition table lookups and revision history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from larder.functions.foods import (
    CALORIES_PER_GRAM,
    NUTRIENTS,
    calorie_pct,
    nutrient_or_zero,
)
from larder.functions.text import normalize_name
from larder.operators.as_of import join_as_of
from larder.operators.counting import union_by_name
from larder.operators.ranking import RANGE_ID_COLUMN, first_per_key, range_partition
from larder.operators.skew import join_skewed, lookup
from larder.scratch import materialize

REVISION_ORDER = ("revised_at", "revision_id")


def deduplicate_entries_by_name(raw_foods: DataFrame) -> DataFrame:
    """Keep the entry with the smallest fdc_id for each normalised, non-empty food_name."""
    normalised = raw_foods.withColumn("food_name", normalize_name("food_name")).filter(
        "food_name != ''"
    )
    return first_per_key(normalised, ["food_name"], ["fdc_id"])


def filter_entries_by_food(foods: DataFrame, raw_foods: DataFrame) -> DataFrame:
    """Return all entries whose normalised name matches a food_name in `foods`."""
    normalised = raw_foods.withColumn("food_name", normalize_name("food_name"))
    return join_skewed(normalised, foods, "food_name", "left_semi")


def with_nutrition(foods: DataFrame, raw_foods: DataFrame) -> DataFrame:
    """Add usda_fdc_id and nutrients to `foods` (one row per food_name). Missing nutrients are 0."""
    return foods.join(
        deduplicate_entries_by_name(raw_foods), "food_name", "left"
    ).select(
        *foods.columns,
        col("fdc_id").alias("usda_fdc_id"),
        *[nutrient_or_zero(nutrient).alias(nutrient) for nutrient in NUTRIENTS],
    )


def compute_calorie_shares(raw_foods: DataFrame) -> DataFrame:
    """Compute each entry's uncapped percentage of calories from protein, carbohydrate and fat."""
    shares = [
        calorie_pct(nutrient, nutrient, "calories").alias(
            f"{nutrient.removesuffix('_g')}_pct"
        )
        for nutrient in CALORIES_PER_GRAM
    ]
    normalised_name = normalize_name("food_name").alias("food_name_normalized")
    return raw_foods.distinct().select("fdc_id", normalised_name, *shares)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each entry's latest revision by revised_at, breaking ties by highest revision_id."""
    return first_per_key(revisions, ["fdc_id"], [desc(name) for name in REVISION_ORDER])


def join_nutrition_as_of(
    facts: DataFrame, raw_foods: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Join each named fact to the version of its nutrition entry that was valid at publication.

    Entries are matched on their original names. Missing nutrients are 0, as in the food dimension.
    """
    entries = deduplicate_entries_by_name(raw_foods).select("food_name", "fdc_id")
    mentions = facts.select("video_id", "food_name", "published_at")
    joined = materialize(lookup(mentions, entries, "food_name", "left"), "linked-facts")
    versions = materialize(build_version_history(raw_foods, revisions), "versions")
    return join_as_of(
        joined, versions, "fdc_id", at="published_at", since="valid_from"
    ).select(
        "video_id",
        "food_name",
        "published_at",
        col("fdc_id").alias("usda_fdc_id"),
        "version",
        "valid_from",
        "valid_to",
        *[nutrient_or_zero(nutrient).alias(nutrient) for nutrient in NUTRIENTS],
    )


def build_version_history(raw_foods: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build each entry's SCD Type 2 nutrient history, with version numbers and validity intervals.

    The raw_foods row is the first version and has a null valid_from. Consecutive duplicate states
    are dropped. To avoid sorting an entry's full history in one task, states are range-partitioned
    evenly and compared within each chunk (one entry's rows in one range). Per-chunk summaries
    then reconcile versions across chunk boundaries.
    """
    nutrients = struct(*NUTRIENTS).alias("nutrients")
    original = raw_foods.select("fdc_id", nutrients)
    revised = revisions.select("fdc_id", nutrients, "revised_at", "revision_id")
    key_cols = ["fdc_id", "revised_at"]
    states = first_per_key(
        union_by_name([original, revised]), key_cols, [desc("revision_id")]
    )
    chunk_window = Window.partitionBy("fdc_id", RANGE_ID_COLUMN).orderBy("revised_at")

    # Keep each chunk's first state for now: deduplicating it requires the previous chunk.
    candidates = (
        range_partition(states, key_cols)
        .withColumn("before", lag("nutrients").over(chunk_window))
        .filter(~col("nutrients").eqNullSafe(col("before")))
        .select(
            "fdc_id",
            RANGE_ID_COLUMN,
            "nutrients",
            "revised_at",
            row_number().over(chunk_window).alias("place"),
            lead("revised_at").over(chunk_window).alias("next_in_piece"),
        )
    )
    version = col("versions_before") + col("place") - col("repeats")
    valid_to = coalesce("next_in_piece", "next_after_piece")
    # Safe to broadcast: only entries that span ranges have boundary rows, at most two per range.
    return (
        candidates.join(
            broadcast(_compute_chunk_boundaries(candidates)),
            ["fdc_id", RANGE_ID_COLUMN],
            "left",
        )
        .fillna(0, ["repeats", "versions_before"])
        .filter(col("place") > col("repeats"))
        .select(
            "fdc_id",
            version.cast("int").alias("version"),
            "nutrients.*",
            col("revised_at").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def _compute_chunk_boundaries(candidates: DataFrame) -> DataFrame:
    """Compute boundary metadata for each chunk of an entry that spans several ranges.

    `repeats` flags a first state that duplicates the previous chunk's last, `versions_before`
    counts versions in earlier chunks, and `next_after_piece` is the time of the next change after
    the chunk.
    """
    chunks = candidates.groupBy("fdc_id", RANGE_ID_COLUMN).agg(
        count("*").alias("states"),
        min_by("nutrients", "place").alias("opening"),
        max_by("nutrients", "place").alias("closing"),
        F.min("revised_at").alias("first_at"),
        F.min("next_in_piece").alias("second_at"),
    )
    asc_window = Window.partitionBy("fdc_id").orderBy(RANGE_ID_COLUMN)
    desc_window = Window.partitionBy("fdc_id").orderBy(desc(RANGE_ID_COLUMN))
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)

    duplicate_flag = (
        col("opening").eqNullSafe(lag("closing").over(asc_window)).cast("int")
    )
    first_change = when(col("repeats") == 0, col("first_at")).otherwise(
        col("second_at")
    )
    versions_before = F.sum(col("states") - col("repeats")).over(preceding_window)
    return (
        chunks.withColumn("repeats", duplicate_flag)
        .select(
            "fdc_id",
            RANGE_ID_COLUMN,
            "repeats",
            versions_before.alias("versions_before"),
            F.min(first_change).over(following_window).alias("next_after_piece"),
        )
        .filter(
            col("versions_before").isNotNull() | col("next_after_piece").isNotNull()
        )
    )

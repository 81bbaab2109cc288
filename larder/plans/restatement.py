"""Merge stored foods that have become synonyms, without rebuilding the star schema.

New names are inserted first, then facts are rekeyed, and only then are the old names deleted. This
order never leaves orphaned facts, and an interrupted restatement can be completed by rerunning it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from larder.matching.terms import resolve_synonym_chains
from larder.operators.counting import union_by_name
from larder.operators.keys import composite_key
from larder.operators.ranking import first_per_key
from larder.operators.skew import join_skewed, lookup
from larder.plans.star_schema import HIGHEST_RETIRED_KEY, StarSchema
from larder.scratch import materialize
from larder.sources.table import IS_DELETED, Table


def find_food_renames(dim_foods: DataFrame, food_terms: DataFrame) -> DataFrame:
    """Return `food_key` and `new_name` for foods whose synonym chain resolves to another name."""
    resolved = resolve_synonym_chains(food_terms).filter("target IS NOT NULL")
    renamed = dim_foods.join(resolved, col("food_name") == col("node"))
    return materialize(
        renamed.select("food_key", col("target").alias("new_name")), "renames"
    )


def restate_foods(star: StarSchema, renames: DataFrame) -> dict[str, int]:
    """Apply renames from `find_food_renames` and return the number of rows written per model.

    Only facts for the affected foods are shuffled, and only changed facts are written.
    """
    foods = star.warehouse["dim_foods"]
    facts = star.warehouse["fact_mentions"]
    inserted = star.add_foods(renames.select(col("new_name").alias("food_name")))
    new_keys = foods.read().selectExpr("food_name AS new_name", "food_key AS new_key")
    key_mapping = join_skewed(renames, new_keys, "new_name").select(
        "food_key", "new_key"
    )
    restated = facts.upsert(_build_fact_changes(facts.read(), key_mapping))
    deleted = _delete_replaced_foods(foods, renames)
    return {
        "dim_foods": inserted + deleted,
        "fact_mentions": restated,
        **star.build(["food_mart"]),
    }


def _build_fact_changes(facts: DataFrame, key_mapping: DataFrame) -> DataFrame:
    """Return tombstones for the old keys, plus the rekeyed facts that survive deduplication.

    When a video's facts collide on a new key, keep the latest. Ties go to the fact that already
    has that key.
    """
    identity_mapping = key_mapping.selectExpr(
        "new_key AS food_key", "new_key"
    ).distinct()
    affected = materialize(
        lookup(facts, key_mapping.union(identity_mapping), "food_key"),
        "concerned-facts",
    )
    is_rekeyed = col("food_key") != col("new_key")
    order = [desc("published_at"), is_rekeyed, desc("loaded_at"), "food_key"]
    upserts = first_per_key(affected, ["video_id", "new_key"], order).filter(is_rekeyed)
    keys = {
        "food_key": col("new_key"),
        "mention_key": composite_key("video_id", "new_key"),
    }
    tombstones = affected.filter(is_rekeyed).withColumn(IS_DELETED, lit(True))
    return union_by_name([upserts.withColumns(keys), tombstones]).drop("new_key")


def _delete_replaced_foods(foods: Table, renames: DataFrame) -> int:
    replaced = foods.read().join(renames, "food_key", "left_semi")
    (max_key,) = replaced.agg(F.max("food_key")).first()
    if max_key is None:
        return 0
    metadata = {
        HIGHEST_RETIRED_KEY: max(
            max_key, foods.version().notes.get(HIGHEST_RETIRED_KEY, 0)
        )
    }
    return foods.upsert(replaced.withColumn(IS_DELETED, lit(True)), **metadata)


def build_restatement_report(
    mart: DataFrame, old_mart: DataFrame, old_foods: DataFrame, renames: DataFrame
) -> DataFrame:
    """Return the restated mart with each food's number of source foods and prior count and key."""
    name = coalesce("new_name", "food_name").alias("food_name")
    count_before = F.sum(
        when(col("new_name").isNull(), col("video_mention_count")).otherwise(0)
    )
    source_counts = (
        old_mart.join(renames, "food_key", "left")
        .groupBy(name)
        .agg(count("*").alias("source_foods"), count_before.alias("count_before"))
    )
    old_keys = old_foods.select("food_name", col("food_key").alias("key_before"))
    return (
        mart.join(source_counts, "food_name")
        .join(old_keys, "food_name", "left")
        .select(
            "food_key",
            "food_name",
            "video_mention_count",
            "first_mentioned",
            "last_mentioned",
            "mention_rank",
            "usda_calories",
            "source_foods",
            "count_before",
            "key_before",
        )
    )

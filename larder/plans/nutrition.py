"""Read, initialize and update the warehouse's nutrition table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from larder.models.nutrition import REVISION_ORDER, get_latest_revisions
from larder.operators.merge import changed_rows
from larder.sources.inputs import read_input
from larder.sources.table import Table
from larder.sources.warehouse import Warehouse


def get_current_nutrition(warehouse: Warehouse, input_dir: str) -> DataFrame:
    """Return the nutrition entries used to enrich foods, with any stored revisions applied.

    A renamed entry keeps its original name here so that existing food matches are preserved.
    """
    table = warehouse["nutrition"]
    raw_foods = read_input(warehouse.spark, input_dir, "raw_foods")
    if not table.exists():
        return raw_foods
    original_names = raw_foods.select(
        "fdc_id", col("food_name").alias("first_name")
    ).distinct()
    return (
        table.read()
        .join(original_names, "fdc_id", "left")
        .withColumn("food_name", coalesce("first_name", "food_name"))
        .drop("first_name")
    )


def init_nutrition_table(warehouse: Warehouse, raw_foods: DataFrame) -> Table:
    """Return the nutrition table, seeding it from deduplicated `raw_foods` if it does not exist."""
    table = warehouse["nutrition"]
    if not table.exists():
        table.replace(raw_foods.distinct())
    return table


def apply_revisions(table: Table, revisions: DataFrame) -> int:
    """Upsert each entry's latest revision unless a newer one is stored; return the count written.

    Columns found only in `revisions` are added to the table's schema. Revisions are compared with
    the stored one, so the upsert is idempotent and independent of delivery order.
    """
    latest_revisions = get_latest_revisions(revisions)
    stored = table.read_for_merge(revisions, "fdc_id")
    return table.upsert(
        changed_rows(latest_revisions, stored, "fdc_id", REVISION_ORDER)
    )

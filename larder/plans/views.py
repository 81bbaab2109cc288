"""Run ad hoc SQL against the tables and views currently available in a warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from threading import RLock

from pyspark.sql import DataFrame

from larder.models.staging import stage_raw_videos, build_views
from larder.plans.nutrition import get_current_nutrition
from larder.plans.star_schema import MODELS
from larder.sources.warehouse import Warehouse
from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary

VIDEOS_WITHOUT_FOOD = """
WITH video_years AS (SELECT video_id, year, count(*) AS loads FROM stage_videos GROUP BY ALL),
with_food AS (SELECT DISTINCT video_id, true AS has_food FROM food_mentions),
videos AS (
    SELECT year, sum(loads) AS staged_rows, count(*) AS video_count,
        count_if(has_food IS NULL) AS videos_without_food
    FROM video_years LEFT JOIN with_food USING (video_id) GROUP BY year
),
mentions AS (
    SELECT year, count(*) AS mention_count, count(DISTINCT food_name) AS food_count
    FROM food_mentions GROUP BY year
)
SELECT year, staged_rows, video_count, videos_without_food,
    ifnull(mention_count, 0) AS mention_count, ifnull(food_count, 0) AS food_count
FROM videos LEFT JOIN mentions USING (year)
"""

# Temp views are shared by all threads in a session, so lock them until a statement is resolved.
_view_lock = RLock()


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register `tables` by name as temporary views for `spark.sql`."""
    with _view_lock:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)


def run_sql(
    statement: str,
    warehouse: Warehouse,
    input_dir: str,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Run a Spark SQL statement against the current tables.

    The views stage_videos and food_mentions need only the raw videos, so they work on an empty
    warehouse. Other sources and the stored models can be queried if they exist.
    """
    tables = warehouse.sources(input_dir)
    if "raw_foods" in tables:
        tables["raw_foods"] = get_current_nutrition(warehouse, input_dir)
    tables |= build_views(
        stage_raw_videos(warehouse.read_or_input("raw_videos", input_dir)), vocabulary
    )
    tables |= {
        model: warehouse[model].read() for model in MODELS if warehouse[model].exists()
    }
    with _view_lock:
        register_views(tables)
        return warehouse.spark.sql(statement)

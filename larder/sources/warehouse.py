"""The warehouse: a directory of named tables, with the key and layout options for each."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.scratch import scratch_path
from larder.session import run_in_parallel
from larder.sources.folders import Folder
from larder.sources.inputs import SCHEMAS, input_path, read_input
from larder.sources.table import Table

# Tables that are seeded from input tables and appended to by every load.
LOADED_TABLES = ("raw_videos", "processed_videos")


def clustered_by_publication(facts: DataFrame) -> DataFrame:
    """Range-partition and sort facts by published_at; the fact key splits skewed timestamps."""
    sort_columns = ("published_year", "published_at", "video_id", "food_key")
    return facts.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


# Tables not listed here have no key and no special layout.
TABLE_OPTIONS = {
    "raw_videos": {"tracked": "published_at"},
    "nutrition": {"key": ["fdc_id"]},
    "dim_channels": {"key": ["channel_title_normalized"]},
    "dim_foods": {"key": ["food_name_normalized"]},
    "fact_mentions": {
        "key": ["mention_key"],
        "partition_by": ["published_year"],
        "layout": clustered_by_publication,
    },
    "screened_videos": {"partition_by": ["verdict"]},
    "running_food_counts": {"key": ["food_name"]},
    "running_weekly_mentions": {"key": ["week_start", "food_name"]},
    "running_load_quality": {"key": ["load_date"]},
}


class Warehouse:
    """A set of tables under one root directory; `warehouse["dim_foods"]` returns a `Table`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def __getitem__(self, name: str) -> Table:
        if name not in self._tables:
            options = TABLE_OPTIONS.get(name, {})
            self._tables[name] = Table(self.spark, f"{self.path}/{name}", **options)
        return self._tables[name]

    def read_or_input(self, name: str, data_dir: str) -> DataFrame:
        """Read a warehouse table, falling back to its input table if it does not exist yet."""
        table = self[name]
        return (
            table.read() if table.exists() else read_input(self.spark, data_dir, name)
        )

    def sources(self, data_dir: str) -> dict[str, DataFrame]:
        """Return `read_or_input` for each input table in the warehouse or `data_dir`, by name."""
        return {
            name: self.read_or_input(name, data_dir)
            for name in SCHEMAS
            if self[name].exists()
            or Folder(self.spark, input_path(data_dir, name)).exists()
        }

    def seed(self, data_dir: str, *names: str) -> Warehouse:
        """Seed the named tables from their input tables, skipping any that already exist."""
        copy_tasks = [
            partial(self[name].replace, read_input(self.spark, data_dir, name))
            for name in names
            if not self[name].exists()
        ]
        run_in_parallel(self.spark, *copy_tasks)
        return self

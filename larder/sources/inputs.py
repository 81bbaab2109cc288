"""Input table readers and their explicit schemas. Schemas are never inferred from the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.sources.folders import Folder

SCHEMAS = {
    "raw_videos": (
        "video_id string, title string, description string, channel_title string, "
        "published_at timestamp_ntz, url string, mentioned_foods string, year int, "
        "loaded_at timestamp_ntz"
    ),
    "processed_videos": "video_id string, processing_status string",
    "search_responses": (
        "response_id bigint, fetched_at timestamp_ntz, search_phrase string, body string"
    ),
    "raw_foods": (
        "fdc_id bigint, food_name string, protein_g double, carbs_g double, fat_g double, "
        "calories double"
    ),
    "food_revisions": (
        "revision_id bigint, fdc_id bigint, food_name string, protein_g double, carbs_g double, "
        "fat_g double, calories double, fiber_g double, revised_at timestamp_ntz"
    ),
    "food_labels": "fdc_id bigint, food_class string",
    "food_terms": "term string, food_name string",
}

# Approximate maximum size of a Parquet row group, the smallest unit a task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024

# Below this size, processing the data in a single task is faster than repartitioning it.
MIN_REPARTITION_BYTES = 1024 * 1024


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`, either a Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, partitioned for costly per-row work such as parsing or text search."""
    return scan_repartitioned(spark, input_path(data_dir, name), SCHEMAS[name])


def scan_repartitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at `path` with enough partitions to use all cores.

    A small table with few files may fit in one row group and be processed by a single task, so it
    is repartitioned across all cores. Other tables are split by the scan and are not shuffled.
    """
    df = spark.read.schema(schema).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = Folder(spark, path).size()
    if (
        MIN_REPARTITION_BYTES < size_bytes <= ROW_GROUP_BYTES
        and len(df.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores)
    return df


def stream_files(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the table `name` from a directory that receives new Parquet files."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(SCHEMAS[name]).options(**rate_limit).parquet(source_dir)
    )

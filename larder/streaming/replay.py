"""Replay archived tables through the streaming jobs to backfill a warehouse."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from larder.functions.times import timestamp_ntz_literal
from larder.scratch import scratch_path
from larder.sources.inputs import input_path, read_input, stream_files

REPLAY_BATCHES = 3


def replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Read an input table as a stream of approximately `num_batches` micro-batches.

    The file source reads whole files, so a table with too few files is first copied into smaller
    ones. Otherwise the table is streamed in place.
    """
    df = read_input(spark, data_dir, table_name)
    path = input_path(data_dir, table_name)
    num_files = len(df.inputFiles())
    if num_files < max(num_batches, 2):
        path = scratch_path(spark, table_name)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    return stream_files(
        spark, path, table_name, files_per_batch=math.ceil(num_files / num_batches)
    )


def split_by_fetch_time(
    responses: DataFrame, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split `responses` into up to `num_batches` similarly sized batches, in fetched_at order."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    if not probabilities:
        return [responses]
    quantiles = responses.agg(percentile_approx("fetched_at", probabilities)).first()[0]
    cutoff_conditions = [
        col("fetched_at") >= timestamp_ntz_literal(cutoff)
        for cutoff in sorted(set(quantiles or []))
    ]
    return [
        responses.filter(start & ~end)
        for start, end in pairwise([lit(True), *cutoff_conditions, lit(False)])
    ]

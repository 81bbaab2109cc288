"""Joins and deduplication for data with skewed keys."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from larder.scratch import materialize


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df`, which has few rows per key, without forcing a key into one task.

    Spark broadcasts `lookup_df` if it is under the broadcast threshold. Otherwise, adaptive query
    execution splits a hot key's partition across tasks, unless the step before or after the join
    shares its partitioning. Wrapping the join key in a struct ensures that neither does.
    """
    keyed_df = (
        lookup_df.filter(col(key).isNotNull()).withColumn("_key", struct(key)).drop(key)
    )
    return df.join(keyed_df, struct(key) == col("_key"), how).drop("_key")


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Materialize a derived `lookup_df`, then join it with `join_skewed`.

    Spark cannot estimate its size until it is materialized. Doing that first lets Spark choose a
    broadcast join before it has shuffled `df` unnecessarily.
    """
    return join_skewed(df, materialize(lookup_df, "lookup"), key, how)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears.

    Streaming `distinct` shuffles all duplicates of a row to one task, and no built-in operator can
    reduce them beforehand. Each task therefore deduplicates within each Arrow batch first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).distinct()

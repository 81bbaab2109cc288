"""Run a streaming query until it has processed all available data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from larder.scratch import short_lived_scratch
from larder.session import is_local
from larder.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Exact counts that never drop late rows require unbounded state. These settings keep the state on
# executor disks instead of the heap, and checkpoint only the changes from each micro-batch.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    write_batch: Callable[[DataFrame], object],
    output_mode: str = "append",
) -> int:
    """Call `write_batch` on each available micro-batch, then stop and return the batch count.

    The checkpoint is stored in the warehouse under `job_name`, so the next call resumes from it.
    An interrupted micro-batch is retried, so `write_batch` must be idempotent.
    """
    completed_batch_ids = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            write_batch(batch_df)
        completed_batch_ids.append(batch_id)
        log.info("%s stored batch %d", job_name, batch_id)

    spark = stream.sparkSession
    shuffle_settings = {"spark.sql.shuffle.partitions": str(_default_partitions(spark))}
    with _with_default_settings(spark, ROCKSDB_STATE_SETTINGS | shuffle_settings):
        query = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{warehouse.path}/_streams/{job_name}")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return len(completed_batch_ids)


def _default_partitions(spark: SparkSession) -> int:
    """Use one shuffle partition per core: each has a state store that AQE cannot merge or split.

    A cluster may still be scaling up, so outside local mode use at least Spark's default of 200.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, 200)


@contextmanager
def _with_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A stream copies them at startup."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)

"""Intermediate results, kept in the folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from larder.session import is_local
from larder.sources.folders import Folder

_scratch_dir_override: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives their loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that the whole cluster shares."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    app_dir = _app_scratch_dir(shared_dir(spark))
    Folder(spark, app_dir).create_until_exit()
    return f"{_scratch_dir_override.get() or app_dir}/{label}-{uuid.uuid4().hex}"


def persistent_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory that is retained after the application exits."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect intermediate results to a new directory that is deleted when the block exits."""
    path = scratch_path(spark, "batch")
    token = _scratch_dir_override.set(path)
    try:
        yield
    finally:
        _scratch_dir_override.reset(token)
        Folder(spark, path).remove()


@cache
def _app_scratch_dir(shared: str) -> str:
    return f"{shared.rstrip('/')}/larder-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, label: str, options: Mapping[str, Any] | None = None
) -> DataFrame:
    """Compute `df` once, write it to Parquet in the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss and gives Spark accurate size
    statistics. `options` are passed to the Parquet writer.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return it with the named aggregates, computed in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns), label), observation.get


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(df, label, count=count("*"))
    return materialized_df, metrics["count"]

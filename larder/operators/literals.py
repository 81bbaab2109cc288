"""Literal columns and DataFrames for small config lists, such as keywords or test names."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def literal_array(rows: Iterable[Mapping[str, Any]], schema: str) -> Column:
    """Convert `rows` to a literal array of structs. Supports date and timestamp values."""
    rows_json = json.dumps(list(rows), default=lambda value: value.isoformat())
    return from_json(lit(rows_json), f"array<struct<{schema}>>")


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a DataFrame with `rows` embedded as a literal in the query plan.

    Unlike `createDataFrame`, this starts no Python workers and the planner knows that it is small.
    """
    return spark.range(0, 1, 1, 1).select(inline(literal_array(rows, schema)))

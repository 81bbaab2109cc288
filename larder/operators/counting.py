"""Row counts for multiple DataFrames in a single job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from larder.operators.literals import literal_dataframe


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result replaces a chain of outer joins with a single shuffle that allows
    map-side partial aggregation.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def total(column: str) -> Column:
    """Sum a count column under the same name, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0)).alias(column)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the table_name and row_count of each table, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    names = literal_dataframe(
        spark, [{"table_name": name} for name in tables], "table_name string"
    )
    tagged_dfs = [
        df.select(lit(name).alias("table_name"), lit(1).alias("row_count"))
        for name, df in tables.items()
    ]
    return (
        union_by_name([names, *tagged_dfs])
        .groupBy("table_name")
        .agg(total("row_count"))
    )

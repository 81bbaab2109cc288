"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat,
    conv,
    greatest,
    lit,
    md5,
    row_number,
    substring,
)

# Number of leading hex digits of the natural key's MD5 hash used as the row's bucket ID.
BUCKET_HEX_DIGITS = 3
NUM_KEY_BUCKETS = 16**BUCKET_HEX_DIGITS


def with_surrogate_keys(
    df: DataFrame,
    column: str,
    natural_key: str,
    existing: DataFrame | None = None,
    above: int = 0,
) -> DataFrame:
    """Fill a null or missing `column` with unique keys greater than `above` and `existing` keys.

    Rows are bucketed by a hash of the natural key, and bucket `i` assigns the offsets `i`,
    `i + NUM_KEY_BUCKETS`, and so on. This takes one pass and no coordination between tasks. Keys
    are deterministic, so a retried task produces the same values, but they are not contiguous.
    """
    if column not in df.columns:
        df = df.withColumn(column, lit(None).cast("bigint"))
    max_key = lit(above)
    if existing is not None:
        max_key = existing.agg(greatest(F.max(column), max_key)).scalar()
    bucket = conv(substring(md5(natural_key), 1, BUCKET_HEX_DIGITS), 16, 10).cast("int")
    bucket_window = Window.partitionBy("_lane").orderBy(
        asc_nulls_first(column), natural_key
    )
    row_index = row_number().over(bucket_window).cast("bigint") - 1
    key = coalesce(column, max_key + row_index * NUM_KEY_BUCKETS + col("_lane") + 1)
    other_cols = [name for name in df.columns if name != column]
    return df.withColumn("_lane", bucket).select(key.alias(column), *other_cols)


def composite_key(*columns: str) -> Column:
    """Concatenate columns with underscores. Return null if any is null, to avoid partial keys."""
    parts = [part for name in columns for part in (lit("_"), col(name).cast("string"))]
    return concat(*parts[1:])

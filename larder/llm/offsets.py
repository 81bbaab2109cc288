"""Distributed prefix sums over a global ordering, without a single-partition sort of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from larder.operators.ranking import RANGE_ID_COLUMN, range_partition


def with_offsets(
    df: DataFrame, order_by: Sequence[str], size_col: str, offset_col: str
) -> DataFrame:
    """Add `offset_col`, the sum of `size_col` over all preceding rows when sorted by `order_by`.

    Computes a prefix sum within each range partition, then adds the totals of earlier partitions.
    """
    partitioned = range_partition(df, order_by)

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        return F.sum(size_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(size_col)

    # One row per shuffle partition, so small enough for an unpartitioned window and a broadcast.
    totals = partitioned.groupBy(RANGE_ID_COLUMN).agg(F.sum(size_col).alias(size_col))
    range_offsets = totals.select(
        RANGE_ID_COLUMN,
        exclusive_prefix_sum(Window.orderBy(RANGE_ID_COLUMN)).alias(offset_col),
    )
    local_offset = exclusive_prefix_sum(
        Window.partitionBy(RANGE_ID_COLUMN).orderBy(*order_by)
    )
    result = partitioned.join(broadcast(range_offsets), RANGE_ID_COLUMN).withColumn(
        offset_col, col(offset_col) + local_offset
    )
    return result.drop(RANGE_ID_COLUMN)

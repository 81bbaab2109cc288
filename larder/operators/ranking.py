"""Top-k and ranking operators that avoid sorting all rows in a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from larder.scratch import materialize

SortOrder = Sequence[Column | str]

RANGE_ID_COLUMN = "_range"


def top_k_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows per key, ranked from 1 in `rank_col`.

    Spark plans this pattern as a window group limit before the shuffle, so each task emits at most
    `k` rows per key regardless of input size, and columns unused downstream are never shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row per key according to `order_by`."""
    return top_k_per_key(df, key_cols, order_by, 1, "_place").drop("_place")


def global_top_k(
    df: DataFrame, order_by: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows overall, ranked from 1. Each task keeps only its local top `k`."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank_col), "*")


def range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Partition `df` by `order_by` into similarly sized ranges, identified by RANGE_ID_COLUMN.

    Range boundaries are sampled and vary between attempts, so the result is materialized first.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        RANGE_ID_COLUMN, spark_partition_id()
    )
    return materialize(partitioned_df, "ranges")


def with_global_ranks(
    df: DataFrame, order_by: SortOrder, rank_specs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rank all rows from 1 by `order_by`, which must not produce ties.

    `rank_specs` maps each new rank column to its low-cardinality grouping columns; an empty list
    ranks across all rows. Each rank is the row number within a range partition, offset by the row
    counts of the preceding partitions.
    """
    partitioned_df = range_partition(df, order_by)
    offset_keys = [
        RANGE_ID_COLUMN,
        *sorted({name for group_cols in rank_specs.values() for name in group_cols}),
    ]

    # One row per shuffle partition and group: small enough for a single window and a broadcast.
    group_counts = partitioned_df.groupBy(*offset_keys).count()
    offsets = group_counts.select(
        *[col(name).alias(f"_of_{name}") for name in offset_keys],
        *[
            _rank_offset(group_cols).alias(f"_before_{rank_col}")
            for rank_col, group_cols in rank_specs.items()
        ],
    )
    join_condition = [col(name).eqNullSafe(col(f"_of_{name}")) for name in offset_keys]

    def compute_rank(rank_col: str, group_cols: Sequence[str]) -> Column:
        local_rank = F.row_number().over(
            Window.partitionBy(RANGE_ID_COLUMN, *group_cols).orderBy(*order_by)
        )
        return (col(f"_before_{rank_col}") + local_rank).alias(rank_col)

    return partitioned_df.join(broadcast(offsets), join_condition).select(
        *df.columns,
        *[
            compute_rank(rank_col, group_cols)
            for rank_col, group_cols in rank_specs.items()
        ],
    )


def _rank_offset(group_cols: Sequence[str]) -> Column:
    preceding_ranges = (
        Window.partitionBy(*group_cols)
        .orderBy(RANGE_ID_COLUMN)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("count").over(preceding_ranges), lit(0))

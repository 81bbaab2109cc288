"""Cogroup probes and index entries by cell, in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from larder.llm.workers import prepare_workers
from larder.operators.skew import join_skewed
from larder.scratch import materialize


class JoinSide(NamedTuple):
    """A materialized join input keyed by `cell`, with its row identifier column and rows per tile."""

    rows: DataFrame
    identity: str
    tile_rows: int


def search_in_tiles(
    entries: JoinSide,
    probes: JoinSide,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `search_fn` to tiles that cover each (entry, probe) pair in a cell exactly once.

    A cell forms a single tile unless one side exceeds its tile size. That side is salted by hash
    and the other is replicated for each salt value, which spreads a hot cell across many tasks.
    """
    prepare_workers(entries.rows.sparkSession)

    def count_splits(side: JoinSide, output_col: str) -> DataFrame:
        return side.rows.groupBy("cell").agg(
            ceil(count("*") / side.tile_rows).alias(output_col)
        )

    grid = materialize(
        count_splits(entries, "across").join(count_splits(probes, "down"), "cell"),
        "tiles",
    )

    def group_by_tile(side: JoinSide, salt_col: str, replica_col: str) -> GroupedData:
        salted = join_skewed(side.rows, grid, "cell").select(
            *[col(name).alias(name) for name in side.rows.columns],
            pmod(xxhash64(side.identity), col(salt_col)).alias(salt_col),
            explode(sequence(lit(0), col(replica_col) - 1)).alias(replica_col),
        )
        return salted.groupBy("cell", "across", "down")

    tiles = group_by_tile(entries, "across", "down").cogroup(
        group_by_tile(probes, "down", "across")
    )
    return tiles.applyInArrow(search_fn, schema)

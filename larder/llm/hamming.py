"""Hamming-distance search over fingerprints using pigeonhole partitioning and verification.

Each partition's keys are split into cells by their trailing bits. A probe is shuffled only to the
cells within its threshold; flips of the remaining bits are enumerated inside the task. Each task
merges verified pairs with union-find and returns the resulting forest, so a cluster of near
duplicates produces one edge per member instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.llm.arrays import chunk_by_size, splitmix64, expand_spans
from larder.llm.pigeonhole import (
    allocate_thresholds,
    choose_partitions,
    flips,
    gather_bits,
)
from larder.llm.tiles import JoinSide, search_in_tiles
from larder.llm.workers import share
from larder.scratch import materialize, materialize_with_count

# Target number of fingerprints per cell.
CELL_ROWS = 2**15

# Number of lookups or comparisons a task performs at once.
MAX_PAIRS_PER_CHUNK = 2**20

# In buckets larger than this, a probe skips entries already in its connected component.
DENSE_BUCKET_SIZE = 16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return edges (`a`, `b`) between `fingerprint` values.

    The edges have the same connected components as the graph of all pairs within Hamming
    distance `max_distance`.
    """
    distinct, num_distinct = materialize_with_count(
        fingerprints.select("fingerprint").distinct(), "distinct"
    )
    if not num_distinct:
        return distinct.selectExpr("fingerprint AS a", "fingerprint AS b")
    partitions = share(
        distinct.sparkSession, choose_partitions(distinct, num_distinct, max_distance)
    )
    min_width = min(len(partition.bits) for partition in partitions.value)
    cell_bits = min(max(math.ceil(math.log2(num_distinct / cell_rows)), 0), min_width)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            costs = [
                partition.costs(values, num_distinct) for partition in partitions.value
            ]
            for partition_id, thresholds in enumerate(allocate_thresholds(costs)):
                bits = partitions.value[partition_id].bits
                home_cells = partition_id << cell_bits | gather_bits(
                    values, bits[len(bits) - cell_bits :]
                )
                yield from _generate_probes(values, home_cells, thresholds, cell_bits)

    def search(entries: pa.Table, probes: pa.Table) -> pa.Table:
        edges = np.empty((2, 0), np.int64)
        if len(entries):
            bits = partitions.value[entries["cell"][0].as_py() >> cell_bits].bits
            values = entries["fingerprint"].to_numpy(), probes["fingerprint"].to_numpy()
            tile = _TileIndex(*values, bits[: len(bits) - cell_bits], max_distance)
            edges = tile.links(probes["threshold"].to_numpy())
        return pa.table({"a": edges[0], "b": edges[1]})

    schema = "cell bigint, fingerprint bigint, threshold bigint, home boolean"
    assignments = materialize(distinct.mapInArrow(assign_cells, schema), "visits")
    entries = assignments.filter("home").select("cell", "fingerprint")
    probes = assignments.filter(col("threshold") >= 0).drop("home")
    return search_in_tiles(
        JoinSide(entries, "fingerprint", 2 * cell_rows),
        JoinSide(probes, "fingerprint", 8 * cell_rows),
        search,
        "a bigint, b bigint",
    )


def _generate_probes(
    values: np.ndarray, home_cells: np.ndarray, thresholds: np.ndarray, cell_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint for its home cell and all cells in range, with remaining thresholds."""
    for threshold in np.unique(thresholds).tolist():
        masks = flips(cell_bits, max(threshold, 0))
        selected = np.flatnonzero(thresholds == threshold)
        for chunk in chunk_by_size(
            np.full(len(selected), len(masks)), MAX_PAIRS_PER_CHUNK
        ):
            rows = np.repeat(selected[chunk], len(masks))
            row_masks = np.tile(masks, len(selected[chunk]))
            remaining = threshold - np.bitwise_count(row_masks).astype(np.int64)
            columns = [
                home_cells[rows] ^ row_masks,
                values[rows],
                remaining,
                row_masks == 0,
            ]
            yield pa.record_batch(columns, ["cell", "fingerprint", "threshold", "home"])


class _TileIndex:
    """Index of one tile's entries, keyed on the given `bits`, with a union-find over matches."""

    def __init__(
        self,
        entries: np.ndarray,
        probes: np.ndarray,
        bits: np.ndarray,
        max_distance: int,
    ) -> None:
        self._values, nodes = np.unique(
            np.concatenate([entries, probes]), return_inverse=True
        )
        self._keys, self._roots = gather_bits(self._values, bits), np.arange(
            len(self._values)
        )
        self._max_distance = max_distance
        entry_nodes, self._probes = np.split(nodes, [len(entries)])
        self._entries = entry_nodes[
            np.lexsort((splitmix64(entries), self._keys[entry_nodes]))
        ]
        self._known_keys, self._starts, self._sizes = np.unique(
            self._keys[self._entries], return_index=True, return_counts=True
        )
        self._width = len(bits)

    def links(self, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probe with `thresholds` and return each non-root fingerprint and its component's root."""
        for threshold in np.unique(thresholds).tolist():
            masks = flips(self._width, threshold)
            probes = self._probes[thresholds == threshold]
            for chunk in chunk_by_size(
                np.full(len(probes), len(masks)), MAX_PAIRS_PER_CHUNK
            ):
                self._probe(probes[chunk], masks)
        non_roots = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return self._values[non_roots], self._values[self._roots[non_roots]]

    def _probe(self, probes: np.ndarray, masks: np.ndarray) -> None:
        lookup_keys = (self._keys[probes, None] ^ masks).ravel()
        buckets = np.searchsorted(self._known_keys, lookup_keys)
        hits = np.flatnonzero(
            self._known_keys.take(buckets, mode="clip") == lookup_keys
        )
        probes = probes[hits // len(masks)]
        buckets = buckets[hits]
        starts = self._starts[buckets]
        sizes = self._sizes[buckets]
        self._verify(
            probes, self._entries, starts, np.minimum(sizes, DENSE_BUCKET_SIZE)
        )

        is_dense = sizes > DENSE_BUCKET_SIZE
        if is_dense.any():
            self._verify_crowds(probes[is_dense], starts[is_dense], sizes[is_dense])

    def _verify_crowds(
        self, probes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Verify dense buckets, skipping redundant comparisons within the probe's own component."""
        sort_keys = (
            np.repeat(self._starts, self._sizes) << 32 | self._roots[self._entries]
        )
        order = np.argsort(sort_keys)
        probe_keys = starts << 32 | self._roots[probes]
        skip_start, skip_end = (
            np.searchsorted(sort_keys[order], probe_keys, side)
            for side in ("left", "right")
        )
        self._verify(probes, self._entries[order], starts, skip_start - starts)
        self._verify(probes, self._entries[order], skip_end, starts + sizes - skip_end)

    def _verify(
        self,
        probes: np.ndarray,
        entries: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        for chunk in chunk_by_size(sizes, MAX_PAIRS_PER_CHUNK):
            left = np.repeat(probes[chunk], sizes[chunk])
            right = entries[expand_spans(starts[chunk], sizes[chunk])]
            diff_bits = (self._values[left] ^ self._values[right]).view(np.uint64)
            is_match = np.bitwise_count(diff_bits) <= self._max_distance
            self._unite(left[is_match], right[is_match])

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

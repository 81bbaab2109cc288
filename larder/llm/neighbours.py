"""Approximate Euclidean nearest-neighbour search using Gaussian random projections and kd-trees.

Implements SRS (Sun et al., 2014). With m projections, the ratio of projected to true squared
distance follows a chi-square distribution with m degrees of freedom. A query verifies candidates
in order of projected distance. It terminates early once any vector closer than its k-th best
would, with the chosen confidence, already have been seen.

Only vectors of the same dimension are compared. For each dimension, a kd-tree fitted on a bounded
sample partitions the vectors into cells. A query searches its home cell first, then the other
cells of that dimension not pruned by the early-termination test. Each task holds one tile of a
cell, indexed by a local kd-tree, and one block of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    col,
    lit,
    pmod,
    size,
    xxhash64,
)

from larder.llm.arrays import chunk_by_size
from larder.llm.kdtree import IndexedPoints, KdTree, squared_distances
from larder.llm.tiles import JoinSide, search_in_tiles
from larder.llm.workers import share
from larder.operators.ranking import top_k_per_key
from larder.scratch import materialize

# Number of queries a task processes at once.
QUERY_BLOCK = 4096

# Number of (query, cell) pairs evaluated at once.
_WORKING_PAIRS = 2**16

# Tolerance for rounding error between projections of equal vectors, relative to the squared norm.
_ROUNDING = 1e-24

# Cell ID = vector dimension * _CELLS_PER_LENGTH + leaf index.
_CELLS_PER_LENGTH = 2**32

_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class NeighbourIndex:
    """Search index whose materialized `entries` hold each valid `vec_id`, `embedding` and `cell`.

    Vectors of dimension n are projected by `projection[:n]` and partitioned by `cells[n]`.
    """

    projection: np.ndarray
    cells: dict[int, KdTree]
    cell_rows: int
    entries: DataFrame


def build_index(
    vectors: DataFrame,
    num_projections: int = 12,
    cell_rows: int = 8192,
    sample_rows: int = 20_000,
) -> NeighbourIndex:
    """Index every valid (`vec_id`, `embedding`) row, in cells of up to about `cell_rows` rows.

    Only the cell boundaries are fitted on a sample, of at most `sample_rows` vectors. Rows are
    skipped if the ID is null, or the vector is null, zero, or has null or non-finite components.
    Vectors may differ in dimension. Empty input gives an index that returns no matches.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    counts_by_dim = dict(valid_vectors.groupBy(size("embedding")).count().collect())
    num_vectors = sum(counts_by_dim.values())
    projection = np.random.default_rng(0).standard_normal(
        (max(counts_by_dim, default=1), num_projections)
    )

    sample_key = pmod(xxhash64("vec_id"), lit(max(num_vectors, 1)))
    sample_size = min(sample_rows, 256 * math.ceil(num_vectors / cell_rows))
    sample = (
        valid_vectors.filter(sample_key < sample_size)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    samples_by_dim = {
        dim: points
        for dim, _, points in _project_embeddings(sample["embedding"], projection)
    }
    trees = {}
    for dim, count in counts_by_dim.items():
        points = samples_by_dim.get(dim, np.empty((0, num_projections)))
        trees[dim] = KdTree.fit(points, min(count / cell_rows, len(points) / 8))

    shared_trees = share(vectors.sparkSession, trees)

    @arrow_udf("bigint")
    def assign_cells(embeddings: pa.Array) -> pa.Array:
        cell_ids = np.empty(len(embeddings), np.int64)
        for dim, rows, points in _project_embeddings(embeddings, projection):
            cell_ids[rows] = dim * _CELLS_PER_LENGTH + shared_trees.value[dim].leaf_of(
                points
            )
        return pa.array(cell_ids)

    entries = materialize(
        valid_vectors.withColumn("cell", assign_cells("embedding")), "index"
    )
    return NeighbourIndex(projection, trees, cell_rows, entries)


def search_index(
    index: NeighbourIndex, queries: DataFrame, k: int, confidence: float = 0.97
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours: `query_id`, `rank`, `vec_id`, `score`.

    `queries` has `vec_id` and `embedding`, filtered by the same rules as the index. Candidates are
    vectors with the same dimension as the query and a different ID. The score is the exact
    distance in double precision, with ties broken by the smaller `vec_id`. Each true neighbour is
    found with probability at least `confidence`; if there are fewer than `k` candidates, all are
    returned. Duplicate index rows count as separate candidates. Queries are deduplicated by ID,
    keeping the smallest vector.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be at least 1, and the confidence between 0 and 1.")
    projection = index.projection
    index_side = JoinSide(index.entries, "vec_id", 2 * index.cell_rows)
    quantile = chi_square_quantile(confidence, degrees=projection.shape[1])
    valid_queries = _filter_valid_vectors(queries).filter(
        size("embedding").isin(list(index.cells))
    )
    unique_queries = valid_queries.groupBy(col("vec_id").alias("query_id")).agg(
        F.min("embedding").alias("embedding")
    )

    def search(entries: pa.Table, probes: pa.Table) -> pa.Table:
        return _search_tile(entries, probes, projection, k, quantile)

    def find_candidates(queries: DataFrame, at_home: bool) -> DataFrame:
        probes = materialize(
            _route_queries(index, queries, quantile, at_home), "probes"
        )
        schema = "query_id bigint, vec_id bigint, score double"
        return search_in_tiles(
            index_side, JoinSide(probes, "query_id", QUERY_BLOCK), search, schema
        )

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_k_per_key(candidates, ["query_id"], ["score", "vec_id"], k, "rank")

    unbounded_queries = unique_queries.withColumn("radius", lit(math.inf))
    home_matches = materialize(
        select_top_k(find_candidates(unbounded_queries, at_home=True)), "nearby"
    )
    radii = home_matches.filter(col("rank") == k).select(
        "query_id", col("score").alias("radius")
    )
    bounded_queries = unique_queries.join(radii, "query_id", "left").fillna(
        {"radius": math.inf}
    )
    candidates = home_matches.drop("rank").unionByName(
        find_candidates(bounded_queries, at_home=False)
    )
    return select_top_k(candidates).select("query_id", "rank", "vec_id", "score")


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at `probability` by bisection."""

    def cdf(value: float) -> float:
        half = value / 2
        powers = (degrees / 2 + term for term in range(4 * degrees + 400))
        log_terms = (
            power * math.log(half) - half - math.lgamma(power + 1) for power in powers
        )
        return math.fsum(map(math.exp, log_terms))

    low, high = 0.0, 4.0 * degrees + 200
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    # Spark sorts NaN above infinity; array_contains returns null if there are nulls and no match.
    is_finite = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & ~array_contains("embedding", math.inf)
    )
    return df.filter(
        col("vec_id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(embeddings), np.float64).reshape(-1, dim)


def _project_embeddings(
    embeddings: pa.Array | pa.ChunkedArray, projection: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (dimension, row indices, projected points) for each distinct embedding dimension."""
    dims = np.asarray(pc.list_value_length(embeddings))
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        yield dim, rows, _to_matrix(embeddings.take(rows), dim) @ projection[:dim]


def _squared_search_radius(
    points: np.ndarray, radius: np.ndarray, quantile: float
) -> np.ndarray:
    """Return the squared projected distance beyond which a search within `radius` is pruned."""
    return quantile * radius**2 + _ROUNDING * (points**2).sum(axis=-1)


def _route_queries(
    index: NeighbourIndex, queries: DataFrame, quantile: float, at_home: bool
) -> DataFrame:
    """Route each query to its home `cell` if `at_home`, else to every other cell in its radius."""
    shared_trees = share(queries.sparkSession, index.cells)
    projection = index.projection

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, rows, points in _project_embeddings(
                batch["embedding"], projection
            ):
                yield from route_for_dim(batch.take(rows), points, dim)

    def route_for_dim(
        batch: pa.RecordBatch, projected: np.ndarray, dim: int
    ) -> Iterator[pa.RecordBatch]:
        tree = shared_trees.value[dim]
        for chunk in chunk_by_size(np.full(len(batch), 2**tree.depth), _WORKING_PAIRS):
            block, points = batch[chunk], projected[chunk]
            rows = np.arange(len(block))
            target_leaves = tree.leaf_of(points)
            if not at_home:
                sq_radii = _squared_search_radius(
                    points, block["radius"].to_numpy(), quantile
                )
                rows, candidate_leaves, _ = tree.leaves_within(points, sq_radii)
                is_other_cell = candidate_leaves != target_leaves[rows]
                rows = rows[is_other_cell]
                target_leaves = candidate_leaves[is_other_cell]
            cell_ids = pa.array(dim * _CELLS_PER_LENGTH + target_leaves)
            yield block.take(rows).append_column("cell", cell_ids)

    schema = "query_id bigint, embedding array<double>, radius double, cell bigint"
    return queries.select("query_id", "embedding", "radius").mapInArrow(
        route_batches, schema
    )


def _search_tile(
    entries: pa.Table, probes: pa.Table, projection: np.ndarray, k: int, quantile: float
) -> pa.Table:
    """Return each probe's `k` nearest entries among those verified before early termination."""
    if not len(entries):
        return _FOUND.empty_table()
    projection = projection[: len(entries["embedding"][0])]
    ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries["embedding"], len(projection))
    tree = IndexedPoints(vectors @ projection)
    queries = _to_matrix(probes["embedding"], len(projection))

    results = [_FOUND.empty_table()]
    for query_id, radius, query in zip(
        probes["query_id"].to_numpy(), probes["radius"].to_numpy(), queries
    ):
        point = query @ projection
        best_ids = ids[:0]
        scores = np.empty(0)
        sq_radius = _squared_search_radius(point, radius, quantile)
        for rows, projected_distances in tree.nearest_first(point, sq_radius):
            rows = rows[(projected_distances <= sq_radius) & (ids[rows] != query_id)]
            best_ids = np.concatenate([best_ids, ids[rows]])
            scores = np.concatenate(
                [scores, np.sqrt(squared_distances(vectors, rows, query))]
            )
            candidates = np.flatnonzero(scores <= radius)
            top_k = candidates[
                np.lexsort((best_ids[candidates], scores[candidates]))[:k]
            ]
            best_ids, scores = best_ids[top_k], scores[top_k]
            if len(best_ids) == k:
                radius = scores[-1]
                sq_radius = _squared_search_radius(point, radius, quantile)
            if projected_distances[-1] > sq_radius:
                break
        results.append(
            pa.table(
                [np.full(len(best_ids), query_id), best_ids, scores], schema=_FOUND
            )
        )
    return pa.concat_tables(results).combine_chunks()

"""The generalised pigeonhole principle for 64-bit fingerprints (Qin et al., "GPH", 2018).

Split the bits into m partitions and assign them thresholds of at least -1 that sum to
`max_distance - m + 1`. Any fingerprint within `max_distance` bits of a probe is then within the
threshold in at least one partition. This holds for any such partitioning and thresholds, so the
statistics collected here affect only the cost of a search, never its results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.workers import prepare_workers

FINGERPRINT_BITS = 64

# Exact histograms are computed over partition segments of at most this many bits.
SEGMENT_BITS = 11

# One key lookup costs about as much as verifying this many candidates.
LOOKUP_COST = 4.0


@dataclass(frozen=True)
class BitPartition:
    """A set of bit positions and the distribution of corpus fingerprints over them.

    `shares[s][d, v]` is the fraction of fingerprints at Hamming distance `d` from `v` in segment `s`.
    """

    bits: np.ndarray
    shares: list[np.ndarray]

    def costs(self, fingerprints: np.ndarray, corpus_size: int) -> np.ndarray:
        """Estimate each fingerprint's probe cost for every threshold, starting at -1.

        Candidate estimates assume that segments are independent.
        """
        distances = range(len(self.shares[0]))
        candidates = np.zeros((len(distances), len(fingerprints)))
        candidates[0] = corpus_size
        for segment, shares in zip(_split_segments(self.bits), self.shares):
            probe_shares = shares[:, gather_bits(fingerprints, segment)]
            candidates = np.stack(
                [(candidates[: d + 1] * probe_shares[d::-1]).sum(0) for d in distances]
            )
        lookups = np.array([[math.comb(len(self.bits), d)] for d in distances])
        return np.insert(
            np.cumsum(candidates + LOOKUP_COST * lookups, axis=0), 0, 0, axis=0
        )


def choose_partitions(
    fingerprints: DataFrame, corpus_size: int, max_distance: int
) -> list[BitPartition]:
    """Choose bit partitions from statistics over all `corpus_size` distinct `fingerprint` values.

    Each partition gets roughly the number of bits needed to distinguish that many fingerprints.
    """
    num_partitions = min(
        round(FINGERPRINT_BITS / (math.log2(corpus_size) + 2)), max_distance + 1
    )
    num_partitions = max(num_partitions, 2, math.ceil((max_distance + 1) / 3))
    cooccurrences = _sum_over_batches(
        fingerprints, _count_bit_cooccurrences, (FINGERPRINT_BITS, FINGERPRINT_BITS)
    )
    groups = group_correlated_bits(cooccurrences / corpus_size, num_partitions)
    segments = [segment for group in groups for segment in _split_segments(group)]

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        keys = (gather_bits(values, segment) for segment in segments)
        return np.stack([np.bincount(key, minlength=2**SEGMENT_BITS) for key in keys])

    shares = iter(
        _sum_over_batches(
            fingerprints, compute_histograms, (len(segments), 2**SEGMENT_BITS)
        )
        / corpus_size
    )
    return [
        BitPartition(
            group,
            [
                _compute_shares_by_distance(next(shares), max_distance)
                for _ in _split_segments(group)
            ],
        )
        for group in groups
    ]


def group_correlated_bits(
    cooccurrence_rates: np.ndarray, num_groups: int
) -> list[np.ndarray]:
    """Split the bits into `num_groups` groups, given how often each pair of bits is set together.

    Skew concentrated in one partition can be avoided by giving it a low threshold. Each group starts
    from the most correlated unassigned bit and greedily adds those most correlated with its members.
    """
    covariance = cooccurrence_rates - np.outer(
        cooccurrence_rates.diagonal(), cooccurrence_rates.diagonal()
    )
    stddev = np.sqrt(covariance.diagonal() + 1e-9)
    abs_correlation = (np.abs(covariance) + 1e-9) / np.outer(stddev, stddev)

    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for slots in np.array_split(np.arange(FINGERPRINT_BITS), num_groups):
        group: list[int] = []
        for _ in slots:
            scores = abs_correlation[np.ix_(unassigned, group or unassigned)].sum(
                axis=1
            )
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost valid thresholds, with shape (partitions, fingerprints).

    A threshold of `t` uses `t + 1` of the `max_distance + 1` units that must be allocated.
    Dynamic programming finds the minimum cost of each unit count over each prefix of the partitions.
    """
    num_choices, num_fingerprints = costs[0].shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[units::-1] + cost[: units + 1] for units in range(num_choices)
        ]
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])

    remaining = np.full(num_fingerprints, num_choices - 1)
    reversed_units = []
    for choice in reversed(backpointers):
        reversed_units.append(choice[remaining, np.arange(num_fingerprints)])
        remaining = remaining - reversed_units[-1]
    return np.stack([remaining, *reversed(reversed_units)]) - 1


def gather_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the given bits of each fingerprint into an integer, with the first bit most significant."""
    keys = np.zeros(len(fingerprints), np.int64)
    for bit in bits:
        keys = (keys << 1) | ((fingerprints >> bit) & 1)
    return keys


@cache
def flips(width: int, most: int) -> np.ndarray:
    """Return all `width`-bit masks with up to `most` bits set."""
    bit_subsets = (
        bits for count in range(most + 1) for bits in combinations(range(width), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_subsets], np.int64)


def _split_segments(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / SEGMENT_BITS))


def _compute_shares_by_distance(shares: np.ndarray, max_distance: int) -> np.ndarray:
    """Sum the relative frequencies in `shares` at each Hamming distance from each value."""
    values = np.arange(len(shares))
    result = np.zeros((max_distance + 1, len(shares)))
    for mask in flips(SEGMENT_BITS, max_distance):
        result[mask.bit_count()] += shares[values ^ mask]
    return result


def _count_bit_cooccurrences(fingerprints: np.ndarray) -> np.ndarray:
    bits = ((fingerprints[:, None] >> np.arange(FINGERPRINT_BITS)) & 1).astype(
        np.float64
    )
    return (bits.T @ bits).astype(np.int64)


def _sum_over_batches(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply `count_fn` to each batch of fingerprints and sum the fixed-shape count matrices."""
    prepare_workers(fingerprints.sparkSession)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_counts = (count_fn(batch["fingerprint"].to_numpy()) for batch in batches)
        counts = sum(batch_counts, np.zeros(shape, np.int64)).ravel()
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"place": indices, "count": counts[indices]})

    partial_sums = fingerprints.select("fingerprint").mapInArrow(
        compute_partial_sums, "place long, count long"
    )
    totals = partial_sums.groupBy("place").agg(F.sum("count").alias("count")).toArrow()
    result = np.zeros(shape, np.int64)
    result.flat[totals["place"].to_numpy()] = totals["count"].to_numpy()
    return result

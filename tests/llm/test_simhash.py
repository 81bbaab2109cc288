"""Test SimHash fingerprints and their connected components against brute-force references."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64
from xxhash import xxh64_intdigest

from larder.llm import queries
from larder.llm.hamming import find_spanning_edges
from larder.llm.pigeonhole import (
    allocate_thresholds,
    choose_partitions,
    group_correlated_bits,
)
from larder.llm.simhash import drop_near_duplicates, fingerprint, group_near_duplicates
from tests.compare import sort_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)
from tests.rows import make_dataframe


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_pairs(fingerprints: dict[int, int], max_distance: int):
    for (a, hash_a), (b, hash_b) in product(fingerprints.items(), repeat=2):
        if ((hash_a ^ hash_b) % 2**64).bit_count() <= max_distance:
            yield a, b


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def flip_bits(value: int, count: int, rng: random.Random, positions=range(64)) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(positions, count))


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    texts = [
        *(text or "" for _, text in EDGE_CASE_DOCUMENTS),
        "a b c d e",
        "ÉA " * 70_000,
    ]
    assert [fingerprint(text.encode(), 4) for text in texts] == [
        signed(reference_fingerprint(text)) for text in texts
    ]
    shingle_hash = spark.range(1).select(xxhash64(lit("two words"))).first()[0]
    assert fingerprint(b" Two\n WORDS", 4) == shingle_hash


@pytest.mark.parametrize(
    "max_distance, cell_rows", [(0, 999), (2, 20), (4, 20), (4, 999), (7, 99)]
)
def test_spanning_edge_components_match_brute_force(
    spark, many_partitions, max_distance, cell_rows
):
    """Cover chains with steps at or just over max_distance, a dense cluster, and skewed bits."""
    rng, values = random.Random(max_distance), [0, 2**64 - 1]
    for _ in range(80):
        values.append(rng.getrandbits(64))
        for _ in range(5):
            values.append(
                flip_bits(values[-1], max_distance + rng.choice([0, 0, 1]), rng)
            )
    values += [
        flip_bits(values[2], rng.randint(1, 9), rng, range(24)) for _ in range(300)
    ]
    values += [rng.getrandbits(22) << 40 for _ in range(200)]
    nodes = {signed(value): value for value in values}

    fingerprints_df = make_dataframe(
        spark, "fingerprint bigint", [(node,) for node in nodes] * 2
    )
    edges = collect_rows(find_spanning_edges(fingerprints_df, max_distance, cell_rows))
    expected = reference_components(nodes, brute_force_pairs(nodes, max_distance))
    assert reference_components(nodes, edges) == expected


def test_edge_count_is_linear_for_dense_cluster(spark):
    cluster_df = spark.range(2**12).select((col("id") * 2**20).alias("fingerprint"))
    edges = collect_rows(find_spanning_edges(cluster_df, 4))
    assert 2**12 - 1 <= len(edges) <= 5 * 2**12


def test_thresholds_minimize_cost_under_sum_constraint():
    costs = list(np.random.default_rng(1).random((3, 6, 40)).cumsum(axis=1))
    valid_choices = [
        choice for choice in product(range(-1, 5), repeat=3) if sum(choice) == 4 - 3 + 1
    ]
    for column, thresholds in enumerate(allocate_thresholds(costs).T):
        totals = {
            choice: sum(c[t + 1, column] for c, t in zip(costs, choice))
            for choice in valid_choices
        }
        assert tuple(thresholds) == min(totals, key=totals.get)


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(2).integers(0, 2, (4000, 64))
    bits[:, 1::4] = bits[:, [1]]
    groups = group_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(groups[0]) == list(range(1, 64, 4))
    assert sorted(np.concatenate(groups)) == list(range(64))


def test_constant_bit_partition_is_not_probed(spark):
    values = np.random.default_rng(3).integers(0, 2**48, 3000)
    fingerprints_df = make_dataframe(
        spark, "fingerprint bigint", [(value,) for value in values.tolist()]
    )
    partitions = choose_partitions(fingerprints_df, len(values), 4)
    thresholds = allocate_thresholds(
        [partition.costs(values, 3000) for partition in partitions]
    )
    (constant_index,) = [
        i for i, partition in enumerate(partitions) if partition.bits.min() >= 48
    ]
    assert (thresholds[constant_index] == -1).all() and (
        thresholds.max(axis=0) == 1
    ).all()


def test_full_corpus_components_match_brute_force(spark, sample_dir):
    texts = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    components = reference_components(fingerprints, brute_force_pairs(fingerprints, 4))
    assert len(set(components.values())) < len(set(fingerprints.values()))
    assert collect_rows(queries.near_copies(spark, sample_dir)) == sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    )


def test_groups_and_deduplicates_edge_case_documents(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, generate_text(8, 30_000) + " and more"),
        (None, generate_text(6)),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    duplicate_of = {2: 1, 3: 1, 7: 6, 20: 8}
    expected = [
        (doc_id, duplicate_of.get(doc_id, doc_id)) for doc_id, _ in rows[:-1]
    ] + [(None, 6)]
    assert collect_rows(
        group_near_duplicates(docs_df, 4, 4), "doc_id", "component_id"
    ) == sort_rows(expected)

    deduplicated_df = drop_near_duplicates(docs_df, 4, 4)
    assert deduplicated_df.dtypes == docs_df.dtypes
    canonical_rows = {row for row in EDGE_CASE_DOCUMENTS if row[0] not in duplicate_of}
    assert collect_rows(deduplicated_df, "doc_id", "text") == sort_rows(canonical_rows)


def test_deduplication_shuffles_texts_and_retained_ids_once_each(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    assert (
        get_executed_plan(drop_near_duplicates(docs_df, 4, 4)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark), 4, 4).isEmpty()
    assert drop_near_duplicates(documents(spark), 4, 4).isEmpty()

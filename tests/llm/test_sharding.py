"""Test jump consistent hashing against the published algorithm, plus sharding invariants."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from larder.llm import queries
from larder.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)
from tests.compare import sort_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    read_stored_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.rows import make_dataframe


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_slots_are_contiguous(rows: list) -> None:
    sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_jump_hash_matches_reference(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rng = random.Random(1)
    shard_counts = (1, 2, 8, 9, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    keys_df = make_dataframe(spark, "key bigint", [(key,) for key in keys])
    hashed_df = keys_df.select(
        "key", *[jump_hash(col("key"), count) for count in shard_counts]
    )
    expected = [
        (key, *(reference_jump_hash(key, count) for count in shard_counts))
        for key in keys
    ]
    assert collect_rows(hashed_df) == sorted(expected)


def test_resharding_moves_proportional_share_only_to_new_shard(spark):
    moves = collect_rows(
        find_rows_to_reshard(spark.range(18_000), 8, 9, key="id"), "shard", "new_shard"
    )
    assert {new_shard for _, new_shard in moves} == {8}
    assert list(Counter(moves).values()) == pytest.approx([250] * 8, rel=0.2)


def test_assigns_slots_to_all_edge_case_documents(spark, many_partitions):
    rows = [*EDGE_CASE_DOCUMENTS, *[(77, "one key")] * 40]
    docs_df = with_clashing_columns(documents(spark, rows))
    sharded_df = assign_shards(docs_df, 3)
    assert sharded_df.columns == docs_df.columns
    assert collect_rows(sharded_df, "doc_id", "text", "row") == sort_rows(
        (*row, "row") for row in rows
    )
    assert_slots_are_contiguous(sharded_df.collect())
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(docs_df, 0)


def test_rows_with_same_key_share_a_shard_in_doc_id_order(spark, many_partitions):
    docs_df = documents(spark, [(n, "hot" if n % 3 else None) for n in range(90)])
    rows = assign_shards(docs_df, 1000, key="text").collect()
    assert len({row.shard for row in rows}) == 2
    assert sorted((row.slot, row.doc_id) for row in rows if row.text is None) == [
        (slot, 3 * slot) for slot in range(30)
    ]


def test_shard_files_are_written_in_slot_order(spark, many_partitions, tmp_path):
    docs_df = documents(spark, [(n, str(n)) for n in range(300)])
    write_shards(docs_df, str(tmp_path / "shards"), 2)
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 2
    slots = collect_rows(assign_shards(docs_df, 2), "shard", "slot", "doc_id")
    assert written_ids == [doc_id for _, _, doc_id in slots]


@pytest.mark.parametrize("odd", [False, True])
def test_full_corpus_is_sharded_without_python_udfs(spark, sample_dir, tmp_path, odd):
    corpus_dir = (
        write_corpus(tmp_path, documents=EDGE_CASE_DOCUMENTS) if odd else sample_dir
    )
    sharded_df = queries.shard_slots(spark, corpus_dir)
    texts = read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    contents = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    assert collect_rows(sharded_df, "doc_id", "size", "text_crc32", "law") == sort_rows(
        (doc_id, len(content) + 1, zlib.crc32(content), "key")
        for doc_id, content in contents
    )
    rows = sharded_df.collect()
    assert_slots_are_contiguous(rows)
    assert all(0 <= row.shard < 8 and row.grown_shard in (row.shard, 8) for row in rows)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(sharded_df))

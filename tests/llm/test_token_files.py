"""Test ORC token file contents, layout, and data skipping on read."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyarrow import orc
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from larder.llm import queries
from larder.llm.settings import TOKEN_FILE_VOCABULARY
from larder.llm.token_files import (
    read_token_files,
    build_token_manifest,
    write_token_files,
)
from larder.llm.tokens import vocabulary_path
from tests.compare import sort_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)

NUM_STORED_DOCUMENTS = 20_000


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return vocabulary_path(TOKEN_FILE_VOCABULARY)


@pytest.fixture(scope="module")
def encoded(vocabulary):
    """Return a function that maps (doc_id, text) pairs to sorted (doc_id, token IDs) pairs."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda rows: sort_rows(
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def striped(spark, vocabulary, tmp_path_factory):
    """Return a directory of ORC token files with many small stripes and only even document IDs."""
    output_dir = tmp_path_factory.mktemp("striped") / "tokens"
    rows = [
        (2 * n, generate_text(n, 12))
        for n in random.Random(1).sample(
            range(NUM_STORED_DOCUMENTS), NUM_STORED_DOCUMENTS
        )
    ]
    write_token_files(
        documents(spark, rows), str(output_dir), vocabulary, 2, stripe_bytes=64 * 1024
    )
    return output_dir


def expected_manifest(encoded_rows: list[tuple]) -> list[tuple]:
    offsets = np.cumsum([0, *(len(ids) for _, ids in encoded_rows)]).tolist()
    return [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), offset in zip(encoded_rows, offsets)
    ]


def rows_scanned(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_edge_case_documents_round_trip_in_order(
    spark, many_partitions, vocabulary, encoded, tmp_path
):
    path = str(tmp_path / "tokens")
    write_token_files(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)),
        path,
        vocabulary,
        2,
    )
    files = sorted((tmp_path / "tokens").glob("*.orc"))
    written_rows = [row for file in files for row in orc.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [(row["doc_id"], row["ids"]) for row in written_rows] == encoded(
        EDGE_CASE_DOCUMENTS
    )
    assert all(row["n_tokens"] == len(row["ids"]) for row in written_rows)
    manifest_df = build_token_manifest(read_token_files(spark, path))
    assert collect_rows(manifest_df) == expected_manifest(encoded(EDGE_CASE_DOCUMENTS))


def test_existing_files_are_not_overwritten(spark, vocabulary, striped):
    with pytest.raises(Exception, match="already exists"):
        write_token_files(documents(spark), str(striped), vocabulary, 2)


def test_multi_stripe_file_is_split_across_tasks(spark, configure, striped):
    largest_file = max(striped.glob("*.orc"), key=lambda file: file.stat().st_size)
    assert (
        orc.ORCFile(largest_file).nstripes > 2
        and orc.ORCFile(largest_file).row_index_stride == 1000
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    partition_counts_df = (
        read_token_files(spark, str(largest_file)).groupBy(spark_partition_id()).count()
    )
    counts = [count for _, count in partition_counts_df.collect()]
    assert len(counts) > 2 and sum(counts) == orc.ORCFile(largest_file).nrows


def test_point_lookup_scans_one_row_group(spark, striped, encoded):
    result_df = read_token_files(spark, str(striped), [9000])
    assert collect_rows(result_df, "doc_id", "ids") == encoded(
        [(9000, generate_text(4500, 12))]
    )
    assert 0 < rows_scanned(result_df) <= 1000


def test_bloom_filter_skips_row_group_for_missing_id_within_its_range(spark, striped):
    assert rows_scanned(read_token_files(spark, str(striped), [9001])) == 0


def test_full_corpus_manifest_matches_reference(spark, sample_dir, encoded):
    expected = expected_manifest(
        encoded(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    )
    assert collect_rows(queries.token_files(spark, sample_dir)) == expected

"""Read and write token ids using Spark's built-in ORC data source.

Files hold disjoint `doc_id` ranges, and reading them in filename order yields ascending ids. ORC
run-length encodes every integer column. Stripes are small so that a file can be split across tasks.
Each row group is indexed with its `doc_id` range and a Bloom filter, so that looking up a few
documents skips all other files, stripes and row groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.llm.arrays import rebatch_by_bytes, flatten_lists
from larder.llm.corpus import select_id_and_text
from larder.llm.offsets import with_offsets
from larder.llm.tokens import DocumentEncoder
from larder.llm.wordwise import ENCODING_BYTES
from larder.llm.workers import prepare_workers, share, tidy
from larder.scratch import materialize

SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    stripe_bytes: int = 8 * 1024 * 1024,
    row_index_stride: int = 1000,
) -> None:
    """Tokenise each full text and write `doc_id`, `n_tokens` and `ids` to the new directory `path`.

    Every document ends in `eos_id`, so a null or empty text encodes to just that id. Null ids sort
    first, and duplicate rows are all written, adjacent to each other. Empty input writes a readable
    empty dataset. `row_index_stride` is the number of rows per row group and must be at least 1000.
    """
    encoder = share(documents.sparkSession, DocumentEncoder(tokenizer_path, eos_id))

    @tidy
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, ENCODING_BYTES):
            ids, offsets = encoder.value.encode_documents(batch["text"])
            columns = [
                batch["doc_id"],
                np.diff(offsets),
                pa.ListArray.from_arrays(offsets, ids),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids"])

    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.create.index": True,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    partitioned = select_id_and_text(documents).repartitionByRange("doc_id")
    encoded = partitioned.sortWithinPartitions("doc_id").mapInArrow(encode, SCHEMA)
    encoded.write.options(**orc_options).orc(path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the token files at `path`, optionally filtering to `doc_ids` using the ORC indexes."""
    encoded = spark.read.schema(SCHEMA).orc(path)
    return (
        encoded
        if doc_ids is None
        else encoded.filter(col("doc_id").isin(list(doc_ids)))
    )


def build_token_manifest(encoded: DataFrame) -> DataFrame:
    """Build a manifest of `doc_id`, `start`, `n_tokens` and `ids_crc32` from the stored token ids.

    `start` is the total token count of all preceding documents. The checksum is computed over the
    ids as little-endian unsigned 32-bit integers, and also breaks ties on `doc_id`.
    """
    prepare_workers(encoded.sparkSession)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = flatten_lists(batch["ids"])
            id_buffer = ids.astype("<i4", copy=False)
            checksums = [
                zlib.crc32(id_buffer[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
            columns = [
                batch["doc_id"],
                np.diff(offsets),
                pa.array(checksums, pa.int64()),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_crc32"])

    schema = "doc_id bigint, n_tokens bigint, ids_crc32 bigint"
    summaries = materialize(
        encoded.select("doc_id", "ids").mapInArrow(summarise, schema), "checksums"
    )
    manifest = with_offsets(summaries, ["doc_id", "ids_crc32"], "n_tokens", "start")
    return manifest.select("doc_id", "start", "n_tokens", "ids_crc32")

"""Pack documents into training sequences so that similar documents share a sequence.

Each document's token counts are hashed into a vector and projected to a few dimensions. Documents
are range-sorted by the Hilbert key of that point, concatenated, and split every `sequence_length`
tokens, so only the last sequence needs padding.

Texts are tokenised once. Only keys and lengths are sorted; token ids are shuffled once, in the join
with their positions. Token ids are stored as binary: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
)

from larder.llm.arrays import (
    hash_to_buckets,
    from_bytes,
    offsets_to_row_indices,
    chunk_by_size,
    rebatch_by_bytes,
    splitmix64,
)
from larder.llm.corpus import select_id_and_text
from larder.llm.hilbert import hilbert_keys
from larder.llm.offsets import with_offsets
from larder.llm.tokens import DocumentEncoder
from larder.llm.wordwise import ENCODING_BYTES
from larder.llm.workers import share, tidy
from larder.scratch import materialize

BYTES_PER_TOKEN_ID = 4

# A hashed vector has 2 ** VECTOR_BITS components.
VECTOR_BITS = 10

# Dimensions of the Hilbert curve's grid, which has 2 ** GRID_BITS cells along each axis.
DIMENSIONS = 6
GRID_BITS = 10

# Limit on the token ids plus vector components processed per chunk.
_MAX_VALUES_PER_CHUNK = 2**18


def pack_documents(
    documents: DataFrame, tokenizer_path: str, sequence_length: int, eos_id: int
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per piece.

    Columns are `doc_id`, `start` (token offset in the document), `length`, `doc_tokens`,
    `sequence_id` (zero-based, in curve order), `offset` (in the sequence), `hilbert_key` and `ids`.

    Every document ends in `eos_id`, so a null or empty text encodes to just that id. Long texts
    span consecutive sequences. Ties on the key are ordered by `doc_id`, nulls first. Duplicate rows
    are each packed. Empty input returns an empty DataFrame.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must have room for at least one id.")
    encoded = materialize(
        _encode_documents(documents, tokenizer_path, eos_id),
        "tokens",
        {"compression": "zstd"},
    )
    sort_cols = ["hilbert_key", "doc_id", "row_id"]
    positions = with_offsets(
        encoded.select(*sort_cols, "doc_tokens"), sort_cols, "doc_tokens", "position"
    )
    positioned = encoded.join(positions.select("row_id", "position"), "row_id")

    doc_start = col("position")
    doc_end = col("position") + col("doc_tokens")
    sequence_range = [
        call_function("div", pos, lit(sequence_length))
        for pos in (doc_start, doc_end - 1)
    ]
    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest(doc_start, sequence_start)
    start = piece_start - doc_start
    length = least(doc_end, sequence_start + sequence_length) - piece_start
    return positioned.withColumn(
        "sequence_id", explode(sequence(*sequence_range))
    ).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        "hilbert_key",
        substring(
            "ids", start * BYTES_PER_TOKEN_ID + 1, length * BYTES_PER_TOKEN_ID
        ).alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Aggregate the output of `pack_documents` into one row per sequence, ready for a data loader.

    Columns are `sequence_id`, `ids` (padded to the full length), `n_tokens` (excluding padding),
    and `doc_ids` and `offsets`, which give each piece's document and start offset.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(pad_id.to_bytes(BYTES_PER_TOKEN_ID, "little"))
    return sequences.select(
        "sequence_id",
        rpad(ids, sequence_length * BYTES_PER_TOKEN_ID, padding).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _encode_documents(
    documents: DataFrame, tokenizer_path: str, eos_id: int
) -> DataFrame:
    """Compute each row's token ids, Hilbert key and unique `row_id` (stable once materialized)."""
    encoder = share(documents.sparkSession, DocumentEncoder(tokenizer_path, eos_id))

    @tidy
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, ENCODING_BYTES):
            ids, offsets = encoder.value.encode_documents(batch["text"])
            id_bytes = ids.astype("<u4").view(np.uint8)
            binary = from_bytes(
                id_bytes, offsets * BYTES_PER_TOKEN_ID, pa.large_binary()
            ).cast(pa.binary())
            columns = [
                batch["doc_id"],
                compute_document_hilbert_keys(ids, offsets),
                np.diff(offsets),
                binary,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "hilbert_key", "doc_tokens", "ids"]
            )

    schema = "doc_id bigint, hilbert_key bigint, doc_tokens bigint, ids binary"
    encoded = select_id_and_text(documents).mapInArrow(encode, schema)
    return encoded.withColumn("row_id", monotonically_increasing_id())


def compute_document_hilbert_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the Hilbert key of each document independently. Documents must not be empty."""
    num_buckets = 2**VECTOR_BITS
    token_buckets = hash_to_buckets(
        np.arange(ids.max(initial=0) + 1, dtype=np.uint64), VECTOR_BITS
    )
    projection = np.where(
        splitmix64(np.arange(num_buckets * DIMENSIONS)) & 1, 1.0, -1.0
    ).reshape(num_buckets, -1)

    points = np.empty((len(offsets) - 1, DIMENSIONS))
    for chunk in chunk_by_size(np.diff(offsets) + num_buckets, _MAX_VALUES_PER_CHUNK):
        chunk_offsets = offsets[chunk.start : chunk.stop + 1]
        indices = (
            offsets_to_row_indices(chunk_offsets) * num_buckets
            + token_buckets[ids[chunk_offsets[0] : chunk_offsets[-1]]]
        )
        counts = np.bincount(
            indices, minlength=(len(chunk_offsets) - 1) * num_buckets
        ).reshape(-1, num_buckets)
        points[chunk] = np.sqrt(counts / np.diff(chunk_offsets)[:, None]) @ projection

    # Projected unit vectors are roughly standard normal; an approximate CDF makes them near uniform.
    quantiles = (1 + np.tanh(0.85 * points)) / 2
    return hilbert_keys(
        np.minimum(quantiles * 2**GRID_BITS, 2**GRID_BITS - 1), GRID_BITS
    )

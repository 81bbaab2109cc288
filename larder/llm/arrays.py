"""Vectorized operations on the Arrow batches within a task.

Ragged arrays are stored as a flat array of values plus offsets: row `i` is
`values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keep chunks small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices covered by each span, concatenated in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[pa.Array]:
    """Split `texts` into chunks by byte size, keeping each text whole. Return at least one chunk."""
    return [
        texts[chunk]
        for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), max_bytes)
    ] or [texts]


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge or split `batches` so that each holds at most `max_bytes` bytes of `text`.

    A row that exceeds the limit gets its own batch.
    """
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for chunk in chunk_by_size(sizes, max_bytes):
            if pending and sizes[chunk].sum() > remaining_bytes:
                merged = pa.concat_batches(pending)
                pending = []
                remaining_bytes = max_bytes
                yield merged
            pending.append(batch[chunk])
            remaining_bytes -= sizes[chunk].sum()
    if pending:
        yield pa.concat_batches(pending)


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null `texts`, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Invert `get_byte_buffer`. `data_type` must be Arrow's large string or large binary type."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array, null: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null numeric lists into values and offsets, filling null elements with `null`."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().fill_null(null).to_numpy(), offsets - offsets[0]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 well-mixed bits using the SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> 31)


def hash_to_buckets(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Map each 64-bit value to one of `2 ** num_bits` buckets using Fibonacci hashing."""
    return ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> (64 - num_bits)).view(np.int64)

"""Test that tasks process size-bounded batches and release unused worker memory."""

from __future__ import annotations

import mmap
import platform
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.arrays import rebatch_by_bytes
from larder.llm.workers import tidy


def make_record_batches(*text_batches: list[str]) -> list[pa.RecordBatch]:
    return [
        pa.record_batch({"text": pa.array(texts, pa.string())})
        for texts in text_batches
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.text("ab", max_size=30), max_size=6), max_size=6))
def test_rebatching_preserves_texts_in_order_within_byte_budget(texts):
    batches = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes(make_record_batches(*texts), 20)
    ]
    assert sum(batches, []) == sum(texts, [])
    assert all(
        len(batch) == 1 or (batch and len("".join(batch)) <= 20) for batch in batches
    )


def test_small_batches_are_coalesced():
    assert [
        len(batch)
        for batch in rebatch_by_bytes(make_record_batches(*[["four"]] * 12), 20)
    ] == [5, 5, 2]


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="Needs the GNU C library."
)
def test_tidy_releases_freed_memory_to_os():
    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    @tidy
    def task(batches):
        blocks = [bytearray(b"x") * 50_000 for _ in range(4000)]
        # Retain scattered blocks to fragment the heap, so it cannot simply shrink from the top.
        yield get_rss_bytes(), blocks[::-100]

    ((peak_rss, _),) = task(iter([]))
    assert get_rss_bytes() < peak_rss - 150_000_000

"""Near-duplicate detection by SimHash (Charikar, 2002) over word shingles.

Texts are scanned once to compute fingerprints. All later steps operate on distinct fingerprints,
so exact duplicates add no search cost.
"""

from __future__ import annotations

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, concat_ws, xxhash64
from xxhash import xxh64_digest

from larder.llm.corpus import row_struct, text_or_empty
from larder.llm.hamming import find_spanning_edges
from larder.llm.workers import prepare_workers, arrow_udf_with_cleanup
from larder.operators.graph import connected_components
from larder.operators.ranking import first_per_key
from larder.operators.skew import join_skewed, lookup
from larder.scratch import materialize

HASH_SEED = 42

# Maximum shingles hashed per chunk; per-bit counts must fit in 16-bit integers.
_MAX_SHINGLES_PER_CHUNK = 2**15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed long: the bits set in over half the XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. Repeated shingles count each time.
    A text shorter than a shingle forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    digests = map(xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for chunk in batched(digests, _MAX_SHINGLES_PER_CHUNK):
        bits = np.unpackbits(np.frombuffer(b"".join(chunk), np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(chunk)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def group_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc_id`, full-text `fingerprint` and near-duplicate `component_id`.

    All fingerprints within Hamming distance `max_distance` are connected, with no false negatives.
    `component_id` is the smallest `doc_id` in the connected component. Null, empty and blank texts
    have fingerprint 0 and are matched like any other. Duplicate rows are preserved. A row with a null
    id connects others but does not supply a `component_id`. Empty input returns an empty DataFrame.
    """
    with_roots = _assign_component_roots(documents, shingle_words, max_distance)
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_skewed(with_roots, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Keep one row per `group_near_duplicates` component, with its columns unchanged.

    The row with the smallest `doc_id` is kept; a null id is kept only if the component has no other.
    """
    # A string key, unlike a struct, lets the final deduplication and join share one shuffle of the texts.
    row_key = concat_ws(":", "doc_id", xxhash64(text_or_empty())).alias("identity")
    with_roots = _assign_component_roots(
        documents, shingle_words, max_distance, row_key
    )
    representatives = first_per_key(
        with_roots, ["root"], [asc_nulls_last("doc_id"), "identity"]
    )
    retained_keys = materialize(representatives.select("identity"), "kept")
    deduplicated = first_per_key(
        documents.select(row_struct(), row_key), ["identity"], ["row.doc_id"]
    )
    return deduplicated.join(retained_keys, "identity").select("row.*")


def _assign_component_roots(
    documents: DataFrame, shingle_words: int, max_distance: int, *extra_cols: Column
) -> DataFrame:
    """Compute each row's `fingerprint` and `root`, the representative fingerprint of its component."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "A shingle needs a word, and the distance must be from 0 to 63 bits."
        )
    fingerprint_col = _compute_fingerprints(
        documents.sparkSession, shingle_words
    ).alias("fingerprint")
    fingerprints = materialize(
        documents.select("doc_id", fingerprint_col, *extra_cols), "fingerprints"
    )
    roots = connected_components(find_spanning_edges(fingerprints, max_distance))
    with_roots = lookup(
        fingerprints,
        roots.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _compute_fingerprints(spark: SparkSession, shingle_words: int) -> Column:
    prepare_workers(spark)

    @arrow_udf_with_cleanup("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text_or_empty().cast("binary"))

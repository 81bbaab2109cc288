"""Exact nearest-name search within edit distance 2, using blocking to avoid a cross join.

Each name is split into five segments. Two edits affect at most two of them, so a close spelling
contains the other three unchanged. Each choice of two open (editable) segments therefore defines a
block, keyed by the three fixed segments, and a spelling is compared only with names in its blocks.

Very similar names, such as one product from a million brands, produce oversized blocks. Instead of
being compared pairwise, these are split recursively on their two open segments. The open substring
shrinks to about two fifths of its length at each level, and once it is short, all possible edits
are enumerated as wildcard patterns. A spelling that matches a pattern needs the same edits for all
of that pattern's names, so only the lexicographically smallest is kept as a candidate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    floor,
    get,
    inline,
    length,
    levenshtein,
    lit,
    overlay,
    size,
    substr,
    xxhash64,
)

from larder.operators.counting import union_by_name
from larder.operators.literals import literal_array
from larder.operators.ranking import first_per_key
from larder.operators.skew import join_skewed, lookup
from larder.scratch import materialize, materialize_with_count, materialize_with_metrics

MAX_EDITS = 2
NUM_SEGMENTS = 5

# Comparing against this many names costs about as much as splitting the block again.
MAX_BLOCK_SIZE = 200

# Possible length differences (spelling minus name) for each of the two open segments.
LENGTH_DELTAS = [
    deltas
    for deltas in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if sum(map(abs, deltas)) <= MAX_EDITS
]

# Oversized blocks whose open substring is at most this long are matched by wildcard patterns.
PATTERN_WIDTH = 8

# All ways to omit up to two characters. Each position is the count of retained characters before it.
WildcardPositions = tuple[int, ...]
WILDCARD_POSITIONS = [
    positions
    for num_edits in range(MAX_EDITS + 1)
    for positions in combinations_with_replacement(range(PATTERN_WIDTH + 1), num_edits)
]


def find_nearest_names(
    spellings: DataFrame, names: DataFrame, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return the nearest `name` and its `edit_distance` for each `spelling` within 2 edits of one.

    Ties go to the lexicographically smallest name. Both inputs should be deduplicated and cheap
    to read twice.
    """
    distance = levenshtein("spelling", "name", MAX_EDITS)
    candidates = union_by_name(_generate_candidates(spellings, names, max_block_size))
    matches = candidates.withColumn("edit_distance", distance).filter(
        "edit_distance >= 0"
    )
    return first_per_key(matches, ["spelling"], ["edit_distance", "name"])


def _generate_candidates(
    spellings: DataFrame, names: DataFrame, max_block_size: int
) -> Iterator[DataFrame]:
    """Yield candidate (spelling, name) pairs per blocking level, covering every nearest match."""
    root_block = lit(0).cast("bigint").alias("block")
    spellings = spellings.select("spelling", root_block, col("spelling").alias("open"))
    names = names.select("name", root_block, col("name").alias("open"))
    is_short = col("width") <= PATTERN_WIDTH
    while True:
        spellings = _split_blocks(spellings, "spelling", LENGTH_DELTAS)
        names = _split_blocks(names, "name", [(0, 0)])
        block_sizes = names.groupBy("block", length("open").alias("width")).count()
        oversized_blocks, oversized_count = materialize_with_count(
            block_sizes.filter(col("count") > max_block_size).drop("count"),
            "crowded-blocks",
        )
        if not oversized_count:
            yield _join_on_block(spellings, names)
            return
        yield _join_on_block(
            spellings, join_skewed(names, oversized_blocks, "block", "left_anti")
        )

        spellings, pending_counts = materialize_with_metrics(
            join_skewed(spellings, oversized_blocks, "block").distinct(),
            "crowded-spellings",
            short=count_if(is_short),
            long=count_if(~is_short),
        )
        pending_blocks = spellings.select("block", "width").distinct()
        names = materialize(lookup(names, pending_blocks, "block"), "crowded-names")
        if pending_counts["short"]:
            yield _join_on_pattern(spellings.filter(is_short), names.filter(is_short))
        if not pending_counts["long"]:
            return
        spellings = spellings.filter(~is_short)
        names = names.filter(~is_short)


def _join_on_block(spellings: DataFrame, names: DataFrame) -> DataFrame:
    # Prevent a broadcast: Spark's size estimates ignore the row fan-out from splitting blocks.
    return spellings.join(names.hint("merge"), "block").select("spelling", "name")


def _join_on_pattern(spellings: DataFrame, names: DataFrame) -> DataFrame:
    """Pair each spelling with the smallest name of every pattern it matches within two edits."""
    # A deletion and a wildcard at the same position count as one edit: a substitution.
    edits = [
        (deletions, wildcards)
        for deletions, wildcards in product(WILDCARD_POSITIONS, repeat=2)
        if (Counter(deletions) | Counter(wildcards)).total() <= MAX_EDITS
    ]
    name_patterns = _generate_patterns(
        names, "name", list(zip(WILDCARD_POSITIONS, WILDCARD_POSITIONS))
    )
    min_name_per_pattern = name_patterns.groupBy("pattern").agg(
        F.min("name").alias("name")
    )
    spelling_patterns = _generate_patterns(spellings, "spelling", edits)
    return join_skewed(
        spelling_patterns, min_name_per_pattern.hint("merge"), "pattern"
    ).select("spelling", "name")


def _generate_patterns(
    df: DataFrame,
    text_col: str,
    edits: list[tuple[WildcardPositions, WildcardPositions]],
) -> DataFrame:
    """Apply deletions and wildcards to each row's open substring, hashing each as a `pattern`."""
    edit_specs = [
        {
            "dropped": [
                gap + prior_deletions + 1
                for prior_deletions, gap in enumerate(deletions)
            ],
            "wild": wildcards,
            "last_gap": max(deletions + wildcards, default=0),
        }
        for deletions, wildcards in edits
    ]
    schema = "dropped array<int>, wild array<int>, last_gap int"
    retained_text = col("open")
    retained_length = col("length") - size("dropped")
    for index in reversed(range(MAX_EDITS)):
        position = coalesce(get("dropped", index), col("length") + 1)
        retained_text = overlay(retained_text, lit(""), position, 1)
    return (
        _repartition_for_explode(df)
        .withColumn("length", length("open"))
        .select("*", inline(literal_array(edit_specs, schema)))
        .filter(retained_length + size("wild") == col("width"))
        .filter(retained_length >= col("last_gap"))
        .select(text_col, xxhash64("block", "wild", retained_text).alias("pattern"))
    )


def _repartition_for_explode(df: DataFrame) -> DataFrame:
    """Repartition before an explode, since Spark underestimates the work from the input size."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *df.columns)


def _split_blocks(
    df: DataFrame, text_col: str, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Explode each row into sub-blocks, one per pair of open segments and their length deltas."""
    split_specs = [
        {
            "first": first,
            "second": second,
            "first_growth": deltas[0],
            "second_growth": deltas[1],
        }
        for first, second in combinations(range(NUM_SEGMENTS), 2)
        for deltas in length_deltas
    ]
    schema = "first int, second int, first_growth int, second_growth int"
    total_delta = col("first_growth") + col("second_growth")

    def get_boundary(segment: Column) -> Column:
        return floor(segment * col("name_length") / NUM_SEGMENTS).cast("int")

    def get_substring(start: Column | int, end: Column) -> Column:
        return substr("open", lit(1) + start, end - start)

    first_start = get_boundary(col("first"))
    first_end = get_boundary(col("first") + 1) + col("first_growth")
    second_start = get_boundary(col("second")) + col("first_growth")
    second_end = get_boundary(col("second") + 1) + total_delta
    fixed_parts = [
        get_substring(0, first_start),
        get_substring(first_end, second_start),
        get_substring(second_end, col("length")),
    ]
    open_segments = [
        get_substring(first_start, first_end),
        get_substring(second_start, second_end),
    ]
    return (
        df.withColumn("length", length("open"))
        .select("*", inline(literal_array(split_specs, schema)))
        .withColumn("name_length", col("length") - total_delta)
        .filter(col("name_length") >= 0)
        .filter((first_end >= first_start) & (second_end >= second_start))
        .select(
            text_col,
            xxhash64("block", "name_length", "first", "second", *fixed_parts).alias(
                "block"
            ),
            concat(*open_segments).alias("open"),
        )
    )

"""Name normalization and keyword matching."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

# Word characters are Unicode letters and decimal digits.
WORD_CHARACTERS = r"\p{L}\p{Nd}"


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name for comparison, with no other normalization."""
    return lower(trim(name))


def searchable_text(
    title_col: str = "title", description_col: str = "description"
) -> Column:
    """Concatenate and lowercase a video's title and description, treating nulls as empty."""
    empty = lit("")
    return lower(
        concat_ws(" ", coalesce(title_col, empty), coalesce(description_col, empty))
    )


def normalize_name_list(names: Column) -> Column:
    """Normalize comma-separated names and wrap the list in commas, treating null as empty."""
    wrapped = concat_ws(",", lit(""), lower(names), lit(""))
    return regexp_replace(wrapped, " *, *", ",")


def lists(normalized_names: Column, name: str) -> Column:
    """Check whether `name` is an entry in a list produced by `normalize_name_list`."""
    return normalized_names.contains(f",{name},")


def substring_hits(text: Column, keywords: Sequence[str]) -> Column:
    """Return the keywords that are substrings of `text`, comma-separated in `keywords` order."""
    return concat_ws(
        ",", *[when(text.contains(keyword), keyword) for keyword in keywords]
    )


def has_whole_word(text: Column, phrase: str) -> Column:
    """Check whether `phrase` occurs in `text` with no adjacent letter or digit."""
    # Java's lookbehind sees only half of a surrogate pair, so consume the left boundary instead.
    pattern = f"(?:^|[^{WORD_CHARACTERS}]){re.escape(phrase)}(?![{WORD_CHARACTERS}])"
    return text.contains(phrase) & text.rlike(pattern)


def words(text: Column | str) -> Column:
    """Split `text` into alphanumeric tokens, preserving order."""
    return regexp_extract_all(text, lit(f"[{WORD_CHARACTERS}]+"), 0)


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so downstream filters do not recompute an expensive `expr`.

    Spark pushes a filter below a projection by inlining the expression, which for a keyword search
    means lowercasing the text again for each keyword. It never does this through a generator.
    """
    return explode(array(expr))

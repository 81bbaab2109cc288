"""Whole-word matching of texts against a vocabulary table of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    size,
    xxhash64,
)

from larder.functions.text import WORD_CHARACTERS
from larder.operators.skew import join_skewed

# Terms are indexed by the hash of their first token, modulo this number of slots.
PREFIX_HASH_SLOTS = 1 << 20


def find_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per occurrence of a `term` in a `text` with no adjacent letter or digit.

    The result has the columns of both inputs except `text`. Overlapping matches are all returned.

    Texts and terms are tokenized the same way, so every match is a token n-gram. A prefix index
    on the terms' first tokens determines which n-grams to generate, and only those are joined to
    the terms. Texts are never shuffled, and the cost is nearly independent of vocabulary size.
    """
    # The slot count bounds the index size for any vocabulary, so it is safe to broadcast.
    prefix_index = (
        terms.select(_tokens("term").alias("tokens"))
        .groupBy(_slot(get("tokens", 0)).alias("_slot"))
        .agg(collect_set(size("tokens")).alias("_lengths"))
    )
    passthrough_cols = [name for name in texts.columns if name != "text"]
    start, length = col("_start"), col("_length")
    ngrams = (
        texts.select(*passthrough_cols, _tokens("text").alias("_tokens"))
        .select("*", posexplode_outer("_tokens").alias("_start", "_token"))
        .join(broadcast(prefix_index), _slot(col("_token")) == col("_slot"))
        .withColumn("_length", explode("_lengths"))
        .filter(start + length <= size("_tokens"))
        .filter(
            ~_is_word(get("_tokens", start - 1))
            & ~_is_word(get("_tokens", start + length))
        )
        .select(
            *passthrough_cols,
            concat_ws("", F.slice("_tokens", start + 1, length)).alias("term"),
        )
    )
    return join_skewed(ngrams, terms, "term")


def _tokens(text_col: str) -> Column:
    """Tokenize text losslessly into whole words and single non-word characters."""
    return regexp_extract_all(text_col, lit(f"(?s)[{WORD_CHARACTERS}]+|."), 0)


def _slot(token: Column) -> Column:
    return pmod(xxhash64(token), lit(PREFIX_HASH_SLOTS))


def _is_word(token: Column) -> Column:
    return token.isNotNull() & (token != " ") & token.rlike(f"^[{WORD_CHARACTERS}]")

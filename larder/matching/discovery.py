"""Propose additions to the loader's keyword list.

Candidate food phrases come from four sources. The terms table is sufficient on its own, and so is
usage: the phrase appears in many of the same contexts as existing keywords. The nutrition table and
the hand-written lists also contain flavours and sizes, so each needs a second source. A candidate
is proposed if enough videos use it and no existing keyword covers it.

A context (the `setting` column) is the two tokens before a phrase and the one token after it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    substring_index,
    trim,
    when,
    xxhash64,
)

from larder.functions.text import (
    WORD_CHARACTERS,
    normalize_name,
    searchable_text,
    substring_hits,
)
from larder.matching.terms import normalise_terms
from larder.operators.counting import union_by_name
from larder.operators.phrases import find_terms
from larder.operators.skew import join_skewed, lookup
from larder.scratch import materialize
from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# Phrases found in fewer videos or products than this are treated as noise or typos.
MIN_SUPPORT = 3

# A food context needs this many distinct keywords, making up this share of its occurrences.
MIN_CONTEXT_KEYWORDS = 5
MIN_CONTEXT_KEYWORD_SHARE = 0.3

# A phrase of any length qualifies by usage if it appears in at least this many food contexts.
MIN_CONTEXTS = 6

# Pads the start and end of each text. It cannot collide with a real token, as none has whitespace.
BOUNDARY_TOKEN = "\n"

# Number of hash buckets used to prefilter contexts.
CONTEXT_HASH_BUCKETS = 1 << 20


def propose_keywords(
    raw_videos: DataFrame,
    food_terms: DataFrame,
    raw_foods: DataFrame,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return one row per proposed `phrase`, with its supporting `sources` and its video count.

    `unreached_videos` counts those videos that match no keyword, which the loader would drop.
    """
    texts = raw_videos.select("video_id", searchable_text().alias("text"))
    sources = {
        "terms": normalise_terms(food_terms).select("term"),
        "nutrition": _extract_nutrition_names(raw_foods),
        "lists": _extract_listed_names(raw_videos),
        "usage": _find_phrases_in_keyword_contexts(texts, vocabulary),
    }
    candidates = (
        union_by_name(
            terms.withColumn("source", lit(name)) for name, terms in sources.items()
        )
        .groupBy("term")
        .agg(array_join(sort_array(collect_set("source")), ",").alias("sources"))
        .filter(col("sources").isin("terms", "usage") | col("sources").contains(","))
        .filter(~_contains_keyword("term", vocabulary))
    )
    has_no_keyword = substring_hits(col("text"), vocabulary.keywords) == ""
    flagged_texts = texts.withColumn("is_unreached", has_no_keyword)
    return (
        find_terms(flagged_texts, materialize(candidates, "candidates"))
        .groupBy("term", "sources", "video_id")
        .agg(bool_and("is_unreached").alias("is_unreached"))
        .groupBy(col("term").alias("phrase"), "sources")
        .agg(
            count("*").alias("video_count"),
            count_if("is_unreached").alias("unreached_videos"),
        )
        .filter(col("video_count") >= MIN_SUPPORT)
    )


def _contains_keyword(phrase_col: str, vocabulary: Vocabulary) -> Column:
    """Whether a keyword or its plural is a word of the phrase: scrambled eggs, but not barley."""
    keywords = "|".join(map(re.escape, vocabulary.keywords))
    pattern = f"(?:^|[^{WORD_CHARACTERS}])(?:{keywords})(?:e?s)?(?![{WORD_CHARACTERS}])"
    return col(phrase_col).rlike(pattern)


def _extract_nutrition_names(raw_foods: DataFrame) -> DataFrame:
    """Return full names, names up to the first comma, and suffixes shared by several products."""
    full_name = normalize_name("food_name")
    variants = array(full_name, trim(substring_index(full_name, ",", 1)))
    names = raw_foods.select(explode(variants).alias("name")).distinct()
    lengths = sequence(lit(1), size(split("name", " ")))
    suffixes = names.withColumn("words", explode(lengths))
    return (
        suffixes.groupBy(expr("substring_index(name, ' ', -words)").alias("term"))
        .agg(F.min(length("name")).alias("shortest"), count("*").alias("products"))
        .filter((col("shortest") == length("term")) | (col("products") >= MIN_SUPPORT))
        .select("term")
    )


def _extract_listed_names(raw_videos: DataFrame) -> DataFrame:
    return (
        raw_videos.select(
            "video_id", explode(split("mentioned_foods", ",")).alias("entry")
        )
        .groupBy(normalize_name("entry").alias("term"))
        .agg(count_distinct("video_id").alias("videos"))
        .filter(col("videos") >= MIN_SUPPORT)
        .select("term")
    )


def _find_phrases_in_keyword_contexts(
    texts: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return the phrases that appear in several contexts where keywords are frequent.

    Enumerating every phrase with its context would produce more data than the texts themselves, so
    a first pass finds the keyword contexts and a second counts only the phrases in those contexts.
    """
    is_keyword = col("term").isin(*vocabulary.keywords)
    starts = _explode_phrase_starts(texts)
    keywords_by_context = (
        _find_keyword_contexts(starts, vocabulary).distinct().groupBy("lead", "setting")
    )
    contexts = materialize(
        keywords_by_context.count().filter(col("count") >= MIN_CONTEXT_KEYWORDS),
        "settings",
    )
    occurrences = join_skewed(
        _find_candidate_phrases(starts, contexts), contexts, "setting", "left_semi"
    )
    phrase_counts = materialize(
        occurrences.groupBy("setting", "term").count(), "fillings"
    )

    keyword_share = F.sum(when(is_keyword, col("count"))) / F.sum("count")
    shares = phrase_counts.groupBy("setting").agg(keyword_share.alias("share"))
    food_contexts = shares.filter(col("share") >= MIN_CONTEXT_KEYWORD_SHARE)
    return (
        lookup(phrase_counts, food_contexts, "setting", "left_semi")
        .groupBy("term")
        .count()
        .filter((col("count") >= MIN_CONTEXTS) & col("term").rlike(r"^[\p{L} ]+$"))
        .select("term")
    )


def _explode_phrase_starts(texts: DataFrame) -> DataFrame:
    """Return one row per token, with `lead` holding a hash of the two preceding tokens."""
    padding = array(lit(BOUNDARY_TOKEN))
    tokens = concat(padding, padding, _tokens(col("text")), padding).alias("tokens")
    preceding_tokens = [get("tokens", col("start") - lag) for lag in (2, 1)]
    return (
        texts.select(tokens)
        .select("tokens", posexplode_outer("tokens").alias("start", "token"))
        .withColumn("lead", xxhash64(*preceding_tokens))
    )


def _find_keyword_contexts(starts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each keyword occurrence with its left-context (`lead`) and context (`setting`) hashes."""
    keyword_tokens = [keyword.split(" ") for keyword in vocabulary.keywords]
    return (
        starts.filter(col("token").isin([tokens[0] for tokens in keyword_tokens]))
        .withColumn("length", explode(lit(sorted(set(map(len, keyword_tokens))))))
        .select("lead", _context_hash().alias("setting"), _phrase().alias("term"))
        .filter(col("term").isin(*vocabulary.keywords))
    )


def _find_candidate_phrases(starts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Return the n-grams of any length that may appear in one of `contexts`, with their context hash.

    Spans are enumerated only where the left context passes a hash prefilter, and their text is
    built only where the full context does. Bucket collisions can produce false positives.
    """

    def prefilter(df: DataFrame, column: str) -> DataFrame:
        # The bucket count bounds the size regardless of the number of contexts, so broadcasting is safe.
        buckets = contexts.select(
            pmod(column, CONTEXT_HASH_BUCKETS).alias("slot")
        ).distinct()
        return df.join(
            broadcast(buckets),
            pmod(column, CONTEXT_HASH_BUCKETS) == buckets.slot,
            "semi",
        )

    remaining_text = concat_ws(" ", F.slice("tokens", col("start") + 1, size("tokens")))
    max_length = regexp_count(remaining_text, lit(rf"\G[{WORD_CHARACTERS}]+ "))
    spans = prefilter(starts, "lead").withColumn(
        "length", explode(sequence(lit(0), max_length))
    )
    spans_with_context = spans.filter(col("length") > 0).withColumn(
        "setting", _context_hash()
    )
    return prefilter(spans_with_context, "setting").select(
        "setting", _phrase().alias("term")
    )


def _context_hash() -> Column:
    """Hash the two tokens before a phrase and the one token after it."""
    return xxhash64("lead", get("tokens", col("start") + col("length")))


def _phrase() -> Column:
    return concat_ws(" ", F.slice("tokens", col("start") + 1, col("length")))


def _tokens(text: Column) -> Column:
    return regexp_extract_all(text, lit(rf"[{WORD_CHARACTERS}]+|\S"), 0)

"""Lexicon-based sentiment scoring for the foods listed in each video.

The videos are unlabelled, so scores come from lexicon terms, whose polarity is flipped by a closely
preceding negation. Statements are split into clauses at commas and conjunctions, and a term applies
to the foods in its own clause, so one sentence can be positive about rice and negative about gels.
A clause with no sentiment term, such as a list item, inherits the polarity of a neighbouring
clause. Questions are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from larder.functions.text import WORD_CHARACTERS, with_pushdown_barrier
from larder.learning.lexicon import ENGLISH_LEXICON, Lexicon, expand_inflections
from larder.models.staging import deduplicate_mentions, explode_mentions
from larder.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# Statements end at terminal punctuation, line breaks and contrastive conjunctions.
STATEMENT_BREAK = (
    r"(?<=[.!?;])\s+|\n|\s(?:but|whereas|however|although|though|yet|unlike)\s"
)
CLAUSE_BREAK = r"[,:]\s|\s(?:and|or|while)\s"

# Strip apostrophes and all HTML entities, whose semicolons must not be treated as boundaries.
STRIP_PATTERN = r"['’]|&#?\w+;"

# Clauses are encoded as one symbol per word: + or - for polarity, ! for a negation, . otherwise.
NEGATION_SCOPE_PATTERN = r"!\.{0,2}"


def score_mention_sentiment(
    staged: DataFrame,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    lexicon: Lexicon = ENGLISH_LEXICON,
) -> DataFrame:
    """Count positive and negative clauses and score the latest mention per video and food.

    `sentiment` ranges from -1 to 1, and is 0 when the video expresses no opinion about the food.
    """
    text = lower(concat_ws("\n", "title_clean", "description_clean"))
    with_clauses = staged.withColumn(
        "verdicts", _extract_polar_clauses(text, vocabulary, lexicon)
    )
    mentions = explode_mentions(with_clauses, vocabulary, "verdicts")
    food_clauses = F.filter(
        "verdicts",
        lambda clause: exists("forms", lambda form: clause["words"].contains(form)),
    )
    with_forms = mentions.withColumn(
        "forms", with_pushdown_barrier(_surface_forms(vocabulary))
    )
    with_polarities = with_forms.withColumn("tones", food_clauses["tone"])

    num_positive = size(F.filter("tones", lambda polarity: polarity > 0))
    num_negative = size("tones") - num_positive
    net_sentiment = try_divide(num_positive - num_negative, size("tones"))
    return deduplicate_mentions(with_polarities).select(
        "video_id",
        "food_name",
        num_positive.alias("favourable_clauses"),
        num_negative.alias("unfavourable_clauses"),
        coalesce(net_sentiment, lit(0.0)).alias("sentiment"),
    )


def aggregate_food_sentiment(
    scored_mentions: DataFrame, prior_videos: int = 5
) -> DataFrame:
    """Count each food's videos by polarity and compute a score in [-1, 1] from non-neutral videos.

    The score is smoothed with `prior_videos` neutral pseudo-counts so one video cannot dominate.
    """
    sentiment = col("sentiment")
    num_positive = count_if(sentiment > 0)
    num_negative = count_if(sentiment < 0)
    score = (num_positive - num_negative) / (num_positive + num_negative + prior_videos)
    return scored_mentions.groupBy("food_name").agg(
        count("*").alias("video_count"),
        num_positive.alias("favourable_videos"),
        num_negative.alias("unfavourable_videos"),
        count_if(sentiment == 0).alias("neutral_videos"),
        score.alias("sentiment_score"),
    )


def _extract_polar_clauses(
    text: Column, vocabulary: Vocabulary, lexicon: Lexicon
) -> Column:
    """Return the non-neutral clauses of `text` as structs of `words` and a non-zero `tone`."""

    def score_clauses(statement: Column) -> Column:
        clauses = transform(split(statement, CLAUSE_BREAK), _pad_words)
        return transform(
            clauses,
            lambda words: _clause_struct(words, _score_polarity(words, lexicon)),
        )

    sentences = split(regexp_replace(text, STRIP_PATTERN, ""), STATEMENT_BREAK)
    statements = transform(
        F.filter(sentences, lambda words: ~words.endswith("?")), score_clauses
    )
    polar_statements = F.filter(
        statements, lambda clauses: exists(clauses, _has_polarity)
    )
    return flatten(
        transform(
            polar_statements, lambda clauses: _propagate_polarity(clauses, vocabulary)
        )
    )


def _clause_struct(words: Column, polarity: Column) -> Column:
    return struct(words.alias("words"), polarity.alias("tone"))


def _has_polarity(clause: Column) -> Column:
    return clause["tone"] != 0


def _propagate_polarity(clauses: Column, vocabulary: Vocabulary) -> Column:
    """Fill each neutral clause's polarity from the next polar clause, or else the previous one.

    The previous one takes precedence if it ends in a food, as in "I love rice, pasta and bread".
    """
    foods = [
        *vocabulary.keywords,
        *vocabulary.synonyms,
        *chain(*vocabulary.synonyms.values()),
    ]
    trailing_food_pattern = f" {_regex_alternation(foods)}(?:e?s)? $"

    def fill_polarity(clause: Column, index: Column) -> Column:
        prev_polar = try_element_at(
            F.filter(F.slice(clauses, 1, index), _has_polarity), lit(-1)
        )
        next_polar = get(
            F.filter(F.slice(clauses, index + 1, size(clauses)), _has_polarity), 0
        )
        continues_list = ~_has_polarity(clause) & prev_polar["words"].rlike(
            trailing_food_pattern
        )
        polarity = when(continues_list, prev_polar["tone"]).otherwise(
            coalesce(next_polar["tone"], prev_polar["tone"])
        )
        return _clause_struct(clause["words"], polarity)

    return transform(clauses, fill_polarity)


def _score_polarity(words: Column, lexicon: Lexicon) -> Column:
    """Return a clause's positive minus negative term count, after applying negations."""
    terms_by_sign = {"+": lexicon.favourable, "-": lexicon.unfavourable}
    for sign, terms in terms_by_sign.items():
        if phrases := [term for term in terms if " " in term]:
            words = regexp_replace(
                words, f" {_regex_alternation(phrases)}(?= )", f" {sign}"
            )

    def encode_word(word: Column) -> Column:
        signs = [
            when(word.isin(sign, *expand_inflections(terms_by_sign[sign])), sign)
            for sign in terms_by_sign
        ]
        return coalesce(when(word.isin(*lexicon.negations), "!"), *signs, lit("."))

    def add_polarity(acc: Column, match: Column) -> Column:
        return acc + when(match.endswith("+") != match.startswith("!"), 1).otherwise(-1)

    encoded = array_join(transform(split(words, " "), encode_word), "")
    matches = regexp_extract_all(encoded, lit(f"(?:{NEGATION_SCOPE_PATTERN})?[+-]"), 0)
    return aggregate(matches, lit(0), add_polarity)


def _regex_alternation(phrases: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})"


def _pad_words(text: Column) -> Column:
    """Normalize `text` so that every word has exactly one space before and after it."""
    return regexp_replace(
        concat(lit(" "), text, lit(" ")), f"[^{WORD_CHARACTERS}]+", " "
    )


def _surface_forms(vocabulary: Vocabulary) -> Column:
    """Return the space-padded surface forms of `food_name`, including synonyms and plurals."""
    synonyms = [
        when(col("food_name") == canonical, lit([canonical, *aliases]))
        for canonical, aliases in vocabulary.synonyms.items()
    ]
    spellings = transform(coalesce(*synonyms, array("food_name")), _pad_words)
    singulars = array_remove(spellings, " ")
    return flatten(transform(singulars, _with_plurals))


def _with_plurals(words: Column) -> Column:
    plurals = [concat(rtrim(words), lit(suffix)) for suffix in ("s ", "es ")]
    return array(words, *plurals, regexp_replace(words, "y $", "ies "))

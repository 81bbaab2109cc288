"""Allow or block web pages using URL rules, falling back to host reputation."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    endswith,
    explode,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    startswith,
    translate,
    when,
)

from larder.llm.link_graph import propagate_trust
from larder.operators.literals import literal_array
from larder.operators.skew import lookup

ALLOW, BLOCK = "allow", "block"

# Words in a hostname that indicate spam.
SPAM_WORDS = (
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for `host` and all its subdomains, matching the path prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    min_distrust: float = 0.1,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust` for each page.

    The longest matching rule sets the verdict. If none matches, a page is blocked when its host's
    distrust is at least `min_distrust` and exceeds its trust, and is allowed otherwise. Both scores
    are propagated along the links in `html` from `seeds` (`host`, `trusted`), which defaults to the
    result of `select_seed_hosts`.

    A URL that is null or has no `://` gets an empty host and path and zero scores, and is allowed.
    Null HTML has no links. Duplicate rows are kept; empty input gives empty output.
    """
    rule_results = apply_rules(pages, rules)
    host_scores = propagate_trust(
        extract_host_links(pages),
        select_seed_hosts(rule_results) if seeds is None else seeds,
    )
    scored = lookup(rule_results, host_scores, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    verdict = coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored.withColumn("verdict", verdict)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `page_id`, `host`, `path`, and the longest matching `rule` with its `verdict`.

    `rule` and `verdict` are null if no rule matches. Ties are broken by the longer host, then in
    favour of blocking.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW!r} or {BLOCK!r}.")
    sorted_rules = sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
    )
    rule_rows = [
        rule._replace(host=rule.host.lower())._asdict()
        for rule in reversed(sorted_rules)
    ]

    def matches_rule(rule: Column) -> Column:
        dotted_hosts = [concat(lit("."), host) for host in (col("host"), rule["host"])]
        return endswith(*dotted_hosts) & startswith("path", rule["path"])

    rule_array = literal_array(rule_rows, "verdict string, host string, path string")
    parsed = pages.select("page_id", _host().alias("host"), _url_part(2).alias("path"))
    return parsed.withColumn("best", get(F.filter(rule_array, matches_rule), 0)).select(
        *parsed.columns, concat("best.host", "best.path").alias("rule"), "best.verdict"
    )


def select_seed_hosts(
    rule_results: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Select seed hosts (`host`, `trusted`) from the output of `apply_rules`.

    A host is an untrusted seed if its name contains a spam word or the rules block a majority of
    its pages. Otherwise it is a trusted seed if the rules allow a majority of its pages.
    """

    def has_majority(verdict: str) -> Column:
        return (2 * count_if(col("verdict") == verdict) > count("*")).alias(verdict)

    hosts = (
        rule_results.filter(col("host") != "")
        .groupBy("host")
        .agg(has_majority(ALLOW), has_majority(BLOCK))
    )
    spam_word_array = lit(list(spam_words)).cast("array<string>")
    is_blocked = col(BLOCK) | arrays_overlap(split("host", "[^a-z]+"), spam_word_array)
    return hosts.filter(is_blocked | col(ALLOW)).select(
        "host", (~is_blocked).alias("trusted")
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return a (`source`, `target`) host edge for each page and each host its anchors link to."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)))
    links = pages.select(_host().alias("source"), explode(targets).alias("target"))
    return links.filter(col("source") != "").withColumn(
        "target", _ascii_lower(col("target"))
    )


def _host() -> Column:
    return _ascii_lower(_url_part(1))


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)

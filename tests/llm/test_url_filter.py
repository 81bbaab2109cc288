"""Test URL rules and trust propagation over links. All hosts and pages are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from larder.llm import queries, sql
from larder.llm.link_graph import propagate_trust
from larder.llm.settings import URL_RULES
from larder.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    extract_host_links,
    classify_pages,
)
from tests.compare import assert_matches_sql, collect_rows
from tests.llm.corpora import with_clashing_columns
from tests.rows import make_dataframe

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_page(page_id: int, host: str, *linked_hosts: str) -> tuple:
    anchors = "".join(
        f'<a href="https://{target}/x">link</a>' for target in linked_hosts
    )
    return page_id, f"https://{host}/de/", anchors


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.COM/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://awww.example.com/en/": ("awww.example.com", "/en/", "example.com/en/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com/en": ("example.com", "/en", "com/"),
        "http://example.com?to=/en/": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "http://telecom/": ("telecom", "/", None),
        "x://net/es/\n://com/": ("net", "/es/\n://com/", "net/es/"),
        "://É.net#/fr/": ("É.net", "", None),
        "example.com/en/": ("", "", None),
        None: ("", "", None),
    }
    pages_df = make_dataframe(
        spark, PAGE_SCHEMA, [(n, url, None) for n, url in enumerate(expected)]
    )
    rule_matches = collect_rows(
        apply_rules(pages_df, URL_RULES), "page_id", "host", "path", "rule"
    )
    assert [row[1:] for row in rule_matches] == list(expected.values())


def test_tied_rules_block_and_empty_rules_return_null_verdict(spark):
    pages_df = make_dataframe(spark, PAGE_SCHEMA, [make_page(1, "a.org")])
    assert (
        apply_rules(pages_df, [Rule(BLOCK, "ORG"), Rule(ALLOW, "org")]).first().verdict
        == BLOCK
    )
    assert apply_rules(pages_df, []).first().verdict is None


def test_extracts_links_only_from_anchors_with_explicit_hosts(spark):
    html = """<A class=x HREF='HTTP://One.org/a'> <a href=//two.org> <a href="/home">
        <img src="http://image.org/"> <a data-href="http://no.org"> <a href="mailto:x@y.org">"""
    pages_df = make_dataframe(
        spark, PAGE_SCHEMA, [(1, "http://from.org/", html), (2, None, html)]
    )
    assert collect_rows(extract_host_links(pages_df)) == [
        ("from.org", "one.org"),
        ("from.org", "two.org"),
    ]


def test_scores_solve_the_personalised_pagerank_equations(spark):
    rng = random.Random(4)
    num_hosts = 25
    damping = 0.5
    edges = [
        (rng.randrange(num_hosts), rng.randrange(num_hosts) if n % 3 else 0)
        for n in range(70)
    ]
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)

    def solve_pagerank(graph: np.ndarray, seeds: list[int]) -> np.ndarray:
        transitions = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(num_hosts) - damping * transitions.T,
            np.isin(range(num_hosts), seeds),
        )

    edge_rows = [(str(a), str(b)) for a, b in edges] + [(None, "1"), ("1", None)]
    seeds = [("1", True), ("1", True), ("2", True), ("0", False), (None, True)]
    scores_df = propagate_trust(
        make_dataframe(spark, "source string, target string", edge_rows),
        make_dataframe(spark, "host string, trusted boolean", seeds),
        damping,
    )
    actual = np.zeros((num_hosts, 2))
    for host, *host_scores in collect_rows(scores_df):
        actual[int(host)] = host_scores
    assert actual[:, 0] == pytest.approx(solve_pagerank(adjacency, [1, 2]), abs=2e-3)
    assert actual[:, 1] == pytest.approx(solve_pagerank(adjacency.T, [0]), abs=3e-3)


def test_distrust_propagates_backwards_and_higher_trust_overrides_it(spark):
    rows = [
        make_page(1, "casino.example.org", "victim.org"),
        make_page(2, "farm.org", "casino.example.org"),
        make_page(3, "feeder.org", "farm.org"),
        make_page(4, "victim.org"),
        make_page(5, "news.com", "careless.org"),
        make_page(6, "careless.org", "casino.example.org"),
        make_page(7, "poker.com"),
        make_page(7, "poker.com"),
        (8, None, None),
        (None, "nonsense", "<a " * 5000),
    ]
    classified_rows = classify_pages(
        with_clashing_columns(make_dataframe(spark, PAGE_SCHEMA, rows)), URL_RULES
    ).collect()
    assert len(classified_rows) == len(rows)
    assert {row.page_id for row in classified_rows if row.verdict == BLOCK} == {1, 2, 3}
    (mixed_trust_page,) = [row for row in classified_rows if row.page_id == 6]
    assert (mixed_trust_page.trust, mixed_trust_page.distrust) == pytest.approx(
        (0.85, 0.425)
    )


def test_unrelated_seeds_do_not_affect_verdicts(spark):
    chain_pages = [
        make_page(1, "casino.example.org"),
        make_page(2, "farm.org", "casino.example.org"),
        make_page(3, "feeder.org", "farm.org"),
    ]
    unrelated_pages = [make_page(n, f"site{n}.com") for n in range(4, 2004)]
    for rows in (chain_pages, chain_pages + unrelated_pages):
        classified_df = classify_pages(
            make_dataframe(spark, PAGE_SCHEMA, rows), URL_RULES
        ).filter("page_id <= 3")
        _, verdicts, distrust = zip(
            *collect_rows(classified_df, "page_id", "verdict", "distrust")
        )
        assert verdicts == (BLOCK,) * 3
        assert distrust == pytest.approx((1, 0.85, 0.85**2))


def test_small_score_contributions_accumulate_at_hub(spark):
    link_farms = [f"farm{n}" for n in range(10_000)]
    edges = [edge for farm in link_farms for edge in (("hub", farm), (farm, "casino"))]
    seeds = [("casino", False), *((f"site{n}", True) for n in range(2000))]
    scores_df = propagate_trust(
        make_dataframe(spark, "source string, target string", edges),
        make_dataframe(spark, "host string, trusted boolean", seeds),
    )
    assert collect_rows(scores_df.filter("host = 'hub'"), "distrust") == [
        (pytest.approx(0.85**2),)
    ]


def test_full_table_rule_verdicts_match_reference_sql(spark, sample_dir):
    classified_df = queries.url_verdicts(spark, sample_dir)
    rule_verdicts_df = classified_df.withColumn(
        "verdict", expr("nvl2(rule, verdict, NULL)")
    )
    assert_matches_sql(
        rule_verdicts_df.drop("trust", "distrust"),
        sql.PAGE_RULES,
        sample_dir,
        ["pages"],
    )
    assert set(collect_rows(classified_df.filter("rule IS NULL"), "verdict")) == {
        (ALLOW,),
        (BLOCK,),
    }

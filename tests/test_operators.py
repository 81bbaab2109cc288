"""Test the generic operators, mostly against brute-force results on seeded random data."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, desc

from larder.operators.baskets import frequent_sets, count_item_pairs
from larder.operators.graph import connected_components, resolve_chains
from larder.operators.keys import composite_key, with_surrogate_keys
from larder.operators.merge import changed_rows, unseen, unseen_in_history
from larder.operators.phrases import find_terms
from larder.operators.ranking import with_global_ranks
from larder.operators.skew import join_skewed
from larder.operators.spelling import find_nearest_names
from tests.compare import sort_rows, collect_rows
from tests.rows import make_dataframe


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


def column(spark, name: str, values):
    return make_dataframe(spark, f"{name} string", [(value,) for value in values])


def generate_random_strings(chance, alphabet, max_length: int, count: int) -> list[str]:
    lengths = [chance.randint(1, max_length) for _ in range(count)]
    return sorted({"".join(chance.choices(alphabet, k=length)) for length in lengths})


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    names_df = spark.range(20_000).select(col("id").cast("string").alias("name"))
    keyed_rows = collect_rows(with_surrogate_keys(names_df, "key", "name"))
    assert len({key for key, _ in keyed_rows}) == 20_000 and keyed_rows[0][0] > 0
    assert (
        collect_rows(with_surrogate_keys(names_df.repartition(7), "key", "name"))
        == keyed_rows
    )


def test_existing_keys_are_preserved_and_new_keys_exceed_stored_max(spark):
    existing_df = make_dataframe(
        spark, "key bigint, name string", [(3, "old"), (90_000, "dropped")]
    )
    incoming_df = make_dataframe(
        spark, "key bigint, name string", [(3, "old"), (None, "new")]
    )
    keys = dict(
        collect_rows(
            with_surrogate_keys(incoming_df, "key", "name", existing_df), "name", "key"
        )
    )
    assert keys["old"] == 3 and keys["new"] > 90_000


def test_composite_key_is_null_if_any_part_is_null(spark):
    parts_df = make_dataframe(spark, "a string, b bigint", [("x_1", 2), ("x", None)])
    assert collect_rows(parts_df.select(composite_key("a", "b"))) == [
        (None,),
        ("x_1_2",),
    ]


@pytest.mark.parametrize("new_rows", [unseen, unseen_in_history])
def test_null_keys_are_excluded_and_do_not_suppress_new_rows(spark, new_rows):
    incoming_df = column(spark, "k", ["a", "A", None])
    existing_df = column(spark, "k", ["a", "a", None])
    assert collect_rows(new_rows(incoming_df, existing_df, "k")) == [("A",)]


def test_change_detection_is_null_safe_and_preserves_existing_columns(spark):
    existing = [(1, "a", 10), (2, "b", 20), (3, None, 30), (4, None, 40)]
    incoming = [(1, "a"), (2, None), (3, None), (4, "d"), (5, None)]
    changes_df = changed_rows(
        make_dataframe(spark, "k int, v string", incoming),
        make_dataframe(spark, "k int, v string, id int", existing),
        "k",
    )
    assert collect_rows(changes_df) == [(2, None, 20), (4, "d", 40), (5, None, None)]


def test_change_detection_with_ordering_columns_returns_only_newer_rows(spark):
    schema = "k int, at int, v string"
    existing_df = make_dataframe(
        spark, schema, [(1, 5, "s"), (2, 5, "s"), (3, 5, "s"), (4, None, "s")]
    )
    incoming_df = make_dataframe(
        spark, schema, [(1, 4, "i"), (2, 5, "i"), (3, 6, "i"), (4, 0, "i")]
    )
    assert collect_rows(changed_rows(incoming_df, existing_df, "k", ["at"]), "k") == [
        (3,),
        (4,),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_matches_regular_join(spark, configure, how, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    skewed_df = column(spark, "k", ["hot"] * 5 + ["", "absent", None])
    lookup_df = make_dataframe(
        spark, "k string, v int", [("hot", 1), ("hot", 2), ("", 3), (None, 4)]
    )
    assert collect_rows(join_skewed(skewed_df, lookup_df, "k", how)) == collect_rows(
        skewed_df.join(lookup_df, "k", how)
    )


def test_global_ranks_are_consecutive_across_range_partitions(
    spark, chance, many_partitions
):
    rows = [
        (chance.randint(1, 5), n, chance.choice([True, False, None]))
        for n in range(400)
    ]
    kind_counts, expected = Counter(), []
    for rank, row in enumerate(sorted(rows, key=lambda row: (-row[0], row[1])), 1):
        kind_counts[row[2]] += 1
        expected.append((*row, rank, kind_counts[row[2]]))
    unranked_df = make_dataframe(spark, "score int, id int, kind boolean", rows)
    ranked_df = with_global_ranks(
        unranked_df, [desc("score"), "id"], {"overall": [], "in_kind": ["kind"]}
    )
    assert collect_rows(ranked_df) == sort_rows(expected)


def test_resolves_chains_and_detects_cycles_of_any_length(spark):
    chain = [f"n{n}" for n in range(20)]
    cyclic_edges = [
        ("a", "b"),
        ("b", "a"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("tail", "x"),
    ]
    edges = [*pairwise(chain), *cyclic_edges, ("self", "self"), ("to self", "self")]
    expected = [(node, "n19", 19 - n) for n, node in enumerate(chain[:-1])]
    expected += [(node, None, None) for node, _ in cyclic_edges] + [
        ("to self", "self", 1)
    ]
    resolved_df = resolve_chains(
        make_dataframe(spark, "node string, target string", edges)
    )
    assert collect_rows(resolved_df) == sort_rows(expected)


def test_connected_components_on_path_star_and_random_graphs(spark, chance):
    path = chance.sample(range(40), 40)
    edges = [*pairwise(path), *[(199, leaf) for leaf in range(100, 130)], (300, 300)]
    edges += [
        (chance.randrange(200, 260), chance.randrange(200, 260)) for _ in range(35)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_rows(
        connected_components(make_dataframe(spark, "a int, b int", edges))
    ) == sorted(expected)


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(target, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (a != b))
            )
    return costs[-1]


def assert_nearest_names(
    spark, spellings: list[str], names: list[str], crowded_above: int
) -> None:
    nearest = {
        spelling: min((edit_distance(spelling, name), name) for name in names)
        for spelling in spellings
    }
    expected = [
        (spelling, name, distance)
        for spelling, (distance, name) in nearest.items()
        if distance <= 2
    ]
    matches_df = find_nearest_names(
        column(spark, "spelling", spellings),
        column(spark, "name", names),
        crowded_above,
    )
    assert {distance for *_, distance in expected} == {0, 1, 2}
    assert collect_rows(matches_df) == sorted(expected)


@pytest.mark.parametrize("crowded_above", [200, 3, 0])
def test_fuzzy_matching_has_no_false_negatives(spark, chance, crowded_above):
    def generate_names() -> list[str]:
        brands = generate_random_strings(chance, "xyz", 5, 60)
        return generate_random_strings(chance, "abé🍌", 9, 120) + [
            f"{brand} oat bar mix" for brand in brands
        ]

    assert_nearest_names(spark, generate_names(), generate_names(), crowded_above)


@pytest.mark.parametrize(
    "template", ["{}", "bar {}", "{} with oats, honey and a pinch of salt"]
)
def test_fuzzy_matching_breaks_ties_by_name_among_many_similar_names(
    spark, chance, template
):
    names = [
        template.format(code) for code in generate_random_strings(chance, "012", 6, 160)
    ]
    spellings = [
        template.format(code)
        for code in generate_random_strings(chance, "0123x", 8, 40)
    ]
    assert_nearest_names(spark, spellings, names, crowded_above=2)


def test_find_terms_returns_every_match_on_word_boundaries(spark, chance):
    alphabet = "aaé𝐀1  .\n🍌"
    texts = generate_random_strings(chance, alphabet, 30, 150)
    terms = generate_random_strings(chance, alphabet, 4, 150)

    def has_word_boundaries(text: str, start: int, end: int) -> bool:
        return not text[:start][-1:].isalnum() and not text[end : end + 1].isalnum()

    expected = [
        (text_id, term)
        for text_id, text in enumerate(texts)
        for term in terms
        for start in range(len(text))
        if text.startswith(term, start)
        and has_word_boundaries(text, start, start + len(term))
    ]
    texts_df = make_dataframe(spark, "number int, text string", enumerate(texts))
    assert collect_rows(find_terms(texts_df, column(spark, "term", terms))) == sorted(
        expected
    )


@pytest.fixture
def baskets(chance) -> list[list[int]]:
    small_baskets = [
        sorted(chance.sample(range(8), chance.randint(1, 5))) for _ in range(80)
    ]
    return [*small_baskets, list(range(14))]


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_dataframe(spark, "basket int, item int", rows)


@pytest.mark.parametrize("tile_width", [256, 3])
def test_pairs_are_counted_once_regardless_of_tile_width(spark, baskets, tile_width):
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = sorted((*pair, count) for pair, count in counts.items())
    assert (
        collect_rows(count_item_pairs(make_basket_items_df(spark, baskets), tile_width))
        == expected
    )


@pytest.mark.parametrize("threshold", [2, 7, 100])
def test_frequent_itemsets_are_exactly_those_meeting_min_support(
    spark, baskets, threshold
):
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for subset in combinations(basket, size)
    )
    expected = sorted((list(items), n) for items, n in counts.items() if n >= threshold)
    assert (
        collect_rows(frequent_sets(make_basket_items_df(spark, baskets), threshold))
        == expected
    )

"""Test connected components, name clustering and set similarity against brute-force results."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from mealmill.analytics.restaurants import cluster_restaurant_names
from mealmill.operators import overlap
from mealmill.operators.components import with_component
from mealmill.operators.overlap import find_most_similar
from mealmill.session import create_small_df
from tests.support import collect_rows, stored_orders


def connected_sets(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_by_label(labelled_nodes):
    nodes_by_label = defaultdict(set)
    for node, label in labelled_nodes:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def is_one_typo_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    shorter, longer = sorted([a, b], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_connected_components_of_long_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    edges = [*pairwise(range(200)), *[(200, leaf) for leaf in range(201, 350)]]
    edges += [tuple(rng.sample(range(350, 500), 2)) for _ in range(70)]
    actual_df = with_component(
        spark.range(500), "id", create_small_df(spark, edges, "a long, b long")
    )
    assert group_by_label(collect_rows(actual_df)) == connected_sets(range(500), edges)


def test_names_within_edit_distance_one_are_clustered_transitively(spark):
    rng = random.Random(6)
    names = {"".join(rng.choices("abAé 😀", k=rng.randint(1, 7))) for _ in range(300)}
    edges = [
        pair
        for pair in combinations(names, 2)
        if is_one_typo_apart(*map(str.lower, pair))
    ]
    orders = stored_orders(
        spark, *[{"restaurant_name": name} for name in [*names, "", None]]
    )
    actual = collect_rows(
        cluster_restaurant_names(orders), "restaurant_name", "canonical_name"
    )
    assert group_by_label(actual) == connected_sets(names, edges)


def assert_ranking_matches_brute_force(spark, sets, hub_sets):
    expected = []
    for name, members in sorted(sets.items()):
        neighbours = sorted(
            (
                -len(members & others) / len(members | others),
                other_name,
                len(members & others),
            )
            for other_name, others in sets.items()
            if other_name != name and len(members & others) >= 3
        )
        for rank, (neg_jaccard, other_name, shared_count) in enumerate(
            neighbours[:4], start=1
        ):
            expected.append((name, rank, other_name, shared_count, -neg_jaccard))

    memberships = [
        (name, member) for name, members in sets.items() for member in members
    ]
    df = create_small_df(spark, memberships * 2, "name string, member string")
    assert (
        collect_rows(find_most_similar(df, limit=4, min_shared=3, hub_sets=hub_sets))
        == expected
    )


@pytest.mark.parametrize(
    ("hub_sets", "most_hubs"),
    [(1000, 1024), (12, 1024), (1, 1024), (1, 63)],
    ids=["no hubs", "few hubs", "mostly hubs", "full masks"],
)
def test_similarity_ranking_is_independent_of_hub_selection(
    spark, monkeypatch, hub_sets, most_hubs
):
    monkeypatch.setattr(overlap, "MOST_HUBS", most_hubs)
    rng = random.Random(7)
    probabilities = {f"member {i}": 0.7 if i < 5 else 0.08 for i in range(90)}
    sets = {
        f"set {i}": {
            member for member, prob in probabilities.items() if rng.random() < prob
        }
        for i in range(60)
    }
    assert_ranking_matches_brute_force(spark, sets, hub_sets)


def test_blocked_join_with_many_hubs_produces_fewer_rows_than_self_join(
    spark, monkeypatch
):
    rng = random.Random(8)
    hubs = [f"hub {i}" for i in range(30)]
    sets = {f"set {i}": {hub for hub in hubs if rng.random() < 0.5} for i in range(600)}
    joined_dfs = []
    original_join = overlap.meet_in_blocks
    monkeypatch.setattr(
        overlap,
        "meet_in_blocks",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )

    assert_ranking_matches_brute_force(spark, sets, hub_sets=200)

    self_join_count = sum(
        sum(hub in members for members in sets.values()) ** 2 for hub in hubs
    )
    assert sum(df.count() for df in joined_dfs) < 0.5 * self_join_count

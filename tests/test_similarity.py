"""Test the similarity join and connected components against brute-force Python implementations."""

from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest

from heftbook.operators.components import connected_components
from heftbook.operators.similarity import SMALL_SET_SIZE, SimilarSets
from tests.comparison import assert_rows, to_sorted_tuples
from tests.inputs import make_df


def generate_near_duplicate_sets():
    """Generate chains of exact and near duplicates, sized above and below `SMALL_SET_SIZE`, that all share one hot item."""
    rng = Random(0)
    sets = []
    for size in (
        2,
        4,
        5,
        6,
        9,
        20,
        SMALL_SET_SIZE - 2,
        SMALL_SET_SIZE,
        SMALL_SET_SIZE + 3,
        2 * SMALL_SET_SIZE,
        80,
        4 * SMALL_SET_SIZE + 5,
    ):
        items = set(rng.sample(range(1, 150), size))
        for _ in range(12):
            sets.append(items | {0})
            dropped = rng.sample(sorted(items), rng.randint(0, len(items) // 5))
            items = items - set(dropped) | set(
                rng.sample(range(1, 150), rng.randint(0, 1 + size // 8))
            )
    rng.shuffle(sets)
    return dict(enumerate(sets))


def make_members_df(spark, sets):
    return make_df(
        spark,
        "set_id bigint, item int",
        [(set_id, item) for set_id in sets for item in sets[set_id]],
    )


def brute_force_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(nodes) for node, nodes in component_by_node.items()}


@pytest.mark.parametrize(
    ("threshold", "min_size"), [(Fraction(4, 5), 5), (Fraction(1, 2), 1)]
)
def test_similar_pairs_and_link_components_match_brute_force(
    spark, threshold, min_size
):
    sets = generate_near_duplicate_sets()
    eligible_pairs = combinations(
        [set_id for set_id in sets if len(sets[set_id]) >= min_size], 2
    )
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in eligible_pairs
    ]
    expected = [
        (a, b, n_shared, n_shared / n_union)
        for a, b, n_shared, n_union in overlaps
        if n_shared >= threshold * n_union
    ]

    similar_sets = SimilarSets(make_members_df(spark, sets), float(threshold), min_size)

    assert_rows(similar_sets.pairs(), expected)
    assert brute_force_components(
        to_sorted_tuples(similar_sets.links())
    ) == brute_force_components([pair[:2] for pair in expected])


def test_near_duplicate_cluster_is_linked_without_enumerating_all_pairs(spark):
    cluster = {set_id: {*range(-12, 0), set_id // 2} for set_id in range(600)}

    links = to_sorted_tuples(
        SimilarSets(make_members_df(spark, cluster), 0.8, 5).links()
    )

    assert brute_force_components(links) == dict.fromkeys(cluster, 0)
    assert len(links) < 2 * len(cluster)


def test_large_dissimilar_sets_produce_few_candidate_pairs(spark):
    rng = Random(2)
    dissimilar_sets = {set_id: rng.sample(range(8_000), 50) for set_id in range(4_000)}

    candidates = SimilarSets(
        make_members_df(spark, dissimilar_sets), 0.8, 5
    ).candidates()

    assert candidates.filter("a != b").count() < len(dissimilar_sets) / 10


def test_connected_components_handles_long_chains(spark):
    chain = Random(1).sample(range(100, 400), 300)
    edges = [
        *pairwise(chain),
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 1),
        *[(50, leaf) for leaf in range(40, 50)],
    ]

    components = connected_components(
        make_df(spark, "a bigint, b bigint", [*edges, (7, 7)])
    )

    assert_rows(components, brute_force_components(edges).items())

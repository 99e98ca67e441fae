"""Test frequent itemset mining and graph algorithms against brute-force results."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, floor

from tests.support import (
    CANCELLED,
    DELIVERED,
    at,
    create_df,
    collect_sorted_rows,
    run_sql,
    get_sample_folder,
)
from tillworks.operators.associations import RuleThresholds, association_rules
from tillworks.operators.graph import communities, connected_components
from tillworks.operators.itemsets import Baskets, frequent_itemsets, frequent_pairs
from tillworks.plain_sql import load_plain_sql
from tillworks.plans.baskets.together import (
    copurchase_product_rank,
    product_communities,
    products_bought_together,
)


def generate_baskets(seed: int) -> list[list[int]]:
    rng = random.Random(seed)
    sizes = [rng.choice([1, 2, 3, 4, 6, 9, 14]) for _ in range(45)]
    return [sorted(rng.sample(range(-2, 22), size)) for size in sizes]


def create_basket_items_df(spark, baskets: list[list[int]]):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df(spark, rows, "basket bigint, item bigint")


def count_frequent_itemsets(
    baskets: list[list[int]], size: int, min_support: int
) -> dict[tuple, int]:
    counts = Counter(
        itemset for basket in baskets for itemset in combinations(basket, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_support}


@pytest.mark.parametrize(("least", "small_basket"), [(3, 256), (1, 3), (2, 0), (5, 4)])
def test_pair_counts_are_exact_for_any_basket_size_threshold(
    spark, least, small_basket
):
    baskets = generate_baskets(least)
    result_df = frequent_pairs(
        Baskets.of(create_basket_items_df(spark, baskets), small_basket), least
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*pair, n) for pair, n in count_frequent_itemsets(baskets, 2, least).items()
    )


def test_large_baskets_are_not_expanded_into_pairs(spark):
    # Expanding these two baskets would produce ten billion pairs.
    large_baskets_df = spark.range(200_000).select(
        (col("id") % 2 - 2), floor(col("id") / 2)
    )
    items_df = create_basket_items_df(spark, [[5, 6, 7], [5, 6]]).union(
        large_baskets_df
    )
    assert collect_sorted_rows(frequent_pairs(Baskets.of(items_df), 3)) == [
        (5, 6, 4),
        (5, 7, 3),
        (6, 7, 3),
    ]


def test_frequent_itemsets(spark):
    baskets = generate_baskets(7) + [[1, 2, 3, 4, 5, 6]] * 4
    result_df = frequent_itemsets(
        Baskets.of(create_basket_items_df(spark, baskets), 5), 4, max_size=4
    )
    expected = [
        entry
        for size in (2, 3, 4)
        for entry in count_frequent_itemsets(baskets, size, 4).items()
    ]
    assert sorted(
        (tuple(items), count) for items, count in result_df.collect()
    ) == sorted(expected)


def test_counts_deduplicate_items_but_not_identical_baskets(spark):
    items_df = create_basket_items_df(
        spark, [[1, 2], [2, 1], [1, 1], [1, 3, 3, 4], [4, 3, 1]]
    )
    baskets = Baskets.of(items_df, small_basket=2)
    assert collect_sorted_rows(baskets.item_counts()) == [
        (1, 5),
        (2, 2),
        (3, 2),
        (4, 2),
    ]
    assert collect_sorted_rows(spark.range(1).select(baskets.count())) == [(5,)]


def test_identical_baskets_are_expanded_once(spark):
    # Expanding each of these baskets separately would produce two billion itemsets.
    items_df = spark.range(2_000_000).select(floor(col("id") / 20), col("id") % 20)
    result_df = frequent_itemsets(
        Baskets.of(items_df.toDF("basket", "item")), 10, max_size=5
    )
    itemset_count = sum(math.comb(20, size) for size in range(2, 6))
    assert collect_sorted_rows(result_df.groupBy("baskets").count()) == [
        (100_000, itemset_count)
    ]


@pytest.mark.parametrize("final_edges", [0, 100, 10_000])
def test_connected_components_of_chain_star_and_isolated_nodes(spark, final_edges):
    chain = random.Random(1).sample(range(600), 600)
    star = [(1000, leaf) for leaf in range(900, 1000)]
    edges = [*pairwise(chain), *star, (2000, 2000), (950, 1000)]
    nodes = [*chain, *range(900, 1001), 2000, -5]
    result_df = connected_components(
        create_df(spark, zip(nodes), "node bigint"),
        create_df(spark, edges, "src bigint, dst bigint"),
        final_edges,
    )
    expected = [(n, 0, 600) for n in chain] + [(n, 900, 101) for n in range(900, 1001)]
    assert collect_sorted_rows(result_df) == sorted(
        [*expected, (2000, 2000, 1), (-5, -5, 1)]
    )


def weights_by_node(edge_weights: dict[tuple, int]) -> dict[int, dict[int, int]]:
    weights = defaultdict(dict)
    for (a, b), weight in edge_weights.items():
        weights[a][b] = weights[b][a] = weight
    return weights


def test_product_rank_matches_twenty_iterations_of_weighted_pagerank(spark, shop_with):
    baskets = generate_baskets(3) + [[50, 51]] * 3
    orders = [
        (n, None, at("2025-01-01"), [DELIVERED, 99][n % 2]) for n in range(len(baskets))
    ]
    order_items = [
        (order_id, line_no, product_id, -1)
        for order_id, basket in enumerate([*baskets, [50, 51], [50, 51]])
        for line_no, product_id in enumerate(basket + basket[:1])
    ]
    cancelled_order = (len(baskets), 1, at("2025-01-01"), CANCELLED)
    ranked_df = copurchase_product_rank(
        spark,
        shop_with(customer_orders=[*orders, cancelled_order], order_items=order_items),
    )

    weights = weights_by_node(count_frequent_itemsets(baskets, 2, 3))
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(20):
        score_per_weight = {
            node: scores[node] / sum(weights[node].values()) for node in weights
        }
        scores = {
            node: 0.15 / len(weights)
            + 0.85 * sum(score_per_weight[n] * w for n, w in neighbors.items())
            for node, neighbors in weights.items()
        }
    expected = [
        (node, len(weights[node]), pytest.approx(scores[node]))
        for node in sorted(weights)
    ]
    assert collect_sorted_rows(ranked_df) == expected


def test_weakly_linked_cliques_are_separate_communities(spark):
    cliques = [range(start, start + 5) for start in (0, 10, 20, 30)]
    clique_edges = [
        (a, b, 10) for clique in cliques for a, b in combinations(clique, 2)
    ]
    edges = [*clique_edges, (4, 10, 3), (14, 20, 3), (24, 30, 3), (70, 71, 3)]
    actual = communities(
        create_df(spark, edges, "src bigint, dst bigint, weight bigint")
    ).collect()
    assert len(actual) == 22
    assert all(row.group_id == row.node // 10 * 10 for row in actual)


def test_product_communities_have_high_modularity(spark):
    folder = get_sample_folder("sf0.01")
    pairs = collect_sorted_rows(
        run_sql(folder, load_plain_sql(products_bought_together))
    )
    weights = weights_by_node({(a, b): pair_count for a, b, pair_count, *_ in pairs})
    actual = collect_sorted_rows(product_communities(spark, folder))
    assert [row[:2] for row in actual] == sorted(
        (n, sum(neighbors.values())) for n, neighbors in weights.items()
    )

    members_by_community = defaultdict(set)
    for product_id, _, community_id in actual:
        members_by_community[community_id].add(product_id)
    total_degree = sum(row[1] for row in actual)
    modularity = 0
    for community_id, members in members_by_community.items():
        assert community_id == min(members)
        incident_edges = [
            (neighbor, weight)
            for node in members
            for neighbor, weight in weights[node].items()
        ]
        modularity += (
            sum(weight for neighbor, weight in incident_edges if neighbor in members)
            / total_degree
        )
        modularity -= (sum(weight for _, weight in incident_edges) / total_degree) ** 2
    assert modularity >= 0.6


def test_chain_communities_merge_until_modularity_stops_improving(spark):
    chain_df = spark.range(1999).selectExpr(
        "id AS src", "id + 1 AS dst", "3L AS weight"
    )
    degrees = defaultdict(int)
    for _, degree, group_id in collect_sorted_rows(
        communities(chain_df).select("node", "degree", "group_id")
    ):
        degrees[group_id] += degree
    degree_shares = [degree / (6 * 1999) for degree in degrees.values()]
    assert (
        1 - (len(degree_shares) - 1) / 1999 - sum(share**2 for share in degree_shares)
        > 0.94
    )
    assert all(
        a * b >= 1 / (2 * 1999) for a, b in zip(degree_shares, degree_shares[1:])
    )


@pytest.mark.parametrize("small_basket", [4, 256])
def test_association_rules_match_brute_force(spark, small_basket):
    baskets = generate_baskets(seed=5)
    thresholds = RuleThresholds(2, 1.31, 0.331, usual_size=3)

    def get_basket_weights(*items: int) -> list[float]:
        return [
            min(3 / len(basket), 1) for basket in baskets if set(items) <= set(basket)
        ]

    expected = [
        (a, b, pytest.approx(sum(get_basket_weights(a, b))))
        for a in range(-2, 22)
        for b in range(-2, 22)
        if a != b
        and sum(get_basket_weights(a, b))
        >= max(thresholds.evidence, thresholds.confidence * sum(get_basket_weights(a)))
    ]
    rules_df = association_rules(
        Baskets.of(create_basket_items_df(spark, baskets), small_basket), thresholds
    )
    assert (
        expected
        and collect_sorted_rows(rules_df.selectExpr("src", "dst", "double(evidence)"))
        == expected
    )

"""Test fuzzy matching, connected components, PageRank and frequent itemsets against brute force."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from siloweave.operators.components import connected_components
from siloweave.operators.itemsets import find_frequent_itemsets
from siloweave.operators.pagerank import pagerank
from siloweave.operators.similarity import find_similar_text_pairs
from siloweave.plain_sql import load_sql
from siloweave.reports import queries
from tests.comparison import assert_same_rows, create_df, fetch_sql_rows


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        diagonal, costs[0] = costs[0], i
        for j, char_b in enumerate(b, 1):
            min_cost = min(
                costs[j] + 1, costs[j - 1] + 1, diagonal + (char_a != char_b)
            )
            diagonal, costs[j] = costs[j], min_cost
    return costs[-1]


def add_typos(text: str, rng: random.Random) -> str:
    for _ in range(rng.randint(0, 3)):
        position = rng.randrange(len(text) + 1)
        replacement = rng.choice(["", "a", "b", "é", "🌱"])
        text = text[:position] + replacement + text[position + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize(
    "max_distance, max_comparisons", [(2, 10_000), (2, 4), (1, 4), (3, 400)]
)
def test_finds_all_similar_pairs_regardless_of_bucket_splits(
    spark, max_distance, max_comparisons
):
    rng = random.Random(max_distance)
    # Synthetic names with deliberate typos.
    base_names = [
        "ab",
        "abab",
        "aaaaaaaa",
        "種苗 seeds",
        "north field station",
        "south field station",
    ]
    texts = sorted(
        {add_typos(rng.choice(base_names), rng) for _ in range(250)},
        key=lambda t: (len(t), t),
    )
    distances = [(a, b, edit_distance(a, b)) for a, b in combinations(texts, 2)]
    df = create_df(spark, "text string", [(text,) for text in texts])
    pairs_df = find_similar_text_pairs(df, max_distance, max_comparisons)
    assert_same_rows(pairs_df, [pair for pair in distances if pair[2] <= max_distance])


def test_name_matches_equal_all_pairs_comparison(spark, data_dir):
    names = fetch_sql_rows(
        data_dir,
        "SELECT installation_id, id, lower(trim(name, ' ')) AS text FROM organizations"
        " WHERE id <> 15 AND length(text) >= 5 ORDER BY ALL",
    )
    expected = [
        (*a[:2], *b[:2], distance)
        for a, b in combinations(names, 2)
        if a[0] < b[0] and abs(len(a[2]) - len(b[2])) <= 2
        if (distance := edit_distance(a[2], b[2])) <= 2
    ]
    assert expected
    assert_same_rows(queries.organization_name_matches(spark, data_dir), expected)


def test_connected_components_handles_long_chains_and_high_degree_tokens(spark):
    chain_rows = [
        (item, f"link{item - offset}") for item in range(150) for offset in (0, 1)
    ]
    shared_token_rows = [(item, "shared") for item in range(1_000, 1_200)] * 2
    df = create_df(
        spark,
        "item long, token string",
        [*chain_rows, *shared_token_rows, (5_000, "alone")],
    )
    members = defaultdict(list)
    for item, component in connected_components(df).collect():
        members[component].append(item)
    assert sorted(map(sorted, members.values())) == [
        list(range(150)),
        list(range(1_000, 1_200)),
    ]


def reference_pagerank(edges: list[tuple], damping: float) -> list[tuple]:
    scores = []
    for graph in {edge[0] for edge in edges}:
        graph_edges = [edge[1:] for edge in edges if edge[0] == graph]
        nodes = sorted({node for edge in graph_edges for node in edge[:2]})
        num_nodes = len(nodes)
        transition_matrix = np.zeros((num_nodes, num_nodes))
        for source, target, weight in graph_edges:
            transition_matrix[nodes.index(source), nodes.index(target)] += weight
        transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
        transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
        ranks = np.linalg.solve(
            np.eye(num_nodes) - damping * transition_matrix.T,
            [(1 - damping) / num_nodes] * num_nodes,
        )
        scores += [(graph, node, float(rank)) for node, rank in zip(nodes, ranks)]
    return scores


def test_pagerank_matches_reference_for_single_and_multiple_blocks(spark):
    small_graph = [(1, 1, 2, 3), (1, 2, 1, 1), (1, 2, 3, 4), (1, 9, 9, 0)]
    large_graph = [(2, *edge[1:]) for edge in small_graph] + [
        (2, 3, 4, 1),
        (2, -1, 2, 2),
    ]
    edges_df = create_df(
        spark,
        "graph long, source long, target long, weight long",
        small_graph + large_graph,
    )
    scores_df = pagerank(
        edges_df, damping=0.85, tolerance=1e-10, edges_per_block=len(small_graph)
    )
    assert_same_rows(scores_df, reference_pagerank(small_graph + large_graph, 0.85))


def test_navigation_rank_matches_reference_pagerank(spark, data_dir):
    transitions = fetch_sql_rows(
        data_dir, load_sql("siloweave.reports", "action_transitions")
    )
    zero_weight_loops = fetch_sql_rows(
        data_dir,
        "SELECT DISTINCT installation_id, action_id, action_id, 0 FROM users_actions_log"
        " WHERE COLUMNS(*) IS NOT NULL",
    )
    edges = [row[:4] for row in transitions if row[1] != row[2]] + zero_weight_loops
    assert_same_rows(
        queries.action_navigation_rank(spark, data_dir), reference_pagerank(edges, 0.85)
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(3)
    items = [-2, 1, 2, 3, 9, 10, 11, 100]
    baskets = [sorted(rng.sample(items, rng.randint(1, 6))) for _ in range(60)]
    counts = Counter(
        s for basket in baskets for n in (2, 3, 4) for s in combinations(basket, n)
    )
    expected = [(",".join(map(str, s)), n, n / 60) for s, n in counts.items() if n >= 6]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = create_df(spark, "b long, i long", basket_items * 2)
    assert 6 in counts.values()
    assert_same_rows(
        find_frequent_itemsets(df, ["b"], "i", Fraction(1, 10), 4), expected
    )

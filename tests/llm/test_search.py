"""Tests the dual-tree search against a brute-force reference that scores every pair."""

from itertools import combinations

import numpy as np
import pytest

from tarnflow.llm import cover_tree
from tarnflow.llm.cover_tree import CoverTree, search
from tarnflow.llm.plain_sql import get_sql_statement
from tarnflow.llm.queries import nearest_embeddings
from tarnflow.llm.search import top_k_inner_products
from tests.llm.support import run_duckdb_query


def generate_clustered_vectors(seed, count, spread=3):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-200, 200, (12, 6))
    return centres[rng.integers(0, 12, count)] + rng.integers(
        -spread, spread + 1, (count, 6)
    )


def reference_top_k(vectors, query_ids, k):
    """Return (query, rank, match, score) rows for each query's top k, using arbitrary-precision integers."""
    rows = []
    for query in query_ids:
        scores = {
            match: sum(a * b for a, b in zip(vectors[query], vectors[match]))
            for match in vectors
        }
        top_matches = sorted(
            set(vectors) - {query}, key=lambda match: (-scores[match], match)
        )[:k]
        rows += [
            (query, rank, match, scores[match])
            for rank, match in enumerate(top_matches, 1)
        ]
    return rows


def table(spark, rows, element_type="bigint"):
    return spark.createDataFrame(
        list(rows), f"vec_id bigint, embedding array<{element_type}>"
    )


def test_cover_tree_satisfies_nesting_covering_and_separation():
    tree = CoverTree(
        np.arange(900), generate_clustered_vectors(1, 900, spread=30), leaf_size=8
    )
    for node, children in enumerate(tree.children):
        members = tree.vectors[tree.start[node] : tree.stop[node]]
        assert np.linalg.norm(
            members - tree.centre[node], axis=1
        ).max() == pytest.approx(tree.radius[node])
        if len(children):
            assert (tree.centre[children[0]] == tree.centre[node]).all()
            assert (tree.stop - tree.start)[children].sum() == len(members)
            centre_distances = [
                np.linalg.norm(a - b) for a, b in combinations(tree.centre[children], 2)
            ]
            assert min(centre_distances) >= tree.radius[children].max()


@pytest.mark.parametrize("spread", [0, 3, 300])
def test_pruning_keeps_all_top_k_matches_and_ties(spread):
    vectors = generate_clustered_vectors(2, 1500, spread).astype(float)
    tree = CoverTree(np.arange(1500), vectors, leaf_size=8)
    candidates = {
        pair
        for queries, matches, _ in search(tree, tree, 3, True)
        for pair in zip(queries, matches)
    }
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert candidates >= set(zip(*np.nonzero(scores >= np.sort(scores)[:, -3:-2])))


def test_search_prunes_most_leaves_on_clustered_data(monkeypatch):
    leaf_counts = []
    monkeypatch.setattr(
        cover_tree, "_scan_leaves", lambda *args: leaf_counts.append(len(args[3])) or ()
    )
    tree = CoverTree(
        np.arange(3000), generate_clustered_vectors(3, 3000).astype(float), leaf_size=16
    )
    list(search(tree, tree, 5, True))
    assert np.mean(leaf_counts) < 0.2 * tree.is_leaf.sum()


def test_blocked_search_matches_brute_force_with_ties(spark):
    vectors = dict(
        enumerate(
            generate_clustered_vectors(4, 400, spread=1).tolist()
            + [[90, 90, 90, 90, 90, 90]] * 200
        )
    )
    df = table(spark, vectors.items())
    actual_df = top_k_inner_products(
        df.filter("vec_id % 7 = 0"),
        df,
        4,
        query_block_values=200,
        data_block_values=1500,
    )
    assert sorted(map(tuple, actual_df.collect())) == reference_top_k(
        vectors, range(0, 600, 7), 4
    )


def test_handles_edge_case_vectors_and_scores_beyond_double_precision(spark):
    vectors = {
        1: [2**31 + 1, 1],
        2: [2**31 + 1, 2],
        3: [2**31 + 1, 3],
        4: [],
        5: [-1],
        6: [0, 1, 9],
    }
    edge_cases = [
        (7, None),
        (8, [1, None]),
        (None, [1, 1]),
        (2, vectors[2]),
        (5, [4, 4]),
    ]
    df = table(spark, [*vectors.items(), *edge_cases]).selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS score"
    )
    assert sorted(
        map(tuple, top_k_inner_products(df, df, 9).collect())
    ) == reference_top_k(vectors, vectors, 9)


def test_floats_are_scored_as_doubles_and_non_finite_vectors_are_excluded(spark):
    df = table(
        spark,
        [(1, [0.5, 1.0]), (2, [2.0, 0.25]), (3, [np.nan, 1.0]), (4, [np.inf, 1.0])],
        "float",
    )
    actual_df = top_k_inner_products(df, df, 1, skip_own_id=False)
    assert sorted(map(tuple, actual_df.collect())) == [
        (1, 1, 1, 1.25),
        (2, 1, 2, 4.0625),
    ]
    assert top_k_inner_products(df, df.limit(0), 1).isEmpty()


def test_query_matches_duckdb_reference(spark, sample_dir):
    columns, expected = run_duckdb_query(
        get_sql_statement("nearest_embeddings"), sample_dir
    )
    actual_df = nearest_embeddings(spark, sample_dir)
    assert actual_df.columns == columns
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)

"""Test embedding near-deduplication and nearest-neighbour search against brute-force references."""

import math

import numpy as np
import pytest

from meadowgrid.llm.cover_tree import CoverTree, find_similar_node_pairs
from meadowgrid.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from meadowgrid.llm.embedding_dedup import dedup_embeddings
from meadowgrid.llm.neighbours import SearchSettings, nearest_neighbours
from meadowgrid.llm.queries import embedding_duplicates, embedding_neighbours
from meadowgrid.llm.recipe import read_table
from meadowgrid.llm.vectors import normalize_vectors
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    make_df,
    find_connected_components,
    with_clashing_columns,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [1.0, -math.inf],
]


def make_clustered_vectors(seed: int, length: int, count: int = 600) -> np.ndarray:
    """Generate vectors with varying norms, including duplicates, tight and loose clusters, and outliers."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, length))[
        rng.choice(6, count, p=[0.5, 0.1, 0.1, 0.1, 0.1, 0.1])
    ]
    noise = rng.normal(size=(count, length)) * rng.choice(
        [0, 1e-9, 0.02, 0.2, 0.35, 3], (count, 1)
    )
    return (centres + noise) * rng.choice([1, 1, 0.5, 3], (count, 1))


def brute_force_duplicates(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = normalize_vectors(vectors)
    neighbours = {
        row: set(np.flatnonzero(cosines >= 0.9)) - {row}
        for row, cosines in enumerate(unit_vectors @ unit_vectors.T)
    }
    component_ids = find_connected_components(neighbours)
    return [
        (row, len(adjacent), component_ids[row], component_ids[row] == row)
        for row, adjacent in neighbours.items()
    ]


def read_vectors(spark, data_dir: str) -> np.ndarray:
    return np.array(
        [
            vector
            for _, vector in collect_sorted_rows(
                read_table(spark, data_dir, "embeddings").drop("label")
            )
        ]
    )


def compute_recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range, k: int
) -> float:
    assert [row[:2] for row in results] == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(k)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert len({(row[0], row[2]) for row in results}) == len(results)
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    assert [row[3] for row in results] == pytest.approx(
        [dot_products[row[0], row[2]] for row in results], abs=1e-9
    )
    kth_scores = np.sort(dot_products, axis=1)[:, -k]
    return np.mean(
        [score >= kth_scores[query_id] - 1e-9 for query_id, _, _, score in results]
    )


def test_cover_tree_satisfies_covering_and_nesting_invariants():
    tree, order = CoverTree.build(vectors := make_clustered_vectors(0, 5))
    unit_vectors = normalize_vectors(tree.vectors)
    assert np.array_equal(tree.vectors, vectors[order]) and sorted(order) == list(
        range(len(vectors))
    )
    for node, (start, stop) in enumerate(zip(tree.starts, tree.stops)):
        assert np.linalg.norm(
            unit_vectors[start:stop] - unit_vectors[start], axis=1
        ).max() == pytest.approx(tree.radii[node])
        children, _ = tree.children(np.array([node]))
        if stop - start > 1:
            assert [*tree.starts[children], stop] == [start, *tree.stops[children]]
            assert (
                tree.radii[children].max()
                <= 2.0 ** math.frexp(tree.radii[node])[1] / 2 + 1e-7
            )


@pytest.mark.parametrize("threshold", [-0.5, 0.3, 0.9, 0.9999])
@pytest.mark.parametrize("length", [1, 2, 8, 64])
def test_dual_tree_traversal_yields_each_similar_pair_once(length, threshold):
    left, right = (
        CoverTree.build(half)[0]
        for half in np.split(make_clustered_vectors(length, length), 2)
    )
    match_counts = np.zeros((300, 300), int)
    num_node_pairs = 0
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, threshold):
        num_node_pairs += len(left_nodes)
        for a, b in zip(left_nodes, right_nodes):
            match_counts[
                left.starts[a] : left.stops[a], right.starts[b] : right.stops[b]
            ] += 1
    assert np.array_equal(
        match_counts,
        normalize_vectors(left.vectors) @ normalize_vectors(right.vectors).T
        >= threshold,
    )
    assert num_node_pairs < match_counts.sum()


@pytest.mark.parametrize(("length", "block_points"), [(3, 25), (16, 90), (64, 4096)])
def test_dedup_matches_brute_force_for_any_block_size(spark, length, block_points):
    vectors = make_clustered_vectors(1, length)
    result = dedup_embeddings(
        make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors)), block_points=block_points
    )
    assert collect_sorted_rows(result) == brute_force_duplicates(vectors)


def test_links_dense_cluster_without_cross_block_comparisons(spark):
    noise_expr = "transform(sequence(1, 16), axis -> hash(id, axis) / 2e9)"
    vector_expr = f"if(id < 100000, array_prepend({noise_expr}, 100D), array_prepend({noise_expr}, -1D))"
    embeddings = spark.range(100_010).selectExpr(
        "id AS vec_id", f"{vector_expr} AS embedding"
    )
    result = dedup_embeddings(embeddings, block_points=256)
    assert collect_sorted_rows(
        result.filter("vec_id < 100000").groupBy("component_id", "n_links").count()
    ) == [(0, 99_999, 100_000)]


def test_invalid_vectors_have_no_links(spark):
    rows = [
        (10, [1e200, 0.0]),
        (11, [1e-200, 1e-203]),
        (11, [1e-200, 1e-203]),
        (11, None),
        (12, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        *enumerate(INVALID_VECTORS),
        *enumerate(INVALID_VECTORS, -7),
    ]
    assert collect_sorted_rows(
        dedup_embeddings(with_clashing_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows)))
    ) == [
        (None, 0, None, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(-7, 7)),
        (10, 1, 10, True),
        (11, 1, 10, False),
        (12, 0, 12, True),
    ]
    assert (
        collect_sorted_rows(dedup_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, [])))
        == []
    )


def test_embedding_duplicates_query_matches_brute_force(spark, tiny_dir):
    assert collect_sorted_rows(
        embedding_duplicates(spark, tiny_dir)
    ) == brute_force_duplicates(read_vectors(spark, tiny_dir))


def test_fast_hadamard_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)) == pytest.approx(np.array(signs) / 4)


@pytest.mark.parametrize(("length", "bits"), [(1, 0), (5, 0), (5, 6), (3, 7)])
def test_multiprobe_starts_at_query_bucket_and_covers_all_buckets(length, bits):
    tables = CrossPolytopeTables(length, 3, bits, seed=0)
    unit_vectors = normalize_vectors(make_clustered_vectors(2, length, 20))
    probed_buckets = tables.probe(unit_vectors, tables.buckets)
    assert np.array_equal(probed_buckets[:, :, :1], tables.probe(unit_vectors))
    assert (
        np.sort(probed_buckets.reshape(20, -1)) == np.arange(3 * tables.buckets)
    ).all()


def test_embedding_neighbours_query_meets_recall_target(spark, sample_dir):
    vectors = read_vectors(spark, sample_dir)
    assert (
        compute_recall(
            collect_sorted_rows(embedding_neighbours(spark, sample_dir)),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.9
    )


def test_recall_generalizes_beyond_trial_queries_with_varying_norms_and_split_buckets(
    spark,
):
    vectors = np.concatenate(
        [
            make_clustered_vectors(3, 24),
            np.random.default_rng(3).normal(size=(2400, 24)),
        ]
    )
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors))
    unsplit_results, split_results = (
        collect_sorted_rows(
            nearest_neighbours(
                embeddings, embeddings.filter("vec_id % 5 = 0"), 10, settings
            )
        )
        for settings in (
            SearchSettings(bucket_size=8, trial_queries=100, block_size=size)
            for size in (4096, 30)
        )
    )
    assert (
        unsplit_results == split_results
        and compute_recall(unsplit_results, vectors, range(0, 3000, 5), 10) >= 0.9
    )


def test_search_returns_all_candidates_when_fewer_than_k_and_skips_invalid_vectors(
    spark,
):
    rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (13, [2.0, 1.0]),
        (12, [2.0, 1.0]),
        (11, [-1.0, 0.0]),
        (14, [1.0]),
    ]
    embeddings = with_clashing_columns(
        make_df(
            spark,
            EMBEDDINGS_SCHEMA,
            [*rows, (None, [9.0, 0.0]), *enumerate(INVALID_VECTORS)],
        )
    )
    queries = embeddings.filter("vec_id NOT IN (11, 12, 13)")
    result = nearest_neighbours(embeddings, queries, 5, SearchSettings(block_size=1))
    assert collect_sorted_rows(result) == [
        (10, 1, 12, 2.0),
        (10, 2, 13, 2.0),
        (10, 3, 11, -1.0),
    ]
    assert (
        collect_sorted_rows(nearest_neighbours(embeddings.limit(0), embeddings)) == []
    )
    assert (
        collect_sorted_rows(nearest_neighbours(embeddings, embeddings.limit(0))) == []
    )

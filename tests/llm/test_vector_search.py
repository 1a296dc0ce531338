"""Test the M-tree and sharded vector search against brute-force search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mealmill.llm.arrays import total_length
from mealmill.llm.mtree import NO_SCORE, BestFirstSearch, MTree
from mealmill.llm.vector_search import VectorIndex, quantise
from mealmill.session import create_small_df
from tests.support import evaluate, collect_rows


def brute_force_top_k(vectors, query_ids, k):
    expected = []
    for query_id in sorted(query_ids):
        scores = {
            i: sum(map(int.__mul__, vectors[query_id], vector))
            for i, vector in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)
        ]
    return expected


def make_vectors(spark, rows):
    return create_small_df(spark, rows, "vec_id long, vector array<long>").selectExpr(
        "*", "0 AS shard"
    )


@pytest.mark.parametrize("largest, dimensions", [(1, 3), (9, 2), (60, 24), (10**9, 2)])
def test_mtree_finds_top_inner_products_and_breaks_ties_by_lowest_id(
    largest, dimensions
):
    vectors = np.random.default_rng(1).integers(
        -largest, largest + 1, (1500, dimensions)
    )
    ids = np.arange(1500)
    query_ids = np.arange(0, 1500, 50)
    tree = MTree.bulk_load(ids, vectors)
    min_scores = np.full(30, NO_SCORE)
    actual = BestFirstSearch(tree, query_ids, vectors[query_ids], min_scores, 7).run(
        skip_own_id=True
    )
    expected = np.array(
        brute_force_top_k(dict(enumerate(vectors.tolist())), query_ids.tolist(), 7)
    )
    assert actual.ids.ravel().tolist() == expected[:, 2].tolist()
    assert actual.scores.ravel().tolist() == expected[:, 3].tolist()


def test_search_prunes_most_candidates_on_clustered_data():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 8))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = (centres.repeat(200, axis=0) + rng.normal(0, 3, (8000, 8))).astype(
        np.int64
    )
    tree = MTree.bulk_load(np.arange(8000), vectors)
    query_ids = np.arange(0, 8000, 80)
    search = BestFirstSearch(
        tree, query_ids, vectors[query_ids], np.full(100, NO_SCORE), 10
    )
    assert search.run(skip_own_id=True).n_products < 0.4 * 100 * 8000


@pytest.mark.parametrize("grove_trees", [None, 4])
def test_search_handles_skew_across_shards_and_query_blocks(spark, grove_trees):
    vectors = dict(
        enumerate(np.random.default_rng(3).integers(-9, 10, (900, 6)).tolist())
    )
    vectors |= dict.fromkeys(range(0, 900, 3), vectors[1])
    vectors_df = make_vectors(spark, vectors.items())
    index = VectorIndex.build(vectors_df, shard_vectors=150)
    leaves_df = index.pages.filter("is_leaf").selectExpr(
        "shard", "size(targets) AS size"
    )
    assert (
        max(size for _, size in leaves_df.groupBy("shard").sum("size").collect()) < 200
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = index.search(
        queries_df, k=20, block_queries=16, grove_trees=grove_trees
    )
    assert collect_rows(result_df) == brute_force_top_k(vectors, range(0, 900, 20), 20)


def test_query_routing_prunes_regions_below_min_score(spark):
    rng = np.random.default_rng(4)
    clustered = np.tile(1000 * np.eye(4, dtype=int), (300, 1)) + rng.integers(
        -3, 4, (1200, 4)
    )
    vectors = dict(enumerate(clustered.tolist()))
    vectors_df = make_vectors(spark, vectors.items())
    index = VectorIndex.build(vectors_df, shard_vectors=50)
    queries_df = vectors_df.filter("vec_id % 49 = 0")
    expected = brute_force_top_k(vectors, range(0, 1200, 49), 5)
    assert collect_rows(index.search(queries_df, k=5, grove_trees=3)) == expected

    min_score = F.lit(min(score for *_, score in expected)).cast("long")
    routed_df = index.regions.with_groves(
        queries_df.withColumn("floor", min_score), grove_trees=1
    )
    max_visited = routed_df.agg(F.max(total_length(F.col("groves")))).first()[0]
    assert 0 < max_visited < 0.4 * index.regions.first_shards[-1]


def test_finds_vectors_with_more_dimensions_than_pivots(spark):
    vectors = {i: [i % 5, 1] for i in range(60)} | {60: [0, 0, 90], 61: [9, 0, 70]}
    vectors_df = make_vectors(spark, vectors.items())
    index = VectorIndex.build(vectors_df, shard_vectors=20)
    assert index.regions.pivots.shape[1] == 2
    assert collect_rows(index.search(vectors_df, k=2)) == brute_force_top_k(
        vectors, vectors, 2
    )


def test_skips_invalid_rows_and_deduplicates_ids(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [-1, 0, 5], 5: [0, 0]}
    edge_cases = [
        (1, [1, 2]),
        (2, [4]),
        (None, [1]),
        (6, None),
        (7, [1, None]),
        (8, [2**40]),
    ]
    vectors_df = make_vectors(spark, [*valid_vectors.items(), *edge_cases])
    assert collect_rows(
        VectorIndex.build(vectors_df).search(vectors_df, k=20)
    ) == brute_force_top_k(valid_vectors, valid_vectors, 20)


def test_empty_index_returns_no_results(spark):
    index = VectorIndex.build(make_vectors(spark, []))
    assert index.search(make_vectors(spark, [(1, [1])]), k=3).collect() == []


def test_quantise_rounds_down_and_nulls_invalid_components(spark):
    vectors = [[0.5, -0.001, 0.0], [float("nan"), float("-inf"), None, 1e30], None]
    assert evaluate(spark, quantise, vectors, "array<double>") == [
        [32, -1, 0],
        [None] * 4,
        None,
    ]

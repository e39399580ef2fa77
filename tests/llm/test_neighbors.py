import math
from collections import defaultdict

import numpy as np
from pyspark.sql.functions import lit

from barrilake.llm.kmeans_tree import fit_kmeans_tree
from barrilake.llm.neighbors import build_index, calibrate_search_budget, search
from barrilake.sources.scratch import materialize
from barrilake.sources.tables import create_local_dataframe
from tests.llm import brute_force
from tests.support import rows


def make_embeddings_df(spark, vectors):
    return materialize(
        create_local_dataframe(spark, vectors, "vec_id long, embedding array<double>")
    )


def test_best_first_search_visits_each_leaf_once_starting_at_nearest_cluster():
    centers = np.eye(4) * 10
    sample = np.repeat(centers, 100, axis=0) + np.random.default_rng(0).normal(
        size=(400, 4)
    )
    tree = fit_kmeans_tree(sample, branching=4, leaf_rows=10)
    visited_leaves = list(tree.best_first(centers[2]))
    assert sorted(visited_leaves) == list(
        range(len(tree.leaf_numbers))
    ) and visited_leaves[0] in tree.leaves_of(sample[200:300])


def test_clustered_vectors_need_small_search_budget_and_skewed_leaf_preserves_ties(
    spark,
):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(30, 8))[rng.integers(30, size=3_000)]
        + rng.normal(size=(3_000, 8)) / 10
    )
    points[::3] = points[0] * 3
    vectors = dict(enumerate(points.tolist()))
    embeddings = make_embeddings_df(spark, vectors.items())
    index = build_index(embeddings, leaf_rows=16, max_sample_values=8_000)
    queries = embeddings.filter("vec_id % 20 = 0")
    assert (
        index.rows.count() == 3_000
        and calibrate_search_budget(index, queries, 10, 0.95) < 1_500
    )

    actual = defaultdict(list)
    for query_id, _, vec_id, score in rows(search(index, queries, 10, tile_rows=64)):
        actual[query_id].append((vec_id, score))
    expected = {
        query_id: brute_force.find_exact_neighbors(vectors, query_id, 10)
        for query_id in range(0, 3_000, 20)
    }
    assert (
        np.mean(
            [
                len(set(actual[query_id]) & set(hits))
                for query_id, hits in expected.items()
            ]
        )
        >= 9.5
    )
    assert actual[60] == expected[60]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (3, [9.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    invalid_rows = [(None, [1.0, 1.0]), *enumerate(invalid_vectors, 4)]
    embeddings = make_embeddings_df(spark, valid_rows + invalid_rows).withColumns(
        dict.fromkeys(["leaf", "score", "rank"], lit("clash"))
    )
    expected = [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 3, 4.0),
        (2, 2, 1, 2.0),
        (3, 1, 2, 4.0),
        (3, 2, 1, 2.0),
    ]
    assert rows(search(build_index(embeddings), embeddings, 20)) == expected

import math

import numpy as np
import pyarrow as pa
import pytest

from feedwarden.llm import queries
from feedwarden.llm.kmeans_tree import KMeansTree, fit_tree
from feedwarden.llm.neighbours import build_index, nearest_neighbours
from tests.llm.support import table, with_conflicting_columns


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    )


def recall(neighbours, vectors, query_ids):
    """Validate all scores and ranks, then return recall@10 against exact nearest neighbours."""
    hits = 0
    for query_id in query_ids:
        distances = {
            vec_id: math.dist(vectors[query_id], vector)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        ranked = sorted(
            (row for row in neighbours if row.query_id == query_id),
            key=lambda row: (row.score, row.vec_id),
        )
        assert [row.rank for row in ranked] == list(range(1, 11))
        assert [row.score for row in ranked] == pytest.approx(
            [distances[row.vec_id] for row in ranked], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in ranked}
            & set(
                sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[:10]
            )
        )
    return hits / (10 * len(query_ids))


def test_best_bin_first_visits_each_leaf_once_and_assigned_leaf_early():
    sample = np.random.default_rng(0).standard_normal((600, 3))
    tree = fit_tree(sample, branching=4, leaf_rows=10)
    leaves = np.flatnonzero(np.diff(tree.bounds) == 0).tolist()
    assert sorted(tree.best_bins(sample[0])) == leaves and len(leaves) >= 60
    visit_ranks = [
        list(tree.best_bins(vector)).index(leaf)
        for vector, leaf in zip(sample, tree.leaves_of(sample))
    ]
    assert np.mean(visit_ranks) < 1


def test_probing_few_leaves_meets_target_recall_beyond_calibration_set(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.standard_normal((3000, 6))
        + 4 * rng.standard_normal((30, 6))[rng.integers(30, size=3000)]
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = make_embeddings_df(spark, list(vectors.items()))
    index = build_index(
        embeddings_df, leaf_rows=16, sample_values=6 * 2000, cell_rows=200
    )
    neighbours = nearest_neighbours(
        index, embeddings_df.filter("vec_id % 5 = 0")
    ).collect()
    assert recall(neighbours, vectors, range(0, 3000, 5)) >= 0.93
    assert (
        neighbours[0].leaves_visited
        < (np.diff(KMeansTree(*index.tree.value).bounds) == 0).sum() / 4
    )
    cell_sizes = [
        row["count"] for row in index.members.groupBy("cell").count().collect()
    ]
    assert sum(cell_sizes) == 3000 and max(cell_sizes) < 300


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(0, [1, 0]), (9, [1, 2]), (5, [1, -2]), (5, [1, -2]), (7, [1, 0])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 0, 0],
    ]
    embeddings_df = make_embeddings_df(
        spark,
        [*valid_rows, *zip(range(100, 1000, 100), invalid_vectors), (None, [1, 0])],
    )
    neighbours = nearest_neighbours(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 100 = 0")
    ).collect()
    assert sorted(row[:4] for row in neighbours) == [
        (0, 1, 7, 0.0),
        (0, 2, 5, 2.0),
        (0, 3, 9, 2.0),
    ]


def test_empty_index_returns_no_rows(spark):
    assert (
        nearest_neighbours(
            build_index(make_embeddings_df(spark, [])),
            make_embeddings_df(spark, [(1, [1.0])]),
        ).count()
        == 0
    )


def test_query_meets_target_recall_on_sample_data(spark, samples):
    vectors = dict(
        queries.read_table(spark, samples / "sf0.01", "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    neighbours = queries.embedding_neighbours(spark, samples / "sf0.01").collect()
    assert (
        recall(neighbours, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0])
        >= 0.9
    )

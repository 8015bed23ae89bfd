"""Approximate nearest neighbour search over a hierarchical k-means tree, with empirically calibrated recall.

The tree is fitted on a bounded sample and broadcast. Vectors are assigned to leaves, ordered by leaf and partitioned
into equal-sized *cells*, so small leaves share a cell and a large leaf spans several. Each query traverses the tree
in best-bin-first order and is sent once to every cell that contains a leaf it probes.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.batches import (
    sizes_to_bounds,
    list_array,
    concat_ranges,
    run_bounds,
    scramble,
)
from feedwarden.llm.frames import settle
from feedwarden.llm.kmeans_tree import KMeansTree, fit_tree
from feedwarden.operators.joins import skew_safe_join
from feedwarden.operators.selection import first_row_per_key, top_k_per_key

_QUERIES_PER_BLOCK = 512
_MIN_SAMPLES_PER_LEAF = 8
_PROBE_GROWTH_FACTOR = 1.1
_PROBE_SCHEMA = "cell long, query_id long, query array<double>, leaves array<int>"
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, leaf int, score double"


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and a finite non-zero vector, deduplicated by id."""
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) <= sys.float_info.max)
    valid = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return first_row_per_key(valid, ["vec_id"], ["vector"])


def _sample(vectors: DataFrame, n_rows: int) -> DataFrame:
    return vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_rows)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pa.chunked_array(vectors)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
    )


def _select_probe_leaves(
    ranked_leaves: Iterator[int], leaf_bounds: np.ndarray, n_probes: int, k: int
) -> np.ndarray:
    """Return the non-empty leaves among the first ``n_probes``, adding more until they contain over ``k`` vectors."""
    leaves, n_candidates = [], 0
    for n_visited, leaf in enumerate(ranked_leaves):
        if n_visited >= n_probes and n_candidates > k:
            break
        leaves.append(leaf)
        n_candidates += leaf_bounds[leaf + 1] - leaf_bounds[leaf]
    leaves = np.sort(np.array(leaves, np.int32))
    return leaves[leaf_bounds[leaves + 1] > leaf_bounds[leaves]]


def _build_probes(
    query_id: int,
    query: np.ndarray,
    leaves: np.ndarray,
    leaf_bounds: np.ndarray,
    cell_rows: int,
) -> pa.RecordBatch:
    """Build one probe row for each cell that a query searches, listing the leaves to scan in that cell."""
    first_cells = leaf_bounds[leaves] // cell_rows
    cells_per_leaf = (leaf_bounds[leaves + 1] - 1) // cell_rows - first_cells + 1
    cells = concat_ranges(first_cells, cells_per_leaf)
    bounds = run_bounds(cells)
    n_cells = len(bounds) - 1
    return pa.record_batch(
        {
            "cell": cells[bounds[:-1]],
            "query_id": np.full(n_cells, query_id),
            "query": list_array(
                np.tile(query, n_cells), np.arange(n_cells + 1) * len(query)
            ),
            "leaves": list_array(np.repeat(leaves, cells_per_leaf), bounds),
        }
    )


def _nearest_in_cell(probes: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest neighbours of each probe within its leaves.

    Candidates are shortlisted with a matrix product, then reranked by exact distance.
    """
    queries = _to_matrix(probes["query"])
    vectors = _to_matrix(members["vector"])
    query_ids = probes["query_id"].to_numpy()
    vec_ids = members["vec_id"].to_numpy()
    leaves = members["leaf"].to_numpy()
    squared_norms = (vectors**2).sum(axis=1)
    approx_distances = squared_norms - 2 * queries @ vectors.T
    max_squared_norm = squared_norms.max()
    neighbour_rows, scores = [], []
    for query_id, query, probed, distances in zip(
        query_ids, queries, probes["leaves"].to_numpy(), approx_distances
    ):
        rows = np.flatnonzero(np.isin(leaves, probed) & (vec_ids != query_id))
        if len(rows) > k:
            tolerance = 1e-11 * (max_squared_norm + query @ query)
            rows = rows[
                ~(
                    distances[rows]
                    > np.partition(distances[rows], k - 1)[k - 1] + tolerance
                )
            ]
        exact_distances = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
        top_k = np.lexsort((vec_ids[rows], exact_distances))[:k]
        neighbour_rows.append(rows[top_k])
        scores.append(exact_distances[top_k])
    result_query_ids = np.repeat(
        query_ids, [len(indices) for indices in neighbour_rows]
    )
    rows = np.concatenate(neighbour_rows)
    scores = np.concatenate(scores)
    return pa.table(
        {
            "query_id": result_query_ids,
            "vec_id": vec_ids[rows],
            "leaf": leaves[rows],
            "score": scores,
        }
    )


@dataclass(frozen=True)
class Calibration:
    """The number of leaves probed per query (``visits``) and the ``recall`` measured against an exhaustive search."""

    visits: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """An index of all valid vectors with their leaf and cell assignments, created by ``build_index``."""

    tree: Broadcast
    filed: Broadcast
    """The row bounds of each node's vectors when all vectors are ordered by leaf."""
    members: DataFrame
    cell_rows: int

    def usable_queries(self, queries: DataFrame) -> DataFrame:
        """Return the valid queries whose dimension matches the indexed vectors."""
        return _select_valid_vectors(queries).filter(
            F.size("vector") == KMeansTree(*self.tree.value).centres.shape[1]
        )

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return the ``k`` nearest neighbours of each ``usable_queries`` row within its first ``n_probes`` leaves."""
        tree = self.tree
        leaf_bounds = self.filed
        cell_rows = self.cell_rows

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rank_leaves = KMeansTree(*tree.value).best_bins
            for batch in filter(len, batches):
                for query_id, query in zip(
                    batch["vec_id"].to_numpy(), _to_matrix(batch["vector"])
                ):
                    leaves = _select_probe_leaves(
                        rank_leaves(query), leaf_bounds.value, n_probes, k
                    )
                    yield _build_probes(
                        query_id, query, leaves, leaf_bounds.value, cell_rows
                    )

        # Queries are small but tree traversal is expensive, so input size must not determine the number of tasks.
        repartitioned = queries.repartition(
            queries.sparkSession.sparkContext.defaultParallelism, "vec_id"
        )
        probes = settle(
            repartitioned.mapInArrow(route_queries, _PROBE_SCHEMA), "probes"
        )
        loads = probes.groupBy("cell").agg(
            F.ceil(F.count("*") / _QUERIES_PER_BLOCK).alias("blocks")
        )
        salted = skew_safe_join(probes, loads, ["cell"]).withColumn(
            "block", F.pmod(F.xxhash64("query_id"), "blocks")
        )
        block_keys = salted.select(
            F.col("cell").alias("asked_cell"), F.col("block").alias("asked_block")
        ).distinct()
        probed_members = self.members.join(
            block_keys, F.col("cell") == F.col("asked_cell")
        )
        candidates = (
            salted.groupBy("cell", "block")
            .cogroup(probed_members.groupBy("asked_cell", "asked_block"))
            .applyInArrow(
                lambda block_probes, members: _nearest_in_cell(
                    block_probes, members, k
                ),
                _NEIGHBOUR_SCHEMA,
            )
        )
        return top_k_per_key(
            candidates, ["query_id"], ["score", "vec_id"], k, rank="rank"
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, max_queries: int = 256
    ) -> Calibration:
        """Increase the leaves probed until a sample of ``usable_queries`` exceeds ``recall`` by two standard errors."""
        tree = KMeansTree(*self.tree.value)
        sample = settle(_sample(queries, max_queries), "calibration")
        ground_truth = self.search(sample, k, len(tree.centres)).groupBy(
            F.col("query_id").alias("vec_id")
        )
        ranks_per_query = []
        for row in (
            ground_truth.agg(F.collect_list("leaf").alias("leaves"))
            .join(sample, "vec_id")
            .collect()
        ):
            leaf_ranks = {
                leaf: rank
                for rank, leaf in enumerate(tree.best_bins(np.array(row.vector)), 1)
            }
            ranks_per_query.append(np.array([leaf_ranks[leaf] for leaf in row.leaves]))
        n_probes = 1
        while ranks_per_query:
            recalls = np.array(
                [(leaf_ranks <= n_probes).mean() for leaf_ranks in ranks_per_query]
            )
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
                recall, 1
            ):
                return Calibration(n_probes, float(recalls.mean()))
            n_probes = math.ceil(n_probes * _PROBE_GROWTH_FACTOR)
        return Calibration(n_probes, 1.0)


def build_index(
    embeddings: DataFrame,
    leaf_rows: int = 64,
    branching: int = 8,
    sample_values: int = 1 << 21,
    cell_rows: int = 2048,
) -> TreeIndex:
    """Index every valid ``embedding`` in leaves of about ``leaf_rows`` vectors, as far as the sample size allows.

    The tree is fitted on the vectors with the smallest id hashes, up to ``sample_values`` components in total. This
    also bounds the size of the broadcast tree; increase it for larger tables. All valid vectors are indexed regardless
    of the settings.
    """
    sc = embeddings.sparkSession.sparkContext
    vectors = settle(_select_valid_vectors(embeddings), "vectors")
    dimension_counts = vectors.groupBy(F.size("vector").alias("dimensions")).count()
    dimensions, n_vectors = dimension_counts.orderBy(
        F.desc("count"), "dimensions"
    ).first() or (1, 0)
    vectors = vectors.filter(F.size("vector") == dimensions)
    sample = np.zeros((1, dimensions))
    if n_vectors:
        sample_size = max(sample_values // dimensions, 1)
        prefiltered = vectors.filter(
            F.xxhash64("vec_id") / 2.0**64 + 0.5 <= (1.1 * sample_size + 64) / n_vectors
        )
        sample = _to_matrix(_sample(prefiltered, sample_size).toArrow()["vector"])
    fitted_tree = fit_tree(
        sample,
        branching,
        max(leaf_rows * len(sample) // max(n_vectors, 1), _MIN_SAMPLES_PER_LEAF),
    )
    tree = sc.broadcast(tuple(fitted_tree))

    def assign_leaves(rows: pa.Array) -> pa.Array:
        return pa.array(KMeansTree(*tree.value).leaves_of(_to_matrix(rows)))

    members = settle(
        vectors.withColumn("leaf", F.arrow_udf(assign_leaves, "int")("vector")), "index"
    )
    counts = members.groupBy("leaf").count().toArrow()
    leaf_sizes = np.zeros(len(fitted_tree.centres), np.int64)
    leaf_sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    leaf_bounds = sc.broadcast(sizes_to_bounds(leaf_sizes))

    def assign_cells(vec_ids: pa.Array, leaves: pa.Array) -> pa.Array:
        starts = leaf_bounds.value[leaves.to_numpy()]
        ends = leaf_bounds.value[leaves.to_numpy() + 1]
        hashes = scramble(vec_ids.to_numpy().view(np.uint64)).view(np.int64)
        return pa.array((starts + hashes % (ends - starts)) // cell_rows)

    return TreeIndex(
        tree,
        leaf_bounds,
        members.withColumn("cell", F.arrow_udf(assign_cells, "long")("vec_id", "leaf")),
        cell_rows,
    )


def nearest_neighbours(
    index: TreeIndex, queries: DataFrame, k: int = 10, recall: float = 0.95
) -> DataFrame:
    """Find each query's ``k`` approximate nearest neighbours (or all, if there are fewer), excluding its ``vec_id``.

    Returns ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id``, ``score`` (the exact Euclidean
    distance, in double precision) and the constant columns ``leaves_visited`` and ``calibrated_recall``.

    In both the index and the queries, a row is dropped if its id is null or its vector is null, empty or all zeros,
    has a null or non-finite component, or differs from the most common indexed dimension. Rows are deduplicated by id,
    keeping the smallest vector. Other columns are ignored, and empty input produces no rows.
    """
    valid_queries = settle(index.usable_queries(queries), "queries")
    calibration = index.calibrate(valid_queries, k, recall)
    return index.search(valid_queries, k, calibration.visits).select(
        *("query_id", "rank", "vec_id", "score"),
        F.lit(calibration.visits).alias("leaves_visited"),
        F.lit(calibration.recall).alias("calibrated_recall"),
    )

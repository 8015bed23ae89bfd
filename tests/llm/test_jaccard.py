import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedwarden.llm import jaccard, queries
from feedwarden.llm.batches import text_bytes
from feedwarden.llm.jaccard import remove_near_duplicates, similarity_classes
from feedwarden.llm.minhash import (
    SimilarityConfig,
    centroid_similarities,
    prune_pairs,
    compute_signatures,
)
from tests.llm.support import make_documents_df, sort_rows, generate_text


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_clusters(rows):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    clusters, degrees = {doc_id: {doc_id} for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            clusters |= dict.fromkeys(
                merged := clusters[left] | clusters[right], merged
            )
    return sort_rows(
        (doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingle_sets
    )


def make_numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, make_numbered_words(0, 104)),
    (2, make_numbered_words(0, 84)),
    (3, make_numbered_words(1000, 1104)),
    (4, make_numbered_words(1000, 1083)),
    (5, "Too short"),
    (6, "too\tSHORT\n"),
    (7, "too short too"),
    (8, None),
    (9, ""),
    (10, ""),
    (11, make_numbered_words(0, 104)),
    (11, make_numbered_words(0, 104)),
    (None, make_numbered_words(0, 104)),
    (-12, generate_text(0, 100_000)),
    (-12, generate_text(0, 100_000)),
    (13, apply_random_edits(generate_text(0, 100_000), 0, 500)),
]


def test_clusters_match_brute_force_on_edge_cases_and_at_threshold(spark):
    actual = sort_rows(
        similarity_classes(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    )
    assert actual == brute_force_clusters(EDGE_CASE_ROWS)
    assert {(2, 1, 2), (4, 4, 0), (6, 5, 1), (10, 10, 0), (13, -12, 1)} <= set(actual)


def test_small_blocks_preserve_links_in_dense_and_chained_clusters(spark):
    dense_cluster = [
        (i, apply_random_edits(generate_text(0, 150), i, i % 4)) for i in range(90)
    ]
    chain = [
        (100 + step, make_numbered_words(8 * step, 8 * step + 100))
        for step in range(12)
    ]
    rows = (
        dense_cluster
        + chain
        + [
            (200 + i, generate_text(0, 100) + generate_text(i + 1, 100))
            for i in range(30)
        ]
    )
    assert sort_rows(
        similarity_classes(make_documents_df(spark, rows), block_nodes=8).collect()
    ) == brute_force_clusters(rows)


def test_preserves_links_between_adjacent_cluster_cores(spark):
    base_texts = [
        make_numbered_words(offset, offset + 300) for offset in (0, 26, 52, 1000)
    ]
    rows = [
        (i, apply_random_edits(base_texts[i % 4], i, 1 + 5 * (i > 150)))
        for i in range(170)
    ]
    rows += [(200 + i, rows[i % 3][1]) for i in range(7)]
    assert sort_rows(
        similarity_classes(make_documents_df(spark, rows), block_nodes=8).collect()
    ) == brute_force_clusters(rows)


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    materialized, original_settle = {}, jaccard.settle
    monkeypatch.setattr(
        jaccard,
        "settle",
        lambda df, purpose: materialized.setdefault(
            purpose, original_settle(df, purpose)
        ),
    )
    rows = [
        (i, apply_random_edits(make_numbered_words(0, 250), i, 2)) for i in range(3000)
    ]
    clusters_df = similarity_classes(make_documents_df(spark, rows))
    assert clusters_df.groupBy("class_id", "n_links").count().collect() == [
        (0, 2999, 3000)
    ]
    assert materialized["candidates"].isEmpty()


def test_centroid_contains_majority_shingles_of_seed_documents():
    texts = pa.array(["a b c x", "a b c y", "a b z", "a b c", "a q"])
    is_seed = np.arange(5) < 3
    assert centroid_similarities(*text_bytes(texts), is_seed, 1).tolist() == [
        0.75,
        0.75,
        0.5,
        1,
        0.25,
    ]


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = remove_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sort_rows(deduped_df.select("doc_id", "digest").collect()) == sort_rows(
        (doc_id, "own digest") for doc_id in (1, 3, 4, 5, 7, 8, 9, 10, None, -12)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_minimum_matches_agrees_with_numerical_posterior():
    config = SimilarityConfig(tolerance=1e-3)
    similarities = np.linspace(0, 1, 200_001)

    def posterior(num_matches, num_compared):
        density = similarities**num_matches * (1 - similarities) ** (
            num_compared - num_matches
        )
        return density[similarities >= config.threshold].sum() / density.sum()

    for num_compared in (32, 96):
        min_matches = config.fewest_matches(num_compared)
        assert (
            posterior(min_matches - 1, num_compared)
            < config.tolerance
            <= posterior(min_matches, num_compared)
        )


@pytest.mark.parametrize("shared_shingles, survivors", [(80, 300), (40, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared_shingles, survivors
):
    texts = [
        make_numbered_words(200 * pair, 200 * pair + size + 4)
        for pair in range(300)
        for size in (100, shared_shingles)
    ]
    _, sketches = compute_signatures(*text_bytes(pa.array(texts)), SimilarityConfig())
    left, _ = prune_pairs(
        sketches,
        np.arange(0, 600, 2),
        np.arange(1, 600, 2),
        SimilarityConfig().pruning_steps(),
    )
    assert len(left) == survivors


def test_query_matches_brute_force_on_sample_data(spark, samples):
    rows = (
        queries.read_table(spark, samples / "sf0.001", "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sort_rows(
        queries.near_duplicate_classes(spark, samples / "sf0.001").collect()
    ) == brute_force_clusters(rows)

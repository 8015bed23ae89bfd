"""A self-join on the Jaccard similarity of word shingles, with Bayesian pruning and exact verification.

1. Exact duplicates are collapsed into one weighted *node*.
2. Nodes that match on a MinHash band are candidate pairs. Their signatures are compared incrementally, and a pair
   is pruned as soon as it is very unlikely to reach the threshold.
3. A node's text is shuffled only to where a remaining pair needs it, and the exact similarity is computed there.
4. The links are counted, and their connected components form the similarity classes.

Pairs are never materialized as rows. Steps 2 and 3 split large groups into *blocks* and assign each pair of blocks to
a *tile* of bounded size, which returns one row per member.

Large groups of near-duplicates skip pairwise comparison. Jaccard distance satisfies the triangle inequality, so all
texts within half the maximum distance of a centroid are linked to each other. Such a *core* needs one exact
comparison per text, and steps 2 and 3 skip the pairs within it.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.llm.batches import (
    binary_array,
    sizes_to_bounds,
    list_array,
    segment_ids,
    concat_ranges,
    run_bounds,
    slices_by_size,
    text_bytes,
    text_slices,
    rebatch_by_key,
)
from feedwarden.llm.frames import limit_batches, settle, utf8
from feedwarden.llm.minhash import (
    SimilarityConfig,
    band_keys,
    centroid_similarities,
    exact_similarities,
    prune_pairs,
    compute_signatures,
)
from feedwarden.operators.components import connected_components
from feedwarden.operators.joins import skew_safe_join, bloom_prefilter, union_all
from feedwarden.operators.selection import first_row_per_key, top_k_per_key

BLOCK_NODES = 256
_BLOCK_BYTES = 2 << 20
_BLOCKS_PER_TILE = 2
_PAIR_BATCH_SIZE = 1 << 15
# Number of seed texts used to estimate a group's centroid. A poor centroid is slower but never loses a link.
_CENTROID_SEEDS = 5
_FLOAT_TOLERANCE = 1e-12
# A tile pairs members of the lower block with those of the higher block, or pairs a single block with itself.
_LOWER, _BOTH, _HIGHER = range(3)


def _digest() -> Column:
    return F.unhex(F.sha2(utf8("text"), 256))


def _compute_signatures(documents: DataFrame, how: SimilarityConfig) -> DataFrame:
    """Return one row per id with the text's ``digest``, size and MinHash ``signature`` (empty if it has no words)."""

    def compute_minhash(texts: pa.Array) -> pa.Array:
        chunks = (
            compute_signatures(data, bounds, how)
            for _, data, bounds in text_slices(texts)
        )
        return pa.concat_arrays(
            [
                binary_array(values, sizes_to_bounds(has_words * 2 * how.hashes))
                for has_words, values in chunks
            ]
        )

    signatures = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        _digest().alias("digest"),
        F.octet_length("text").alias("n_bytes"),
        F.arrow_udf(compute_minhash, "binary")(utf8("text")).alias("signature"),
    )
    return first_row_per_key(signatures, ["doc_id"], ["digest"])


def _partition_by_tile(members: DataFrame) -> DataFrame:
    """Partition by ``tile`` and sort each tile by ``side``. Range partitioning balances the load."""
    return members.repartitionByRange("tile").sortWithinPartitions("tile", "side")


def _assign_tiles(members: DataFrame, *group_cols: str) -> DataFrame:
    """Assign each member to the tile for its ``own`` and ``other`` blocks, then partition by tile."""
    own_block = F.col("own")
    other_block = F.col("other")
    tile = F.xxhash64(
        *group_cols, F.least(own_block, other_block), F.greatest(own_block, other_block)
    )
    side = (
        F.when(own_block < other_block, _LOWER)
        .when(own_block == other_block, _BOTH)
        .otherwise(_HIGHER)
    )
    return _partition_by_tile(
        members.withColumns({"tile": tile, "side": side}).drop(
            "own", "other", *group_cols
        )
    )


def _iter_candidate_pairs(
    members: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs from complete tiles, skipping pairs within the same core."""
    bounds = run_bounds(members["tile"].to_numpy())
    sides = members["side"].to_numpy()
    row_indices = np.arange(len(members))
    tile_indices = segment_ids(bounds)
    lower_ends = bounds[:-1] + np.add.reduceat(sides == _LOWER, bounds[:-1])
    starts = np.maximum(row_indices + 1, lower_ends[tile_indices])
    counts = np.where(sides == _HIGHER, 0, bounds[tile_indices + 1] - starts)
    cores = members["core"].to_numpy()
    for chunk in slices_by_size(counts, _PAIR_BATCH_SIZE):
        left = np.repeat(row_indices[chunk], counts[chunk])
        right = concat_ranges(starts[chunk], counts[chunk])
        is_cross_core = cores[left] != cores[right]
        yield left[is_cross_core], right[is_cross_core]


def _signature_matrix(members: pa.RecordBatch) -> np.ndarray:
    return text_bytes(members["signature"])[0].view("<u2").reshape(len(members), -1)


def _prune_candidates(
    batches: Iterable[pa.RecordBatch], how: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """For each bucket member, yield the blocks that still contain a candidate match after pruning."""
    steps = how.pruning_steps()
    for members in rebatch_by_key(batches, "tile"):
        signatures = _signature_matrix(members)
        bands = members["band"].to_numpy()
        keys = band_keys(signatures, how)
        blocks, block_indices = np.unique(
            members["block"].to_numpy(), return_inverse=True
        )
        packed_targets = []
        for left, right in _iter_candidate_pairs(members):
            # Deduplicate pairs that match on several bands by processing them only in the first.
            is_first_band = (keys[left] == keys[right]).argmax(axis=1) == bands[left]
            left, right = prune_pairs(
                signatures, left[is_first_band], right[is_first_band], steps
            )
            packed_targets.append(
                np.union1d(
                    left << 32 | block_indices[right], right << 32 | block_indices[left]
                )
            )
        row_indices, target_indices = np.divmod(
            np.unique(np.concatenate(packed_targets)), 1 << 32
        )
        bounds = run_bounds(row_indices)
        candidates = members.select(["node", "core", "block"]).take(
            row_indices[bounds[:-1]]
        )
        yield candidates.append_column(
            "visits", list_array(blocks[target_indices], bounds)
        )


def _component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each tile member's connected component."""
    roots = np.arange(size)
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
        roots = roots[roots]
    return roots


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], how: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify pairs exactly, yielding each linked member's component root and linked document count per tile."""
    steps = how.pruning_steps()
    for members in rebatch_by_key(batches, "tile"):
        n_links, roots = [], []
        for start, end in pairwise(run_bounds(members["tile"].to_numpy())):
            tile = members[start:end]
            signatures, copies = _signature_matrix(tile), tile["copies"].to_numpy()
            left, right = np.concatenate(
                [
                    prune_pairs(signatures, *pairs, steps)
                    for pairs in _iter_candidate_pairs(tile)
                ],
                axis=1,
            )
            is_match = (
                exact_similarities(
                    *text_bytes(tile["bytes"]), left, right, how.shingle_words
                )
                >= how.threshold
            )
            left, right = left[is_match], right[is_match]
            n_links.append(
                np.bincount(left, copies[right], len(tile))
                + np.bincount(right, copies[left], len(tile))
            )
            roots.append(start + _component_roots(len(tile), left, right))
        counts = np.concatenate(n_links).astype(np.int64)
        nodes = members["node"]
        result = pa.record_batch(
            {
                "node": nodes,
                "root": nodes.take(np.concatenate(roots)),
                "n_links": counts,
            }
        )
        yield result.filter(counts > 0)


def _shared_buckets(nodes: DataFrame, how: SimilarityConfig) -> DataFrame:
    """Return the LSH ``bucket`` and its ``size`` for each node and band, excluding single-node buckets."""
    band_bytes = 2 * how.band_hashes
    keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(how.bands)
    ]
    entries = nodes.select(
        "node", "n_bytes", F.posexplode(F.array(*keys)).alias("band", "bucket")
    )
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return skew_safe_join(entries, bucket_sizes, ["bucket"], "inner")


def _assign_blocks(nodes: DataFrame, group_col: str, block_nodes: int) -> DataFrame:
    """Add a ``block`` column that splits each ``group_col`` group into blocks bounded by node count and bytes."""
    n_blocks = F.ceil(
        F.greatest(F.count("*") / block_nodes, F.sum("n_bytes") / _BLOCK_BYTES)
    )
    with_block_counts = skew_safe_join(
        nodes, nodes.groupBy(group_col).agg(n_blocks.alias("parts")), [group_col]
    )
    return with_block_counts.withColumn(
        "block", F.xxhash64(group_col, F.pmod(F.xxhash64("node"), "parts"))
    ).drop("parts")


def _with_texts(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each node's text as ``bytes``. A Bloom filter drops unrelated documents before the shuffle."""
    prefiltered = bloom_prefilter(
        documents.select(F.col("doc_id").cast("long").alias("node"), "text"),
        nodes,
        ["node"],
    )
    texts = prefiltered.select(
        "node", _digest().alias("digest"), utf8("text").alias("bytes")
    )
    return (
        nodes.hint("shuffle_hash")
        .join(texts, ["node", "digest"])
        .dropDuplicates(["node", "digest"])
    )


def _group_oversized_buckets(buckets: DataFrame, block_nodes: int) -> DataFrame:
    """Group the nodes in oversized buckets.

    A node's group (``crowd``) is the node with the highest ``reach`` that shares such a bucket with it, where
    ``reach`` is the total size of a node's oversized buckets.
    """
    oversized = buckets.filter(F.col("size") > _BLOCKS_PER_TILE * block_nodes)
    entries = oversized.withColumn(
        "reach", F.sum("size").over(Window.partitionBy("node"))
    )
    leaders = entries.groupBy("bucket").agg(
        F.max(F.struct("reach", "node")).alias("leader")
    )
    by_node = skew_safe_join(entries, leaders, ["bucket"]).groupBy(
        "node", "n_bytes", "reach"
    )
    return _assign_blocks(
        by_node.agg(F.max("leader")["node"].alias("crowd")), "crowd", block_nodes
    ).drop("n_bytes")


def _filter_near_centroid(
    batches: Iterable[pa.RecordBatch], how: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the members that are less than half the maximum distance from the centroid of their tile's seeds."""
    for members in rebatch_by_key(batches, "tile"):
        for start, end in pairwise(run_bounds(members["tile"].to_numpy())):
            tile = members[start:end]
            is_seed = tile["side"].to_numpy() == _LOWER
            similarities = centroid_similarities(
                *text_bytes(tile["bytes"]), is_seed, how.shingle_words
            )
            is_near = similarities > (1 + how.threshold) / 2 + _FLOAT_TOLERANCE
            yield tile.select(["node", "crowd", "copies"]).filter(is_near & ~is_seed)


def _find_cores(
    documents: DataFrame,
    nodes: DataFrame,
    buckets: DataFrame,
    how: SimilarityConfig,
    block_nodes: int,
) -> DataFrame:
    """Return each core member's ``node``, ``core`` (the core's smallest node id) and ``n_links`` within the core."""
    groups = settle(
        _group_oversized_buckets(buckets, block_nodes).join(
            nodes.select("node", "digest", "copies"), "node"
        ),
        "crowds",
    )
    members = settle(_with_texts(groups, documents), "crowd-texts")
    seeds = top_k_per_key(
        members, ["crowd"], [F.desc("reach"), "node"], _CENTROID_SEEDS
    ).select("crowd", "bytes")
    replicated_seeds = skew_safe_join(
        groups.select("crowd", "block").distinct(), seeds, ["crowd"]
    )
    tile_rows = union_all(
        [
            replicated_seeds.withColumn("side", F.lit(_LOWER)),
            members.withColumn("side", F.lit(_HIGHER)),
        ]
    )
    tiles = _partition_by_tile(
        tile_rows.select(
            F.col("block").alias("tile"), "side", "node", "crowd", "copies", "bytes"
        )
    )
    core_nodes = settle(
        tiles.mapInArrow(
            partial(_filter_near_centroid, how=how),
            "node long, crowd long, copies long",
        ),
        "cores",
    )
    totals = core_nodes.groupBy("crowd").agg(
        F.min("node").alias("core"), F.sum("copies").alias("documents")
    )
    n_links = F.col("documents") - F.col("copies")
    return skew_safe_join(core_nodes, totals, ["crowd"]).select(
        "node", "core", n_links.alias("n_links")
    )


def _assign_text_blocks(
    buckets: DataFrame, cores: DataFrame, block_nodes: int
) -> DataFrame:
    """Assign each node a ``block`` within its core, or else its largest bucket, so similar nodes span few blocks.

    A node that belongs to no core uses its own id as ``core``.
    """
    largest_buckets = buckets.groupBy("node", "n_bytes").agg(
        F.max_by("bucket", F.struct("size", "bucket")).alias("bucket")
    )
    node_groups = largest_buckets.join(cores, "node", "left").withColumn(
        "home", F.coalesce("core", "bucket")
    )
    return _assign_blocks(node_groups, "home", block_nodes).select(
        "node", "block", F.coalesce("core", "node").alias("core")
    )


def _expand_bucket_block_pairs(
    buckets: DataFrame, cores: DataFrame, signatures: DataFrame, block_nodes: int
) -> DataFrame:
    """Replicate each bucket member once per ``other`` block that its ``own`` block must be compared with.

    The bucket's largest core occupies the last blocks, which need no comparison with each other.
    """
    core_sizes = buckets.join(cores, "node").groupBy("bucket", "core").count()
    largest_cores = core_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "core")).alias("largest")
    )
    in_largest_core = F.col("core") == F.col("largest.core")
    core_size = F.coalesce("largest.count", F.lit(0))
    n_outer_blocks, n_core_blocks = (
        F.ceil(size / (_BLOCKS_PER_TILE * block_nodes))
        for size in (F.col("size") - core_size, core_size)
    )
    own_block = F.when(
        in_largest_core, n_outer_blocks + F.pmod(F.xxhash64("node"), n_core_blocks)
    ).otherwise(F.pmod(F.xxhash64("node"), n_outer_blocks))
    other_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest_core, n_outer_blocks).otherwise(
            n_outer_blocks + n_core_blocks
        )
        - 1,
    )
    members = (
        skew_safe_join(buckets, largest_cores, ["bucket"])
        .filter(n_outer_blocks > 0)
        .join(signatures, "node")
    )
    return members.select(
        "bucket",
        "band",
        "node",
        "core",
        "block",
        "signature",
        own_block.alias("own"),
        F.explode(other_blocks).alias("other"),
    )


def _find_similarity_links(
    documents: DataFrame, nodes: DataFrame, how: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return edges from a ``node`` to a connected ``root``, each with a partial ``n_links`` count for the node."""
    buckets = settle(_shared_buckets(nodes, how), "buckets")
    cores = _find_cores(documents, nodes, buckets, how, block_nodes)
    signatures = nodes.select("node", "signature").join(
        _assign_text_blocks(buckets, cores, block_nodes), "node"
    )
    candidate_blocks = (
        _assign_tiles(
            _expand_bucket_block_pairs(buckets, cores, signatures, block_nodes),
            "bucket",
        )
        .mapInArrow(
            partial(_prune_candidates, how=how),
            "node long, core long, block long, visits array<long>",
        )
        .groupBy("node", "core", "block")
        .agg(F.array_distinct(F.flatten(F.collect_set("visits"))).alias("visits"))
    )
    members = _with_texts(
        settle(nodes.join(candidate_blocks, "node"), "candidates"), documents
    ).select(
        "node",
        "core",
        "copies",
        "signature",
        "bytes",
        F.col("block").alias("own"),
        F.explode("visits").alias("other"),
    )
    verified = _assign_tiles(members).mapInArrow(
        partial(_verify_candidates, how=how), "node long, root long, n_links long"
    )
    return verified.unionByName(cores.withColumnRenamed("core", "root"))


def similarity_classes(
    documents: DataFrame,
    how: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least ``how.threshold``.

    Returns one row per ``doc_id`` with ``class_id``, the smallest id in its connected component, and ``n_links``, the
    number of other documents directly linked to it, including exact duplicates. The full ``text`` is tokenized on
    spaces and ASCII control characters, with A-Z lowercased. A text shorter than a shingle counts as one shingle.

    Texts that are null or have no words get no links. Rows with a null id are excluded. Rows with the same id are
    deduplicated, keeping the text with the smallest SHA-256. Other columns are ignored.

    ``block_nodes`` controls the tile size and does not affect the result. Exact duplicates add no cost, and a core of
    near-duplicates takes linear time. Each text outside the core is compared with its whole bucket, across tiles.
    """
    limit_batches(documents.sparkSession)
    signatures = settle(_compute_signatures(documents, how), "sketches")
    first_value_aggs = [
        F.first(column).alias(column) for column in ("n_bytes", "signature")
    ]
    by_digest = signatures.filter(F.length("signature") > 0).groupBy("digest")
    nodes = settle(
        by_digest.agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            *first_value_aggs
        ),
        "nodes",
    )
    links = settle(_find_similarity_links(documents, nodes, how, block_nodes), "links")
    node_components = (
        nodes.select("digest", "node", "copies")
        .join(connected_components(links, "node", "root"), "node", "left")
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("beyond_copies")),
            "node",
            "left",
        )
    )
    return skew_safe_join(
        signatures.select("doc_id", "digest"), node_components, ["digest"]
    ).select(
        "doc_id",
        F.coalesce("component", "node", "doc_id").alias("class_id"),
        (
            F.coalesce(F.col("copies") - 1, F.lit(0))
            + F.coalesce("beyond_copies", F.lit(0))
        ).alias("n_links"),
    )


def remove_near_duplicates(
    documents: DataFrame, how: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row for the smallest id in each of the ``similarity_classes``, plus all rows with a null id."""
    representatives = similarity_classes(documents, how).filter("doc_id = class_id")
    keyed = documents.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("long"),
        _digest().alias("digest"),
    )
    deduplicated = first_row_per_key(
        keyed.join(representatives, "doc_id", "left_semi"), ["doc_id"], ["digest"]
    )
    return deduplicated.select("row.*").union(
        documents.filter(F.col("doc_id").isNull())
    )

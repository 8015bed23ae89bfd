"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of the longest chain, and no iteration adds edges. Each step is a per-node minimum
and a join, so a high-degree node is pre-aggregated and split across tasks instead of processed in one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.joins import skew_safe_join
from feedwarden.session import iterate_until


def _smallest_neighbours(edges: DataFrame, node: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node)).agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if it has one."""
    joined = skew_safe_join(edges, _smallest_neighbours(edges, "low"), ["low"])
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skew_safe_join(edges, _smallest_neighbours(edges, "high"), ["high"])
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    not_converged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by the smallest node reachable from it."""
    edges = df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = iterate_until(
        edges.distinct(),
        lambda current: _small_star(_large_star(current)),
        _are_stars,
        "edges",
    )
    return edges.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("component")
    ).distinct()

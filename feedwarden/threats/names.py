"""Detect typosquatted, lookalike and reused package names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.components import connected_components
from feedwarden.operators.edit_distance import edit_distance_join, one_edit_links
from feedwarden.operators.joins import skew_safe_join
from feedwarden.operators.selection import first_row_per_key
from feedwarden.session import materialize
from feedwarden.sources.feeds import parse_package_records
from feedwarden.sources.snapshots import latest_fetch_time


def find_typosquat_candidates(
    packages: DataFrame, top_n: int = 500, max_distance: int = 2
) -> DataFrame:
    """Return packages whose name is within ``max_distance`` edits of a more downloaded package in the ``top_n``.

    ``packages`` must have one row per ID. Matching is case-insensitive and excludes identical names.
    """
    candidates = packages.dropna(subset="name").select(
        "package_id", "name", "downloads", F.lower("name").alias("lowered")
    )
    top_packages = (
        candidates.dropna(subset="downloads")
        .orderBy(F.desc("downloads"), "package_id")
        .limit(top_n)
    )
    targets = F.broadcast(
        top_packages.toDF(
            "target_id", "target_name", "target_downloads", "target_lowered"
        )
    )
    is_less_popular = F.coalesce("downloads", F.lit(0)) < F.col("target_downloads")
    join_condition = is_less_popular & (F.col("lowered") != F.col("target_lowered"))
    pairs = edit_distance_join(
        candidates, "lowered", targets, "target_lowered", max_distance, join_condition
    )
    return pairs.drop("lowered", "target_lowered")


def cluster_lookalike_names(packages: DataFrame) -> DataFrame:
    """Cluster lowercased names transitively connected by single edits, labeling each cluster with its minimum name."""
    names = packages.select(F.lower("name").alias("name")).dropna().distinct()
    members = connected_components(one_edit_links(names, "name"), "text", "other").toDF(
        "name", "family"
    )
    return skew_safe_join(
        members,
        members.groupBy("family").agg(F.count("*").alias("family_size")),
        ["family"],
        "inner",
    )


def find_reused_names(pages: DataFrame) -> DataFrame:
    """Return current packages that reuse a name (case-insensitive) first seen on another publisher's package.

    ``was_given_up`` means the original was renamed or removed, so its users now unknowingly install the new package.
    """
    records = parse_package_records(
        pages, ["package_id", "name", "publisher_id", "created_at"]
    )
    name_history = materialize(
        records.dropna(subset=["package_id", "name"])
        .groupBy(F.lower("name").alias("name"), "package_id")
        .agg(
            F.max(F.struct("fetched_at", "publisher_id"))["publisher_id"].alias(
                "publisher_id"
            ),
            F.min("fetched_at").alias("first_seen_at"),
            F.min("created_at").alias("created_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
        .withColumn("is_held", F.col("last_seen_at") == latest_fetch_time(pages)),
        "holdings",
    )
    oldest_first = ["first_seen_at", F.asc_nulls_last("created_at"), "package_id"]
    original_packages = first_row_per_key(name_history, ["name"], oldest_first).select(
        "name",
        F.col("package_id").alias("original_id"),
        F.col("publisher_id").alias("original_publisher_id"),
        (~F.col("is_held")).alias("was_given_up"),
    )
    current_packages = name_history.filter("is_held").select(
        "name", "package_id", "publisher_id", "first_seen_at"
    )
    is_other_publisher = F.coalesce(
        F.col("publisher_id") != F.col("original_publisher_id"), F.lit(True)
    )
    is_other_package = F.col("package_id") != F.col("original_id")
    return skew_safe_join(
        current_packages,
        original_packages,
        ["name"],
        "inner",
        where=is_other_package & is_other_publisher,
    )

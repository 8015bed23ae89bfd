"""Compute the share of downloads that include a fix, using per-version download counts.

A version includes a fix if its source release was published at or after the fixing release.
To avoid joining every fix to every version, downloads are summed cumulatively per repository and day, newest release
first, and each fix takes the running total at its own release.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.times import utc_date
from feedwarden.operators.joins import skew_safe_join, union_all
from feedwarden.operators.ordering import with_running_total
from feedwarden.session import materialize
from feedwarden.threats.vulnerabilities import (
    extract_cve_patches,
    filter_published_releases,
)

_REPO_DAY_KEY = ["repo_name", "measured_on"]


def _downloads_per_release(
    releases: DataFrame, versions: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Sum positive download counts by repository, day and release time, taking the maximum of duplicate reports."""
    repo_name = F.lower("repo_name").alias("repo_name")
    tags = (
        filter_published_releases(releases)
        .groupBy(repo_name, "tag")
        .agg(F.min("published_at").alias("released_at"))
    )
    version_tags = versions.select(
        "version_id", repo_name, F.col("release_tag").alias("tag")
    )
    daily_downloads = (
        downloads.filter(F.col("downloads") > 0)
        .groupBy("version_id", F.col("download_date").alias("measured_on"))
        .agg(F.max("downloads").alias("downloads"))
    )
    matched_downloads = daily_downloads.join(
        skew_safe_join(version_tags, tags, ["repo_name", "tag"], "inner"), "version_id"
    )
    return matched_downloads.groupBy(*_REPO_DAY_KEY, "released_at").agg(
        F.sum("downloads").alias("downloads")
    )


def compute_patched_shares(
    releases: DataFrame,
    versions: DataFrame,
    downloads: DataFrame,
    horizons: Sequence[int] = (7, 30),
) -> DataFrame:
    """Return daily downloads and their patched share per CVE, fixing repository and horizon (days after the fix).

    Only versions that match a published release are counted. Days with no downloads of those versions are omitted.
    """
    release_downloads = materialize(
        _downloads_per_release(releases, versions, downloads), "downloads"
    )
    patch_horizons = (
        extract_cve_patches(releases)
        .groupBy(F.col("cve_key").alias("cve_id"), "repo_name")
        .agg(F.min("released_at").alias("released_at"))
        .withColumn("days_after_fix", F.explode(F.lit(list(horizons))))
        .withColumn(
            "measured_on", F.date_add(utc_date(F.col("released_at")), "days_after_fix")
        )
    )
    combined = union_all(
        [release_downloads, patch_horizons.withColumn("downloads", F.lit(0))]
    )
    newest_first = [F.desc("released_at"), F.asc_nulls_first("cve_id")]
    running_totals = with_running_total(
        combined, _REPO_DAY_KEY, newest_first, F.col("downloads"), "patched_downloads"
    )
    daily_totals = release_downloads.groupBy(*_REPO_DAY_KEY).agg(
        F.sum("downloads").alias("total_downloads")
    )
    return skew_safe_join(
        running_totals.dropna(subset="cve_id"), daily_totals, _REPO_DAY_KEY, "inner"
    ).select(
        *(
            "cve_id",
            "repo_name",
            "days_after_fix",
            "measured_on",
            "total_downloads",
            "patched_downloads",
        ),
        (F.col("patched_downloads") / F.col("total_downloads")).alias("patched_share"),
    )

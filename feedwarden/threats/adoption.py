"""Patch adoption rates: how quickly fixes reach users.

No feed reports installed versions, so adoption is estimated from the packages built from the patched
repository. A package is *affected* if it existed before the fix date, and *adopts* the fix with its first
new version on or after that date. Daily downloads serve as a proxy for its user count.

Fixes are never joined directly to packages. Each package adds its weight to its repository's daily totals for the
date range in which a fix would apply to it, and each fix looks up the running total on its fix date.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.risk import download_rate
from feedwarden.functions.text import extract_repository
from feedwarden.functions.times import utc_date
from feedwarden.operators.joins import skew_safe_join, union_all
from feedwarden.session import checkpoint
from feedwarden.sources.feeds import parse_package_records
from feedwarden.tables.packages import best_records
from feedwarden.threats.downloads import compute_download_deltas
from feedwarden.threats.vulnerabilities import extract_cve_patches


def extract_package_releases(pages: DataFrame, host: str) -> DataFrame:
    """Return one row per version of each package that references a repository.

    ``released_on`` is the record's ``updated_at``, clamped between the snapshots before and after the version change.
    ``preceded_on`` is the previous version's release date, or the package's creation date for the first version.
    """
    package_window = Window.partitionBy("package_id").orderBy("fetched_at")
    unbounded_window = package_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_fetched_at = F.lag("fetched_at").over(package_window)
    columns = [
        "package_id",
        "version",
        "downloads",
        "repository_url",
        "created_at",
        "updated_at",
    ]
    versions = best_records(parse_package_records(pages, columns)).select(
        "package_id",
        "fetched_at",
        previous_fetched_at.isNull().alias("is_first"),
        (F.col("version") != F.lag("version").over(package_window)).alias("is_new"),
        utc_date(
            F.greatest(previous_fetched_at, F.least("updated_at", "fetched_at"))
        ).alias("released_on"),
        utc_date(
            F.min(F.least("created_at", "updated_at", "fetched_at")).over(
                unbounded_window
            )
        ).alias("created_on"),
        utc_date(F.max("fetched_at").over(unbounded_window)).alias("last_seen_on"),
        F.max("downloads").over(unbounded_window).alias("downloads"),
        F.last("repository_url", ignorenulls=True)
        .over(unbounded_window)
        .alias("repository_url"),
    )
    return (
        versions.filter(F.col("is_first") | F.col("is_new"))
        .select(
            "package_id",
            extract_repository(F.col("repository_url"), host).alias("repo_name"),
            "is_first",
            F.coalesce(F.lag("released_on").over(package_window), "created_on").alias(
                "preceded_on"
            ),
            "released_on",
            download_rate(
                F.col("downloads"), F.datediff("last_seen_on", "created_on")
            ).alias("lifetime_rate"),
        )
        .dropna(subset="repo_name")
    )


def _with_estimated_users(
    releases: DataFrame, download_counters: DataFrame
) -> DataFrame:
    """Add ``users``, estimated as median daily downloads and falling back to the lifetime download rate."""
    median_downloads = (
        compute_download_deltas(download_counters)
        .groupBy("package_id")
        .agg(F.median("download_delta").alias("measured_rate"))
    )
    rate = F.greatest(F.coalesce("measured_rate", "lifetime_rate"), F.lit(0.0))
    # Cast to decimal so that adding and later subtracting a weight cancels exactly, with no floating-point error.
    return skew_safe_join(releases, median_downloads, ["package_id"]).withColumn(
        "users", rate.cast("decimal(24, 3)")
    )


def _aggregate_daily_adoption(
    releases: DataFrame, fixes: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Compute affected packages, affected users and users reached within each horizon, per repository and fix date."""
    users = F.col("users")
    first_day = F.date_add("preceded_on", 1)
    deltas = [
        fixes.select("repo_name", "fixed_on"),
        releases.filter("is_first").select(
            "repo_name",
            first_day.alias("fixed_on"),
            F.lit(1).alias("packages"),
            users.alias("affected"),
        ),
    ]
    for days in horizons:
        start = F.greatest(first_day, F.date_sub("released_on", days))
        end = F.date_add("released_on", 1)
        boundary_deltas = F.stack(F.lit(2), start, users, end, -users).alias(
            "fixed_on", f"reached_{days}"
        )
        deltas.append(releases.select("repo_name", boundary_deltas))
    metric_columns = ["packages", "affected", *(f"reached_{days}" for days in horizons)]
    daily_deltas = (
        union_all(deltas)
        .groupBy("repo_name", "fixed_on")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )
    cumulative_window = Window.partitionBy("repo_name").orderBy("fixed_on")
    return daily_deltas.withColumns(
        {
            name: F.coalesce(F.sum(name).over(cumulative_window), F.lit(0))
            for name in metric_columns
        }
    )


def compute_adoption_rates(
    cves: DataFrame,
    releases: DataFrame,
    package_pages: DataFrame,
    download_counters: DataFrame,
    as_of: datetime,
    host: str,
    horizons: Sequence[int] = (7, 30),
    mitigation_threshold: float = 0.8,
) -> DataFrame:
    """Compute, per CVE, the fraction of affected users (0 to 1) on a patched version at each horizon after the fix.

    Horizons are in days. A rate is null if there is no fix, no users are affected, or the horizon has not elapsed.
    ``status`` is ``OPEN``, ``PATCHED``, or ``MITIGATED`` once any rate reaches ``mitigation_threshold``.
    """
    fixes = checkpoint(
        extract_cve_patches(releases)
        .groupBy("cve_key", "repo_name")
        .agg(F.min("fixed_on").alias("fixed_on"))
    )
    daily_adoption = _aggregate_daily_adoption(
        checkpoint(
            _with_estimated_users(
                extract_package_releases(package_pages, host), download_counters
            )
        ),
        fixes,
        horizons,
    )

    rates = {}
    for days in horizons:
        has_elapsed = F.date_add("fixed_on", days) < utc_date(as_of)
        reached_users, affected_users = (
            F.sum(F.when(has_elapsed, F.col(name)))
            for name in (f"reached_{days}", "affected")
        )
        rates[f"adoption_rate_{days}d"] = F.try_divide(
            reached_users.cast("double"), affected_users
        )
    adoption_by_cve = (
        skew_safe_join(fixes, daily_adoption, ["repo_name", "fixed_on"])
        .groupBy("cve_key")
        .agg(
            F.min("fixed_on").alias("patch_released_date"),
            F.sum("packages").alias("affected_packages"),
            *(rate.alias(name) for name, rate in rates.items()),
        )
    )
    status = (
        F.when(F.isnull("patch_released_date"), "OPEN")
        .when(F.array_max(F.array(*rates)) >= mitigation_threshold, "MITIGATED")
        .otherwise("PATCHED")
    )
    keyed_cves = cves.dropna(subset="cve_id").withColumn("cve_key", F.upper("cve_id"))
    return skew_safe_join(keyed_cves, adoption_by_cve, ["cve_key"]).select(
        "cve_id",
        "severity",
        "patch_released_date",
        "affected_packages",
        *rates,
        status.alias("status"),
    )

"""Track CVEs from disclosure to patch and identify the affected repositories and packages.

A repository can have a large number of both CVEs and packages, so data is pre-aggregated by repository
to avoid a many-to-many join.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.cvss import mentioned_cves
from feedwarden.functions.health import (
    FINDINGS,
    capped_score,
    health_status,
    linear_score,
)
from feedwarden.functions.text import extract_repository
from feedwarden.functions.times import utc_date
from feedwarden.operators.joins import skew_safe_join, union_all
from feedwarden.tables.repositories import is_open


def filter_published_releases(releases: DataFrame) -> DataFrame:
    """Return non-draft releases with a non-null ``published_at``."""
    return releases.filter(~F.col("is_draft").eqNullSafe(True)).dropna(
        subset="published_at"
    )


def extract_cve_patches(releases: DataFrame) -> DataFrame:
    """Return one row per published release and CVE in its notes, with the repository, release timestamp and date."""
    return filter_published_releases(releases).select(
        F.explode(mentioned_cves(F.col("release_notes"))).alias("cve_key"),
        F.lower("repo_name").alias("repo_name"),
        F.col("published_at").alias("released_at"),
        utc_date(F.col("published_at")).alias("fixed_on"),
    )


def with_patch_date(cves: DataFrame, releases: DataFrame) -> DataFrame:
    """Add ``patch_released_date`` from the earliest release that mentions each CVE, dropping CVEs with a null ID."""
    first_patches = (
        extract_cve_patches(releases)
        .groupBy("cve_key")
        .agg(F.min("fixed_on").alias("patch_released_date"))
    )
    return skew_safe_join(
        cves.dropna(subset="cve_id").withColumn("cve_key", F.upper("cve_id")),
        first_patches,
        ["cve_key"],
    )


def build_vulnerability_timeline(cves: DataFrame, releases: DataFrame) -> DataFrame:
    """Build the ``vulnerability_timeline`` table. ``days_to_patch`` is negative if the patch predates disclosure."""
    disclosed_date = utc_date(F.col("published_date"))
    patch_date = F.col("patch_released_date")
    return with_patch_date(cves, releases).select(
        "cve_id",
        disclosed_date.alias("disclosed_date"),
        "severity",
        patch_date,
        F.datediff(patch_date, disclosed_date).alias("days_to_patch"),
        F.when(patch_date.isNull(), "OPEN").otherwise("PATCHED").alias("status"),
    )


def compute_unpatched_backlog(cve_timeline: DataFrame, as_of: datetime) -> DataFrame:
    """Return daily known and unpatched CVE counts and mean days unpatched, from the first disclosure to ``as_of``.

    To avoid a range join between CVEs and dates, each CVE emits a +1 event when it enters the backlog and a -1 event
    if it leaves. The events are aggregated to one row per date and summed as running totals.
    """
    disclosed_date = F.col("disclosed_date")
    patch_date = F.col("patch_released_date")
    as_of_date = utc_date(as_of)
    resolved_date = F.when(
        patch_date.isNotNull(), F.greatest(disclosed_date, patch_date)
    )
    delta = F.col("step")
    events = F.stack(
        F.lit(2), disclosed_date, F.lit(1), resolved_date, F.lit(-1)
    ).alias("changed_on", "step")
    daily_aggs = {
        "known_cves": F.count_if(delta == 1),
        "unpatched_cves": F.sum(delta),
        "unpatched_critical_cves": F.sum(
            F.when(F.col("severity") == "CRITICAL", delta).otherwise(0)
        ),
        "disclosure_days": F.sum(delta * F.unix_date(disclosed_date)),
    }
    date_window = Window.orderBy("changed_on")
    fill_dates = F.sequence(
        "changed_on",
        F.coalesce(F.date_sub(F.lead("changed_on").over(date_window), 1), as_of_date),
    )
    total_days_unpatched = F.unix_date("summary_date") * F.col(
        "unpatched_cves"
    ) - F.col("disclosure_days")
    return (
        cve_timeline.select(disclosed_date, "severity", events)
        .filter(disclosed_date.isNotNull() & (F.col("changed_on") <= as_of_date))
        .groupBy("changed_on")
        .agg(*(agg_expr.alias(name) for name, agg_expr in daily_aggs.items()))
        .select(
            fill_dates.alias("days"),
            *(F.sum(name).over(date_window).alias(name) for name in daily_aggs)
        )
        .select(F.explode("days").alias("summary_date"), *daily_aggs)
        .withColumn(
            "avg_days_unpatched", F.try_divide(total_days_unpatched, "unpatched_cves")
        )
        .drop("disclosure_days")
    )


def _explode_linked_repositories(cves: DataFrame, host: str) -> DataFrame:
    """Return one row per CVE and distinct repository in its reference URLs."""
    repo_names = F.array_distinct(
        F.transform("reference_urls", lambda url: extract_repository(url, host))
    )
    return cves.withColumn("repo_name", F.explode(repo_names)).dropna(
        subset="repo_name"
    )


def compute_package_exposure(
    packages: DataFrame, cves: DataFrame, releases: DataFrame, host: str
) -> DataFrame:
    """Return known and unpatched CVE counts for packages whose repository has CVEs. Expects one row per package."""
    is_unpatched = F.isnull("patch_released_date")
    repo_cve_stats = (
        _explode_linked_repositories(with_patch_date(cves, releases), host)
        .groupBy("repo_name")
        .agg(
            F.count("*").alias("known_cves"),
            F.count_if(is_unpatched).alias("unpatched_cves"),
            F.max(F.when(is_unpatched, F.col("cvss_score"))).alias(
                "max_unpatched_cvss"
            ),
        )
    )
    source_repo = extract_repository(F.col("repository_url"), host).alias("repo_name")
    return skew_safe_join(
        packages.select("package_id", "name", source_repo),
        repo_cve_stats,
        ["repo_name"],
        "inner",
    )


def compute_repository_health(
    repositories: DataFrame,
    issues: DataFrame,
    packages: DataFrame,
    cves: DataFrame,
    host: str,
) -> DataFrame:
    """Compute capped and linear health scores from the findings of each ``repo_name`` in ``repositories``."""
    repo_name = F.lower("repo_name").alias("repo_name")
    severity = F.col("severity")
    cve_finding = (
        F.when(severity == "CRITICAL", "critical_cves")
        .otherwise("high_cves")
        .alias("finding")
    )
    severe_cves = _explode_linked_repositories(
        cves.filter(severity.isin("CRITICAL", "HIGH")), host
    )
    findings = union_all(
        [
            repositories.select(repo_name, F.lit("watched").alias("finding")),
            severe_cves.select("repo_name", cve_finding),
            packages.filter("is_suspicious").select(
                extract_repository(F.col("repository_url"), host).alias("repo_name"),
                F.lit("suspicious_packages").alias("finding"),
            ),
            issues.filter(is_open() & F.col("is_security_related")).select(
                repo_name, F.lit("open_security_issues").alias("finding")
            ),
        ]
    )
    count_exprs = (
        F.count_if(F.col("finding") == name).alias(name)
        for name in ("watched", *FINDINGS)
    )
    return (
        findings.groupBy("repo_name")
        .agg(*count_exprs)
        .filter(F.col("watched") > 0)
        .select(
            "repo_name",
            *FINDINGS,
            capped_score().alias("capped_score"),
            linear_score().alias("linear_score")
        )
        .withColumn("status", health_status(F.col("linear_score")))
    )

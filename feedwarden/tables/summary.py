"""The ``daily_security_summary`` table and the historical security score trend."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.health import FINDINGS, capped_score
from feedwarden.functions.risk import RULE_INPUTS, daily_rules
from feedwarden.functions.times import days_between, as_timestamp_column, utc_date
from feedwarden.operators.joins import union_all
from feedwarden.sources import feeds
from feedwarden.sources.snapshots import last_snapshot_per_day
from feedwarden.tables.cves import classify_cves, get_latest_records
from feedwarden.tables.packages import score_risk
from feedwarden.tables.repositories import (
    has_security_label,
    is_open,
    get_latest_counters,
)

NEW_PACKAGE_DAYS = 7
TREND_METRICS = (
    "security_score",
    "suspicious_packages",
    "critical_cves",
    "open_security_issues",
)


def repository_stats(metrics: DataFrame) -> DataFrame:
    """Sum stars, forks and open issues across repositories, using the latest fetch of each."""
    totals = (
        F.sum(name).alias(f"repo_{name}") for name in ("stars", "forks", "open_issues")
    )
    return get_latest_counters(metrics).agg(*totals)


def issue_stats(issues: DataFrame) -> DataFrame:
    """Count total, open and security-related issues, including pull requests."""
    return issues.agg(
        F.count("*").alias("total_issues"),
        F.count_if(is_open()).alias("open_issues"),
        F.count_if("is_security_related").alias("security_issues"),
        F.count_if(is_open() & F.col("is_security_related")).alias(
            "open_security_issues"
        ),
    )


def package_stats(packages: DataFrame, as_of: datetime) -> DataFrame:
    """Compute package counts and the average risk score."""
    return packages.agg(
        F.count("*").alias("total_packages"),
        F.count_if("is_suspicious").alias("suspicious_packages"),
        F.count_if(days_between(F.col("created_at"), as_of) <= NEW_PACKAGE_DAYS).alias(
            "new_packages_7d"
        ),
        F.coalesce(F.avg("risk_score"), F.lit(0.0)).alias("avg_risk_score"),
    )


def cve_stats(cves: DataFrame) -> DataFrame:
    """Compute CVE counts and the maximum CVSS score."""
    return cves.agg(
        F.count("*").alias("total_cves"),
        F.count_if(F.col("severity") == "CRITICAL").alias("critical_cves"),
        F.count_if(F.col("severity") == "HIGH").alias("high_cves"),
        F.count_if("is_relevant").alias("relevant_cves"),
        F.coalesce(F.max("cvss_score"), F.lit(0.0)).alias("max_cvss_score"),
    )


def daily_summary(
    metrics: DataFrame,
    issues: DataFrame,
    packages: DataFrame,
    cves: DataFrame,
    as_of: datetime,
    score_expr: Column,
) -> DataFrame:
    """Aggregate the four silver tables into one daily row, computing ``security_score`` with ``score_expr``."""
    # Each aggregate is a single row with disjoint columns, so a per-column max collapses the union into one row.
    stats = union_all(
        [
            repository_stats(metrics),
            issue_stats(issues),
            package_stats(packages, as_of),
            cve_stats(cves),
        ]
    )
    summary = stats.agg(*(F.max(name).alias(name) for name in stats.columns))
    return summary.select(
        utc_date(as_of).alias("summary_date"),
        "*",
        score_expr.alias("security_score"),
        as_timestamp_column(as_of).alias("computed_at"),
    )


def _fetch_day() -> Column:
    return utc_date(F.col("fetched_at")).alias("summary_date")


def _compute_daily_deltas(
    daily_states: DataFrame, key: str, findings: dict[str, Column]
) -> DataFrame:
    """Compute each finding's change since the key's previous recorded day. Expects one row per key and day."""
    window = Window.partitionBy(key).orderBy("summary_date")
    deltas = (
        (value - F.lag(value, 1, 0).over(window)).alias(name)
        for name, value in findings.items()
    )
    return daily_states.select("summary_date", *deltas)


def _compute_cve_deltas(pages: DataFrame) -> DataFrame:
    daily_states = classify_cves(
        get_latest_records(
            feeds.parse_cve_records(pages).select("*", _fetch_day()),
            ["cve_id", "summary_date"],
        )
    )
    severity_by_metric = {"critical_cves": "CRITICAL", "high_cves": "HIGH"}
    return _compute_daily_deltas(
        daily_states,
        "cve_id",
        {
            name: (F.col("severity") == label).cast("bigint")
            for name, label in severity_by_metric.items()
        },
    )


def _compute_issue_deltas(pages: DataFrame) -> DataFrame:
    # Keep empty and malformed fetches because they reset the repository's count.
    records = feeds.parse_issue_records(pages, ["state", "labels"], keep_empty=True)
    finding_key = F.when(
        is_open() & has_security_label(),
        F.struct("payload_digest", "source", "list_position"),
    )
    counts_per_fetch = records.groupBy("repo_name", "fetched_at").agg(
        F.count_distinct(finding_key).alias("found")
    )
    daily_states = counts_per_fetch.groupBy("repo_name", _fetch_day()).agg(
        F.max_by("found", "fetched_at").alias("found")
    )
    return _compute_daily_deltas(
        daily_states, "repo_name", {"open_security_issues": F.col("found")}
    )


def _suspicious_per_day(pages: DataFrame) -> DataFrame:
    """Emit a 1 per suspicious package in each day's last snapshot, plus zeros so that every snapshot day appears."""
    records = feeds.parse_package_records(last_snapshot_per_day(pages), RULE_INPUTS)
    scored = score_risk(records, daily_rules(F.col("fetched_at")))
    suspicious = feeds.deduplicate_records(scored.filter("is_suspicious"))
    return union_all(
        df.select(_fetch_day(), F.lit(count).alias("suspicious_packages"))
        for df, count in ((suspicious, 1), (pages, 0))
    )


def score_trend(
    package_pages: DataFrame, cve_pages: DataFrame, issue_pages: DataFrame
) -> DataFrame:
    """Compute point-in-time ``TREND_METRICS`` for each day with a registry snapshot.

    Each feed is read once regardless of the number of days: fetches are converted to deltas per CVE or
    repository, aggregated to one row per day, and accumulated with a running total.
    """
    findings = union_all(
        [
            _suspicious_per_day(package_pages),
            _compute_cve_deltas(cve_pages),
            _compute_issue_deltas(issue_pages),
        ]
    )
    daily_totals = findings.groupBy("summary_date").agg(
        *(F.sum(name).alias(name) for name in FINDINGS)
    )
    cumulative_window = Window.orderBy("summary_date")
    running_totals = {
        name: F.coalesce(F.sum(name).over(cumulative_window), F.lit(0))
        for name in FINDINGS
        if name != "suspicious_packages"
    }
    return (
        daily_totals.withColumns(running_totals)
        .dropna(subset="suspicious_packages")
        .withColumn("security_score", capped_score())
        .select("summary_date", *TREND_METRICS)
    )

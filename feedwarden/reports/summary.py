"""Top-level dashboard metrics derived from the daily summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.health import health_status
from feedwarden.tables.summary import TREND_METRICS

KEY_METRICS = (
    "repo_stars",
    "repo_forks",
    "repo_open_issues",
    "total_packages",
    "suspicious_packages",
    "total_cves",
    "critical_cves",
    "open_security_issues",
)


def latest_summaries(summaries: DataFrame, k: int = 1) -> DataFrame:
    """Return the latest ``k`` daily summaries."""
    return summaries.orderBy(F.desc("summary_date")).limit(k)


def security_score(summaries: DataFrame) -> DataFrame:
    """Return the latest security score formatted as ``N/100``, with its health status."""
    score = F.col("security_score")
    return latest_summaries(summaries).select(
        F.format_string("%d/100", score).alias("score_text"),
        health_status(score).alias("status"),
    )


def key_metrics(summaries: DataFrame) -> DataFrame:
    """Return the key metrics from the latest daily summary."""
    return latest_summaries(summaries).select(*KEY_METRICS)


def score_over_time(summaries: DataFrame) -> DataFrame:
    """Return the daily security score, health status and underlying metrics in chronological order."""
    status = health_status(F.col("security_score")).alias("status")
    return summaries.select("summary_date", *TREND_METRICS, status).orderBy(
        "summary_date"
    )

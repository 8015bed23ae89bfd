"""Entry points for the daily and refresh jobs, the daily summary and health score reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwarden import defaults
from feedwarden.plans.daily import catch_up, run_daily
from feedwarden.plans.publishing import publish_summary
from feedwarden.plans.refresh import run_refresh
from feedwarden.reports import summary as reports
from feedwarden.sources.warehouse import Warehouse
from feedwarden.tables.lake import Lake
from feedwarden.tables.summary import TREND_METRICS


def daily_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Run the daily job from landed responses through the gold layer and return row counts for its tables."""
    return run_daily(spark, data_dir, output_dir, as_of)


def consecutive_daily_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
    days: int = 3,
) -> DataFrame:
    """Run the daily job for consecutive days, each with the data available at the time, and return the summaries."""
    return catch_up(spark, data_dir, output_dir, as_of, days).select(
        *(
            "summary_date",
            *TREND_METRICS,
            "repo_stars",
            "total_issues",
            "total_packages",
            "new_packages_7d",
        ),
        *("total_cves", "computed_at", "bronze_rows", "history_versions"),
    )


def scheduled_refresh_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Run the refresh job and return the daily summary."""
    return run_refresh(spark, data_dir, output_dir, as_of)


def gold_daily_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Upsert and return the day's ``daily_security_summary`` row, including the capped health score."""
    return publish_summary(
        Lake(spark, data_dir, as_of).summarize(), Warehouse(spark, output_dir), as_of
    )


def score_trend_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill daily health scores from the bronze tables and upsert them into ``score_trend``."""
    lake = Lake(spark, data_dir)
    output = Warehouse(spark, output_dir)
    return output.upsert(
        "score_trend", lake.past_scores(), ["summary_date"], lake.origin("score_trend")
    )


def dash_security_score(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the latest health score and its status label."""
    return reports.security_score(Lake(spark, data_dir, as_of).daily_summaries())


def dash_key_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the eight key metrics from the latest daily summary."""
    return reports.key_metrics(Lake(spark, data_dir, as_of).daily_summaries())


def dash_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily health scores with their status labels and contributing metrics."""
    return reports.score_over_time(Lake(spark, data_dir).score_trend())


def published_score_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily health scores as published, reading the stored summaries without parsing raw payloads."""
    return reports.score_over_time(Lake(spark, data_dir).daily_summaries())

"""Lightweight refresh job that runs between daily jobs, with fewer feeds and simpler rules.

It fetches no packages and does not modify the stored issues or package history.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.health import linear_score
from feedwarden.functions.risk import refresh_rules
from feedwarden.plans.daily import Feed, Step, run_feeds
from feedwarden.plans.publishing import publish_risk_tables, publish_summary
from feedwarden.sources import landing
from feedwarden.sources.schemas import BRONZE_TABLES
from feedwarden.sources.warehouse import Warehouse
from feedwarden.tables import cves, packages, repositories, summary
from feedwarden.tables.lake import REFRESH_ORIGIN, Lake


def _make_page_appender(
    table: str, source: str
) -> Callable[[DataFrame, Warehouse], None]:
    """Return an ingestion function that, unlike the daily job, keeps empty pages and applies no pagination rule."""

    def append(responses: DataFrame, warehouse: Warehouse) -> None:
        pages = landing.chosen_pages(
            responses.filter(F.col("source") == source), "vulnerabilities"
        )
        warehouse.append_pages(table, pages.select(*BRONZE_TABLES[table]))

    return append


def _refresh_packages(lake: Lake) -> None:
    packages_df = packages.packages(lake.read("packages_raw"), refresh_rules())
    scores = packages.risk_scores(
        lake.warehouse.replace("packages", packages_df, REFRESH_ORIGIN), lake.as_of
    )
    publish_risk_tables(scores, lake.warehouse, lake.as_of, REFRESH_ORIGIN)


def _refresh_cve_details(lake: Lake) -> None:
    lake.warehouse.replace(
        "cve_details",
        cves.build_refresh_cve_details(lake.read("cve_raw")),
        REFRESH_ORIGIN,
    )


def _refresh_repo_metrics(lake: Lake) -> None:
    lake.warehouse.replace(
        "repo_metrics",
        repositories.build_refresh_repo_metrics(lake.read("repository_raw")),
        REFRESH_ORIGIN,
    )


def _make_feed(table: str, source: str, *silver_steps: Step) -> Feed:
    return Feed(source, [table], _make_page_appender(table, source), silver_steps)


FEEDS = (
    Feed("registry", ["packages_raw"], ingest=None, silver=[_refresh_packages]),
    _make_feed("cve_raw", landing.RECENT_CVES_SOURCE, _refresh_cve_details),
    _make_feed(
        "repository_raw",
        landing.REPOSITORY_SOURCES["repository_raw"],
        _refresh_repo_metrics,
    ),
    _make_feed("issues_raw", landing.REPOSITORY_SOURCES["issues_raw"]),
)


def run_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None, as_of: datetime
) -> DataFrame:
    """Run the refresh job and return the day's stored summary row, which uses the linear score.

    If no daily job has written issues to ``output_dir``, the issues in ``input_dir`` are counted instead.
    """
    source = Lake(spark, input_dir, as_of)
    lake = Lake(spark, output_dir, as_of)
    issues = (
        lake.read("issues")
        if lake.warehouse.exists("issues")
        else source.issue_states()
    )
    run_feeds("refresh", source.warehouse, lake, FEEDS)
    silver_tables = (
        lake.read("repo_metrics"),
        issues,
        lake.read("packages"),
        lake.read("cve_details"),
    )
    return publish_summary(
        summary.daily_summary(*silver_tables, as_of, linear_score()),
        lake.warehouse,
        as_of,
    )

"""Daily job that loads landed responses into the bronze, silver and gold layers."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.functions.times import as_timestamp_column
from feedwarden.operators.joins import union_with_label
from feedwarden.plans import incremental, ingest
from feedwarden.plans.publishing import (
    has_releases,
    matches_run,
    publish_packages,
    publish_risk_tables,
    publish_summary,
    record_run,
)
from feedwarden.session import run_concurrently, create_small_dataframe
from feedwarden.sources.catalog import count_rows
from feedwarden.sources.landing import REPOSITORY_SOURCES, read_landed_responses
from feedwarden.sources.warehouse import Warehouse
from feedwarden.tables import packages
from feedwarden.tables.lake import Lake

log = logging.getLogger(__name__)

LAYERS = {
    "bronze": ("packages_raw", "cve_raw", *REPOSITORY_SOURCES),
    "silver": (
        "packages",
        "packages_scd",
        "cve_details",
        "repo_metrics",
        "issues",
        "releases",
    ),
    "gold": ("daily_security_summary", "package_risk_scores", "suspicious_packages"),
}

FEED_OUTCOMES = "feed_outcomes"
TABLE_COUNTS = "table_counts"

Step = Callable[[Lake], object]


def _build_packages(lake: Lake) -> None:
    publish_packages(lake, lake.warehouse)


def _build_history(lake: Lake) -> None:
    incremental.update_package_history(
        lake.read("packages_raw"), lake.warehouse, lake.origin("packages_scd")
    )


def _build_cve_details(lake: Lake) -> None:
    incremental.update_cve_details(
        lake.read("cve_raw"), lake.warehouse, lake.as_of, lake.origin("cve_details")
    )


def _build_repo_metrics(lake: Lake) -> None:
    incremental.update_repo_metrics(
        lake.read("repository_raw"), lake.warehouse, lake.origin("repo_metrics")
    )


def _build_issues(lake: Lake) -> None:
    incremental.update_issues(
        lake.read("issues_raw"), lake.warehouse, lake.as_of, lake.origin("issues")
    )


def _build_releases(lake: Lake) -> None:
    if has_releases(lake.warehouse):
        incremental.update_releases(
            lake.read("releases_raw"), lake.warehouse, lake.origin("releases")
        )


def _build_summary(lake: Lake) -> None:
    publish_summary(lake.summarize(), lake.warehouse, lake.as_of)


def _build_risk_tables(lake: Lake) -> None:
    scores = packages.risk_scores(lake.packages(), lake.as_of, lake.package_history())
    publish_risk_tables(
        scores, lake.warehouse, lake.as_of, lake.origin("package_risk_scores")
    )


@dataclass(frozen=True)
class Feed:
    """A source's bronze tables, optional ingestion function and downstream silver steps."""

    name: str
    bronze: Sequence[str]
    ingest: Callable[[DataFrame, Warehouse], None] | None
    silver: Sequence[Step]


FEEDS = (
    Feed(
        "registry",
        ["packages_raw"],
        ingest.ingest_registry,
        [_build_packages, _build_history],
    ),
    Feed("CVE", ["cve_raw"], ingest.ingest_cves, [_build_cve_details]),
    Feed(
        "repository",
        list(REPOSITORY_SOURCES),
        ingest.ingest_repositories,
        [_build_repo_metrics, _build_issues, _build_releases],
    ),
)


def run_steps(lake: Lake, steps: Sequence[Step]) -> None:
    """Run independent steps concurrently."""
    run_concurrently(lake.warehouse.spark, lambda step: step(lake), steps)


def run_feeds(
    job: str, source: Warehouse, lake: Lake, feeds: Sequence[Feed], replay: bool = False
) -> None:
    """Process the feeds concurrently up to the silver layer and record each outcome in ``feed_outcomes``.

    If ingestion fails for a feed, its silver steps run on the previously stored pages.
    """

    def run_feed(feed: Feed) -> tuple[str, bool, str | None]:
        ingest.import_bronze(
            source, lake.warehouse, feed.bronze, before=lake.as_of if replay else None
        )
        error_message = None
        try:
            if feed.ingest and not replay:
                feed.ingest(read_landed_responses(source), lake.warehouse)
        except Exception as error:
            log.exception(
                "The %s feed failed; its earlier data stays in use", feed.name
            )
            error_message = f"{type(error).__name__}: {error}".partition("\n")[0]
        run_steps(lake, feed.silver)
        return feed.name, error_message is None, error_message

    outcomes = create_small_dataframe(
        source.spark,
        run_concurrently(source.spark, run_feed, feeds),
        "feed string, succeeded boolean, error string",
    )
    record_run(lake.warehouse, FEED_OUTCOMES, job, lake.as_of, outcomes)


def get_failed_feeds(warehouse: Warehouse, job: str, as_of: datetime) -> dict[str, str]:
    """Return the error message for each feed that failed in the given run."""
    failed_df = warehouse.read(FEED_OUTCOMES).filter(
        matches_run(job, as_of) & ~F.col("succeeded")
    )
    return dict(failed_df.select("feed", "error").collect())


def run_daily(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    as_of: datetime,
    replay: bool = False,
) -> DataFrame:
    """Run the daily job and return ``table_name``, ``layer`` and ``row_count``, also saved to ``table_counts``.

    ``input_dir`` holds the landed responses and any bronze tables, and is treated as read-only. A ``replay`` of a
    past run imports only the bronze rows fetched before ``as_of`` and skips the landed responses.
    """
    lake = Lake(spark, output_dir, as_of)
    run_feeds("daily", Warehouse(spark, input_dir), lake, FEEDS, replay)
    run_steps(lake, [_build_summary, _build_risk_tables])
    counts = {
        layer: count_rows(
            spark,
            {
                name: lake.read(name) if lake.warehouse.exists(name) else None
                for name in names
            },
        )
        for layer, names in LAYERS.items()
    }
    columns = ("table_name", "layer", "row_count")
    record_run(
        lake.warehouse,
        TABLE_COUNTS,
        "daily",
        as_of,
        union_with_label(counts, "layer").select(*columns),
    )
    return lake.read(TABLE_COUNTS).filter(matches_run("daily", as_of)).select(*columns)


def catch_up(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    as_of: datetime,
    days: int,
) -> DataFrame:
    """Backfill ``days`` daily runs ending at ``as_of``, replaying earlier days not covered by a completed run.

    Returns the stored summaries with the ``bronze_rows`` and ``history_versions`` counts recorded by each run.
    """
    output = Warehouse(spark, output_dir)
    for run_at in (
        as_of - timedelta(days=days_ago) for days_ago in range(days - 1, 0, -1)
    ):
        covers_run = F.col("run_at") >= as_timestamp_column(run_at)
        if (
            not output.exists(TABLE_COUNTS)
            or output.read(TABLE_COUNTS).filter(covers_run).isEmpty()
        ):
            run_daily(spark, input_dir, output.root, run_at, replay=True)
    run_daily(spark, input_dir, output.root, as_of)

    def sum_row_counts(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("row_count")))

    counts_by_run = (
        output.read(TABLE_COUNTS)
        .groupBy(F.col("run_at").alias("computed_at"))
        .agg(
            sum_row_counts(F.col("layer") == "bronze").alias("bronze_rows"),
            sum_row_counts(F.col("table_name") == incremental.HISTORY_TABLE).alias(
                "history_versions"
            ),
        )
    )
    return (
        output.read("daily_security_summary")
        .join(counts_by_run, "computed_at", "left")
        .orderBy("summary_date")
    )

"""Multi-step publishing for tables that need an accompanying report, an upsert or a quality gate."""

import logging
from collections.abc import Mapping
from dataclasses import astuple
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden import defaults
from feedwarden.functions.risk import daily_rules
from feedwarden.functions.times import as_timestamp_column, utc_date
from feedwarden.operators.joins import bloom_prefilter
from feedwarden.quality.gate import QualityError, publish_if_valid
from feedwarden.quality.log import SnapshotThresholds, run_snapshot_checks
from feedwarden.quality.suites import check_packages, get_publish_checks
from feedwarden.session import checkpoint, run_concurrently, create_small_dataframe
from feedwarden.sources.snapshots import collect_min_timestamp, latest_snapshot_days
from feedwarden.sources.warehouse import Warehouse
from feedwarden.tables import packages, reviews
from feedwarden.tables.lake import Lake

log = logging.getLogger(__name__)

_RESULT_COLUMNS = (
    "table_name",
    "check_name",
    "passed",
    "observed",
    "message",
    "details",
)


def record_run(
    warehouse: Warehouse, log_name: str, job: str, run_at: datetime, df: DataFrame
) -> None:
    """Write a run's entries to a small log table, replacing any with the same ``job`` and ``run_at``."""
    entries = df.select(
        as_timestamp_column(run_at).alias("run_at"), F.lit(job).alias("job"), "*"
    )
    if warehouse.exists(log_name):
        entries = (
            warehouse.read(log_name)
            .filter(~matches_run(job, run_at))
            .unionByName(entries)
        )
    warehouse.replace(log_name, entries.hint("rebalance"))


def matches_run(job: str, run_at: datetime) -> Column:
    """Return a predicate matching the rows that ``record_run`` wrote for the given run."""
    return (F.col("job") == job) & (F.col("run_at") == as_timestamp_column(run_at))


def publish_packages(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return ``packages``. Also overwrite its quality report and log it to ``quality_results``."""
    origin = lake.origin("packages")
    pages = latest_snapshot_days(lake.read("packages_raw"))
    published_df = warehouse.replace(
        "packages", packages.packages(pages, daily_rules(lake.as_of)), origin
    )
    report = warehouse.replace(
        "package_quality_report", check_packages(pages, published_df)
    )
    results = report.withColumn("table_name", F.lit("packages")).select(
        *_RESULT_COLUMNS
    )
    record_run(warehouse, "quality_results", "packages", lake.as_of, results)
    return published_df


def publish_snapshot_results(
    pages: DataFrame, warehouse: Warehouse, thresholds: SnapshotThresholds
) -> DataFrame:
    """Check the snapshots missing from ``quality_results_log``, append their results, and return the full log."""
    name = "quality_results_log"
    if not warehouse.exists(name):
        return warehouse.replace(name, run_snapshot_checks(pages, thresholds))
    existing_df = warehouse.read(name)
    unchecked_df = checkpoint(
        pages.select("fetched_at").distinct().subtract(existing_df.select("checked_at"))
    )
    if unchecked_df.isEmpty():
        return existing_df
    unchecked_pages = bloom_prefilter(
        pages.filter(
            F.col("fetched_at") >= collect_min_timestamp(unchecked_df, "fetched_at")
        ),
        unchecked_df,
        ["fetched_at"],
    )
    results = run_snapshot_checks(unchecked_pages, thresholds).join(
        existing_df, "checked_at", "left_anti"
    )
    return warehouse.replace(name, existing_df.unionByName(results))


def has_releases(source: Warehouse) -> bool:
    """Return whether the optional releases feed exists, logging a warning if it does not."""
    exists = source.exists("releases_raw")
    if not exists:
        log.warning(
            "There is no releases_raw table in %s, so releases are skipped", source.root
        )
    return exists


def publish_risk_tables(
    scores: DataFrame, warehouse: Warehouse, as_of: datetime, origin: dict
) -> DataFrame:
    """Overwrite ``package_risk_scores`` and the review queue derived from it, and return the stored scores."""
    published_df = warehouse.replace("package_risk_scores", scores, origin)
    warehouse.replace(
        "suspicious_packages", reviews.review_queue(published_df, as_of), origin
    )
    return published_df


def publish_summary(
    summary_df: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Upsert the day's row into ``daily_security_summary`` and return the stored row. Other dates are unchanged."""
    published_df = warehouse.upsert(
        "daily_security_summary", summary_df, ["summary_date"]
    )
    return published_df.filter(F.col("summary_date") == utc_date(as_of))


def publish_validated_tables(
    candidates: Mapping[str, DataFrame],
    warehouse: Warehouse,
    report_only: bool = False,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Publish each candidate table that passes its checks. A failing table does not block the others.

    Stores and returns one row per check, up to a table's first failure, and logs them with their details to
    ``quality_results``. With ``report_only``, every check is reported and every table is published.
    """

    def validate_and_publish(name: str) -> list[tuple]:
        try:
            results = publish_if_valid(
                warehouse, name, candidates[name], get_publish_checks(name), report_only
            )
            published = True
        except QualityError as error:
            results, published = error.results, False
        return [(name, *astuple(result), published) for result in results]

    outcomes = create_small_dataframe(
        warehouse.spark,
        [
            row
            for rows in run_concurrently(
                warehouse.spark, validate_and_publish, candidates
            )
            for row in rows
        ],
        "table_name string, check_no int, check_name string, passed boolean, observed bigint, message string, "
        "details string, published boolean",
    )
    record_run(
        warehouse, "quality_results", "gate", as_of, outcomes.select(*_RESULT_COLUMNS)
    )
    report = outcomes.select(
        "table_name", "check_no", "check_name", "observed", "passed", "published"
    )
    return warehouse.replace("quality_gate_results", report)

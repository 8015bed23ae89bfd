"""Jobs and reports for the package tables and the review queue."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden import defaults
from feedwarden.functions.risk import refresh_rules
from feedwarden.operators.joins import union_with_label
from feedwarden.plans.publishing import publish_packages, publish_risk_tables
from feedwarden.reports import packages as reports
from feedwarden.sources import snapshots
from feedwarden.sources.warehouse import Warehouse
from feedwarden.tables import history, packages, reviews
from feedwarden.tables.lake import REFRESH_ORIGIN, Lake


def silver_packages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Overwrite ``packages`` with the latest snapshot, scored by the five daily risk rules, and report invalid keys."""
    return publish_packages(Lake(spark, data_dir, as_of), Warehouse(spark, output_dir))


def refresh_packages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``packages`` with the latest snapshot, scored by the refresh job's four risk rules."""
    current_packages = packages.packages(
        Lake(spark, data_dir).read("packages_raw"), refresh_rules()
    )
    return Warehouse(spark, output_dir).replace(
        "packages", current_packages, REFRESH_ORIGIN
    )


def gold_package_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Overwrite ``package_risk_scores`` with each package's risk, age, download rate and whether it ever changed."""
    lake = Lake(spark, data_dir, as_of)
    scores = packages.risk_scores(lake.packages(), as_of, lake.package_history())
    return Warehouse(spark, output_dir).replace(
        "package_risk_scores", scores, lake.origin("package_risk_scores")
    )


def refresh_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Overwrite ``package_risk_scores`` and the review queue using the refresh rules, without package history."""
    current_packages = packages.packages(
        Lake(spark, data_dir).read("packages_raw"), refresh_rules()
    )
    return publish_risk_tables(
        packages.risk_scores(current_packages, as_of),
        Warehouse(spark, output_dir),
        as_of,
        REFRESH_ORIGIN,
    )


def gold_review_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Overwrite ``suspicious_packages`` with all flagged packages, marked as pending review."""
    lake = Lake(spark, data_dir, as_of)
    queue = reviews.review_queue(lake.risk_scores(), as_of)
    return Warehouse(spark, output_dir).replace(
        "suspicious_packages", queue, lake.origin("suspicious_packages")
    )


def carry_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Overwrite ``review_queue``, preserving analyst decisions and the time each package was first flagged."""
    lake = Lake(spark, data_dir)
    output = Warehouse(spark, output_dir)
    previous_queue = (
        output.read("review_queue") if output.exists("review_queue") else None
    )
    queue = reviews.carry_forward_queue(
        lake.read("packages_raw"), lake.read("package_reviews"), as_of, previous_queue
    )
    return output.replace("review_queue", queue)


def packages_time_travel(
    spark: SparkSession,
    data_dir: str,
    version: int = defaults.SNAPSHOT_NUMBER,
    at: datetime = defaults.SNAPSHOT_AT,
) -> DataFrame:
    """Union the packages from snapshot number ``version`` and the snapshot as of ``at``, labelled by selector."""
    pages = Lake(spark, data_dir).read("packages_raw")
    snapshots_by_selector = {
        "version": reports.score_historical_snapshot(
            snapshots.snapshot_by_number(pages, version), F.lit(version)
        ),
        "timestamp": reports.score_historical_snapshot(
            snapshots.snapshot_as_of(pages, at),
            snapshots.snapshot_number_as_of(pages, at),
        ),
    }
    return union_with_label(snapshots_by_selector, "selector")


def suspicious_patterns(
    spark: SparkSession, data_dir: str, as_of: datetime = defaults.AS_OF
) -> DataFrame:
    """Score current packages with the portable rules: crypto terms, placeholder descriptions and high download rates."""
    current_packages = packages.get_current_records(
        Lake(spark, data_dir).read("packages_raw")
    )
    return packages.flag_suspicious_patterns(current_packages, as_of).select(
        "package_id", "name", "risk_flags", "risk_score"
    )


def dash_suspicious_packages(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the top 15 packages by review priority."""
    return reports.top_review_priorities(Lake(spark, data_dir, as_of).review_queue())


def dash_risk_distribution(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count current packages by risk score."""
    return reports.risk_distribution(Lake(spark, data_dir, as_of).packages())


def package_risk_profile(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Summarize current packages: suspicious and verified counts, and mean and maximum risk score."""
    return reports.risk_profile(Lake(spark, data_dir, as_of).packages())


def top_risky_packages(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the top ten packages by risk score, with their download rate and age."""
    return reports.top_risk_packages(Lake(spark, data_dir, as_of).risk_scores())


def top_threats(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the 20 highest-scoring entries in the review queue."""
    return reports.top_threats(Lake(spark, data_dir, as_of).review_queue())


def upstream_flagged_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current packages flagged by the upstream registry."""
    return reports.upstream_flagged(
        snapshots.latest_snapshot(Lake(spark, data_dir).read("packages_raw"))
    )


def registry_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each registry snapshot: size, proportions of verified and flagged packages, and downloads."""
    return reports.feed_profile(Lake(spark, data_dir).read("packages_raw"))


def approx_download_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 50th, 90th and 99th download percentiles for each registry snapshot."""
    return reports.download_percentiles(Lake(spark, data_dir).read("packages_raw"))


def risk_flag_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk rule's precision: how often analysts later blocked the packages it flagged."""
    lake = Lake(spark, data_dir)
    observations = history.sightings(
        history.extract_tracked_records(lake.read("packages_raw"))
    )
    return reports.flag_precision(observations, lake.read("package_reviews"))

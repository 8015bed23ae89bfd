"""Data quality checks across all layers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwarden import defaults
from feedwarden.functions.cvss import SEVERITIES
from feedwarden.operators.joins import union_with_label, union_all
from feedwarden.plans.publishing import (
    publish_validated_tables,
    publish_snapshot_results,
)
from feedwarden.quality import checks, drift, suites
from feedwarden.quality.log import SnapshotThresholds
from feedwarden.session import run_concurrently
from feedwarden.sources.schemas import BRONZE_TABLES
from feedwarden.sources.warehouse import Warehouse
from feedwarden.tables.lake import Lake
from feedwarden.tables.reviews import REVIEW_STATUSES
from feedwarden.tables.summary import TREND_METRICS


def package_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the results and pass rate of the package job's three checks. Failures are non-blocking."""
    lake = Lake(spark, data_dir)
    report = suites.check_packages(lake.read("packages_raw"), lake.packages())
    return (
        Warehouse(spark, output_dir)
        .replace("package_quality_report", report)
        .drop("details")
    )


def quality_results_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_rows: int = SnapshotThresholds.min_rows,
    max_rows: int | None = SnapshotThresholds.max_rows,
    max_null_share: float = SnapshotThresholds.max_null_share,
    max_age_hours: float = SnapshotThresholds.max_age_hours,
) -> DataFrame:
    """Validate each registry snapshot once and record the dated results and details in ``quality_results_log``."""
    thresholds = SnapshotThresholds(min_rows, max_rows, max_null_share, max_age_hours)
    return publish_snapshot_results(
        Lake(spark, data_dir).read("packages_raw"),
        Warehouse(spark, output_dir),
        thresholds,
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the null rates of the main package and CVE columns against per-column thresholds."""

    def check_null_rates(df: DataFrame, **thresholds: float) -> DataFrame:
        return checks.compute_metrics_per_check(
            df,
            [
                checks.not_null(name, threshold=threshold)
                for name, threshold in thresholds.items()
            ],
        )

    lake = Lake(spark, data_dir)
    metrics_by_table = {
        "packages": check_null_rates(
            lake.packages(),
            package_id=0,
            name=0,
            description=0.1,
            downloads=0.1,
            license=0.1,
        ),
        "cve_details": check_null_rates(
            lake.cve_details(), cve_id=0, severity=0, cvss_score=0.1
        ),
    }
    return union_with_label(metrics_by_table, "table_name")


def check_unique(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Check that the primary keys of the main tables are unique and non-null."""
    lake = Lake(spark, data_dir, as_of)
    return suites.check_primary_keys(
        {
            "packages": lake.packages(),
            "packages_scd": lake.package_history(),
            "cve_details": lake.cve_details(),
            "suspicious_packages": lake.review_queue(),
            "package_downloads": lake.read("package_downloads"),
        }
    )


def check_values_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count severities, issue states and review statuses that are not among the allowed values."""
    lake = Lake(spark, data_dir)
    invalid_counts = {
        "severity": checks.count_invalid_values(
            lake.cve_details(), "severity", SEVERITIES
        ),
        "state": checks.count_invalid_values(
            lake.issues(), "state", ("open", "closed")
        ),
        "review_status": checks.count_invalid_values(
            lake.read("package_reviews"), "review_status", REVIEW_STATUSES
        ),
    }
    return union_with_label(invalid_counts, "column_name")


def check_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = defaults.AS_OF,
    max_age_hours: float = 24.0,
) -> DataFrame:
    """Check that each feed's latest data is at most ``max_age_hours`` old."""
    lake = Lake(spark, data_dir)
    tables_by_time_column = {
        "fetched_at": lake.bronze_tables(),
        "snapshot_date": {"package_downloads": lake.read("package_downloads")},
        "updated_at": {"packages": lake.packages()},
    }
    metrics_by_table = {}
    for column, tables in tables_by_time_column.items():
        suite = [checks.freshness(column, as_of, max_age_hours)]
        metrics_by_table |= {
            name: checks.compute_combined_metrics(df, suite)
            for name, df in tables.items()
        }
    return union_with_label(metrics_by_table, "table_name")


def check_range(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Check that scores, downloads and ages are within their valid ranges."""
    lake = Lake(spark, data_dir, as_of)
    package_range_checks = [
        checks.in_range("risk_score", 0, 5),
        checks.in_range("downloads", low=0),
        checks.in_range("days_since_creation", low=0),
    ]
    return union_all(
        [
            checks.compute_metrics_per_check(
                lake.cve_details(), [checks.in_range("cvss_score", 0, 10)]
            ),
            checks.compute_metrics_per_check(lake.risk_scores(), package_range_checks),
        ]
    )


def check_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each summary metric is within 20% of its value in the previous summary."""
    return checks.check_period_changes(
        Lake(spark, data_dir).score_trend(), "summary_date", TREND_METRICS
    )


def check_bronze_contracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each bronze table's columns, counts and payloads, and copy malformed pages to ``quarantine``."""
    source = Warehouse(spark, data_dir)

    def read_evolved_or_empty(name: str) -> DataFrame:
        return (
            source.read_evolved(name)
            if source.exists(name)
            else spark.range(0).select()
        )

    tables = dict(
        zip(
            BRONZE_TABLES, run_concurrently(spark, read_evolved_or_empty, BRONZE_TABLES)
        )
    )
    quarantine = Warehouse(spark, output_dir).replace(
        "quarantine", suites.find_malformed_pages(tables)
    )
    return suites.check_bronze_tables(tables, quarantine)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payload field, whether the schema declares it, and when it was first and last seen."""
    lake = Lake(spark, data_dir)
    return drift.detect_schema_drift(
        lake.read("packages_raw"), lake.read("cve_raw"), lake.read("repository_raw")
    )


def quality_gate_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
    report_only: bool = False,
) -> DataFrame:
    """Publish the package, CVE and release tables, each only if non-empty with valid keys, and return check results."""
    lake = Lake(spark, data_dir, as_of)
    candidate_tables = {
        "packages": lake.packages(),
        "cve_details": lake.cve_details(),
        "releases": lake.releases(),
    }
    return publish_validated_tables(
        candidate_tables, Warehouse(spark, output_dir), report_only, as_of
    )

"""Data quality check suites for the tables in each layer."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.payloads import is_json_array, is_json_object
from feedwarden.operators.joins import union_with_label
from feedwarden.quality import checks
from feedwarden.quality.checks import Check
from feedwarden.sources.feeds import get_page_key_columns, with_digest
from feedwarden.sources.schemas import ENVELOPE, OBJECT_PAYLOAD_TABLES
from feedwarden.sources.snapshots import latest_snapshot

PRIMARY_KEYS = {
    "packages": ("package_id",),
    "packages_scd": ("package_id", "valid_from"),
    "cve_details": ("cve_id",),
    "releases": ("release_id",),
    "daily_security_summary": ("summary_date",),
    "package_risk_scores": ("package_id",),
    "suspicious_packages": ("package_id",),
    "vulnerability_timeline": ("cve_id",),
    "package_downloads": ("package_id", "snapshot_date"),
}


def get_publish_checks(table_name: str) -> list[Check]:
    """Return the checks required to publish a table: at least one row and a unique, non-null primary key."""
    key_columns = PRIMARY_KEYS[table_name]
    return [
        checks.row_count_range(min_rows=1),
        checks.unique(*key_columns),
        checks.not_null(*key_columns),
    ]


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check that each table's primary key is unique and non-null."""
    metrics_by_table = {
        name: checks.compute_combined_metrics(
            df, [checks.unique(*PRIMARY_KEYS[name], allow_null=False)]
        )
        for name, df in tables.items()
    }
    return union_with_label(metrics_by_table, "table_name")


def check_packages(pages: DataFrame, packages: DataFrame) -> DataFrame:
    """Run non-blocking checks for a non-empty latest snapshot, unique package IDs, and non-null IDs and names."""
    snapshot = with_digest(latest_snapshot(pages))
    snapshot_results = checks.run_checks(
        snapshot.select(*get_page_key_columns(snapshot)).distinct(),
        [checks.row_count_range(min_rows=1)],
    )
    key_results = checks.run_checks(
        packages, [checks.unique("package_id"), checks.not_null("package_id", "name")]
    )
    return checks.with_summary(snapshot_results.union(key_results).drop("check_no"))


def _add_missing_envelope_columns(pages: DataFrame) -> DataFrame:
    """Add missing envelope columns as typed nulls so that the table can still be validated."""
    existing_columns = {name.lower() for name in pages.columns}
    return pages.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in ENVELOPE.items()
            if name not in existing_columns
        }
    )


def _is_malformed(table_name: str) -> Column:
    is_expected_json_type = (
        is_json_object if table_name in OBJECT_PAYLOAD_TABLES else is_json_array
    )
    return ~is_expected_json_type(F.col("raw_data"))


def find_malformed_pages(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return rows whose payload is not valid JSON of the expected type (object or array), labelled by table name."""
    return union_with_label(
        {
            name: _add_missing_envelope_columns(pages).filter(_is_malformed(name))
            for name, pages in tables.items()
        },
        "table_name",
    )


def check_bronze_tables(
    tables: Mapping[str, DataFrame], malformed_pages: DataFrame
) -> DataFrame:
    """Check that each bronze table has the envelope columns, at least one row, and no empty or malformed pages."""

    def compute_metrics(pages: DataFrame) -> DataFrame:
        suite = [
            checks.has_columns(pages.columns, ENVELOPE),
            checks.row_count_range(min_rows=1),
            checks.no_rows_matching(
                "empty_rows", F.coalesce("record_count", F.lit(0)) <= 0
            ),
        ]
        return checks.compute_combined_metrics(
            _add_missing_envelope_columns(pages), suite
        )

    metrics = union_with_label(
        {name: compute_metrics(pages) for name, pages in tables.items()}, "table_name"
    )
    malformed_count = F.coalesce("count", F.lit(0))
    return metrics.join(
        malformed_pages.groupBy("table_name").count(), "table_name", "left"
    ).select(
        *metrics.drop("passed").columns,
        malformed_count.alias("broken_rows"),
        (F.col("passed") & (malformed_count == 0)).alias("passed"),
    )

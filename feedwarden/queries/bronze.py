"""Ingestion, auditing and retention for the bronze tables."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwarden import defaults
from feedwarden.operators.joins import union_with_label
from feedwarden.plans import ingest
from feedwarden.reports import bronze as reports
from feedwarden.sources import catalog
from feedwarden.sources.landing import REPOSITORY_SOURCES, read_landed_responses
from feedwarden.sources.schemas import BRONZE_TABLES, ENVELOPE, REPOSITORY_ENVELOPE
from feedwarden.sources.warehouse import Warehouse
from feedwarden.tables.lake import Lake

INVENTORY_TABLES = (*BRONZE_TABLES, "packages", "cve_details", "daily_security_summary")


def setup_and_table_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Register the tables in ``data_dir`` as views in a namespace (a new one by default) and return row counts."""
    namespace = namespace or f"feedwarden_{uuid.uuid4().hex}"
    catalog.prepare_namespace(
        spark, namespace, f"{Warehouse(spark, output_dir).root}/{namespace}.db"
    )
    catalog.register_views(Warehouse(spark, data_dir), namespace, INVENTORY_TABLES)
    return catalog.build_table_inventory(spark, namespace, INVENTORY_TABLES)


def ingest_repository_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append landed repository, issue, release and contributor responses and return the union of the four tables."""
    output = Warehouse(spark, output_dir)
    ingest.ingest_repositories(
        read_landed_responses(Warehouse(spark, data_dir)), output
    )
    tables = {
        name: output.read_or_empty(name).select(*REPOSITORY_ENVELOPE)
        for name in REPOSITORY_SOURCES
    }
    return union_with_label(tables, "table_name")


def ingest_cve_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append landed CVE lookup and search responses to ``cve_raw`` and return the table."""
    output = Warehouse(spark, output_dir)
    ingest.ingest_cves(read_landed_responses(Warehouse(spark, data_dir)), output)
    return output.read("cve_raw").select(*ENVELOPE)


def ingest_package_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append landed registry pages to ``packages_raw`` and return the table."""
    output = Warehouse(spark, output_dir)
    ingest.ingest_registry(read_landed_responses(Warehouse(spark, data_dir)), output)
    return output.read("packages_raw").select(*ENVELOPE)


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Write the bronze tables without pages older than 365 days (90 for events) and count the expired pages."""
    return ingest.apply_retention(
        Warehouse(spark, data_dir), Warehouse(spark, output_dir), as_of
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored responses and records by bronze table and source, with a total for each table."""
    return reports.summarize_ingestion(Lake(spark, data_dir).bronze_tables())


def recent_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent fetches for each bronze table."""
    return reports.recent_fetches(Lake(spark, data_dir).bronze_tables())


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize landed responses per feed: failed and throttled requests, and recovered and lost pages."""
    return reports.fetch_reliability(read_landed_responses(Warehouse(spark, data_dir)))


def incomplete_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed fetches that have missing pages and should be retried."""
    return reports.incomplete_fetches(read_landed_responses(Warehouse(spark, data_dir)))

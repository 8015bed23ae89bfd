"""Ingestion of landed responses into the bronze tables, and bronze retention."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.times import as_timestamp_column
from feedwarden.operators.joins import bloom_prefilter, union_all
from feedwarden.session import checkpoint, run_concurrently
from feedwarden.sources import landing
from feedwarden.sources.snapshots import retention_cutoff, retention_days
from feedwarden.sources.warehouse import (
    PARTITION_COLUMN,
    Warehouse,
    filter_changed_partitions,
)


def _likely_missing(pages: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return all copies of the pages that occur fewer times in ``existing_df``, plus a few false positives.

    Only row hashes are shuffled to find them.
    """

    def with_hash(df: DataFrame, weight: int) -> DataFrame:
        return df.withColumns(
            {"_hash": F.xxhash64(*existing_df.columns), "_weight": F.lit(weight)}
        )

    hashes = (
        with_hash(pages, 1)
        .select("_hash", "_weight")
        .union(with_hash(existing_df, -1).select("_hash", "_weight"))
    )
    missing_hashes = (
        hashes.groupBy("_hash")
        .agg(F.sum("_weight").alias("missing"))
        .filter("missing > 0")
    )
    return bloom_prefilter(with_hash(pages, 1), missing_hashes, ["_hash"]).select(
        *pages.columns
    )


def import_bronze(
    source: Warehouse,
    target: Warehouse,
    names: Iterable[str],
    before: datetime | None = None,
) -> None:
    """Copy the bronze rows missing from ``target``, optionally only those fetched earlier than ``before``.

    Only date partitions whose files changed since the last import are scanned. If none changed, only rows excluded
    by that import's cutoff are considered. Partitions that have expired in the target are not reimported.
    """
    within_cutoff = (
        F.lit(True)
        if before is None
        else F.col("fetched_at") < as_timestamp_column(before)
    )

    def import_table(name: str) -> None:
        state_table = f"_imports/{name}"
        last_state = target.notes(state_table)
        state = {"before": before and before.isoformat(), "days": source.contents(name)}
        if not target.exists(name):
            target.copy_pages(name, source, within_cutoff)
        elif last_state != state:
            imported_partitions = (
                last_state.get("days", {}) if last_state.get("before") is None else {}
            )
            should_import = within_cutoff & (
                F.col(PARTITION_COLUMN) >= target.notes(name).get("kept_from", "")
            )
            if last_state.get("before") and last_state["days"] == state["days"]:
                is_imported = F.col("fetched_at") < as_timestamp_column(
                    datetime.fromisoformat(last_state["before"])
                )
                should_import &= F.isnull("fetched_at") | ~is_imported
            pages, existing_df = (
                filter_changed_partitions(
                    df, state["days"], imported_partitions
                ).filter(should_import)
                for df in (source.read_evolved(name), target.read(name))
            )
            pages = union_all([existing_df.limit(0), pages])
            if existing_df.select(PARTITION_COLUMN).isEmpty():
                target.append_pages(name, pages, all_new=True)
            else:
                target.append_pages(name, _likely_missing(pages, existing_df))
        if last_state != state:
            target.add_version(state_table, lambda _: state)

    if source.root != target.root:
        run_concurrently(target.spark, import_table, filter(source.exists, names))


def ingest_repositories(responses: DataFrame, warehouse: Warehouse) -> None:
    """Append to the repository, issue, release and contributor tables, reading the responses once for all four."""
    pages = checkpoint(landing.extract_repository_pages(responses))

    def append(table: str) -> None:
        table_pages = pages.filter(F.col("source") == landing.REPOSITORY_SOURCES[table])
        if not table_pages.isEmpty():
            warehouse.append_pages(table, table_pages)

    run_concurrently(warehouse.spark, append, landing.REPOSITORY_SOURCES)


def ingest_cves(responses: DataFrame, warehouse: Warehouse) -> None:
    """Append CVE lookups and searches to ``cve_raw``."""
    warehouse.append_pages("cve_raw", landing.cve_pages(responses))


def ingest_registry(responses: DataFrame, warehouse: Warehouse) -> None:
    """Append each registry fetch to ``packages_raw`` as one snapshot."""
    warehouse.append_pages("packages_raw", landing.extract_registry_pages(responses))


def apply_retention(source: Warehouse, target: Warehouse, as_of: datetime) -> DataFrame:
    """Copy the unexpired bronze partitions to ``target`` and return a retention report. Nothing is deleted."""

    def apply_table_retention(name: str) -> DataFrame:
        source_df = source.read(name)
        cutoff = retention_cutoff(name, as_of)
        is_retained = F.col(PARTITION_COLUMN) >= cutoff.isoformat()
        target.copy_pages(name, source, is_retained, {"kept_from": cutoff.isoformat()})
        return source_df.agg(
            F.lit(name).alias("table_name"),
            F.lit(retention_days(name)).alias("retention_days"),
            F.lit(cutoff).alias("cutoff_date"),
            F.count_if(~is_retained).alias("expired_rows"),
            F.count_if(is_retained).alias("kept_rows"),
            F.min(F.when(is_retained, F.col(PARTITION_COLUMN))).alias("oldest_kept"),
        )

    return union_all(
        run_concurrently(target.spark, apply_table_retention, source.bronze_names())
    )

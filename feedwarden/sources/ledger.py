"""Track which bronze pages have been loaded into a table, so incremental jobs process only the remaining ones."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.joins import skew_safe_join, bloom_prefilter
from feedwarden.session import checkpoint
from feedwarden.sources.feeds import get_page_key_columns, with_digest
from feedwarden.sources.folders import path_exists
from feedwarden.sources.warehouse import Warehouse, filter_changed_partitions

# Stored in the table directory so ledger and table are replaced atomically. Readers skip names starting with "_".
LEDGER_PATH = "_ledger/pages"
_ENTRY_COLUMNS = ["fetched_at", "page_hash"]


class IncompleteInputError(ValueError):
    """Raised when a late page requires replaying all later pages, but some are missing from the input."""


def _with_page_hash(pages: DataFrame) -> DataFrame:
    return (
        with_digest(pages)
        .withColumn("page_hash", F.xxhash64(*get_page_key_columns(pages)))
        .drop("payload_digest")
    )


def build_ledger_entries(pages: DataFrame) -> DataFrame:
    """Return the exact fetch timestamp and hash of each distinct page."""
    return _with_page_hash(pages).select(*_ENTRY_COLUMNS).distinct()


@dataclass(frozen=True)
class Backlog:
    """The input ``pages``, the target table's ``ledger``, and the ledger ``entries`` for unprocessed pages."""

    pages: DataFrame
    """Input pages, limited to changed partitions unless a page arrived late."""
    ledger: DataFrame
    entries: DataFrame
    since_micros: int | None
    """Fetch time of the earliest unprocessed page in epoch microseconds, or ``None`` if the backlog is empty."""
    is_late: bool
    """Whether the ledger contains a page fetched at or after ``since_micros``."""

    @property
    def since(self) -> Column:
        return F.timestamp_micros(F.lit(self.since_micros).cast("bigint"))

    def new_pages(self) -> DataFrame:
        """Return the pages not yet loaded into the table."""
        recent = _with_page_hash(self.pages.filter(F.col("fetched_at") >= self.since))
        if self.is_late:
            recent = skew_safe_join(
                bloom_prefilter(recent, self.entries, _ENTRY_COLUMNS),
                self.entries,
                _ENTRY_COLUMNS,
                "left_semi",
            )
        return recent.drop("page_hash")

    def all_pages_since(self, since: Column) -> DataFrame:
        """Return the input pages fetched at or after ``since``.

        Raises ``IncompleteInputError`` if a page is late and the input is missing processed pages in that range.
        """
        recent = self.pages.filter(F.col("fetched_at") >= since)
        missing = self.ledger.filter(F.col("fetched_at") >= since).join(
            build_ledger_entries(recent), _ENTRY_COLUMNS, "left_anti"
        )
        if self.is_late and (count := missing.count()):
            raise IncompleteInputError(
                f"A page is late, and the input lacks {count} stored since its fetch"
            )
        return recent


def get_backlog(
    warehouse: Warehouse, name: str, pages: DataFrame, lineage: Mapping | None = None
) -> Backlog:
    """Find the ``pages`` not yet loaded into a table. Without a ledger, all pages are considered unprocessed.

    ``lineage`` identifies the source files (see ``Lake.origin``), and ``pages`` must be their full contents. When
    provided, partitions that are unchanged since the table was written are pruned.
    """
    candidates = pages
    ledger_path = f"{warehouse.location(name)}/{LEDGER_PATH}"
    ledger = build_ledger_entries(pages).limit(0)
    if path_exists(warehouse.spark, ledger_path):
        ledger = warehouse.spark.read.schema(ledger.schema).parquet(ledger_path)
        for source, fingerprints in (lineage or {}).get("sources", {}).items():
            candidates = filter_changed_partitions(
                pages,
                fingerprints,
                warehouse.notes(name).get("sources", {}).get(source, {}),
            )
    entries = checkpoint(
        build_ledger_entries(candidates).join(ledger, _ENTRY_COLUMNS, "left_anti")
    )
    min_fetched_at = F.min("fetched_at")
    high_watermark = ledger.agg(F.max("fetched_at")).scalar()
    since_micros, is_late = entries.agg(
        F.unix_micros(min_fetched_at), min_fetched_at <= high_watermark
    ).first()
    return Backlog(
        pages if is_late else candidates, ledger, entries, since_micros, bool(is_late)
    )

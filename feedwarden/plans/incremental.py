"""Incremental table updates that process new bronze pages instead of reparsing all of them.

Each table is stored with a ledger of its processed pages. Processing resumes at the oldest page missing from the
ledger: normally yesterday's, or earlier for late-arriving data. The result matches a full rebuild from every page
ever seen, so rows are retained after their source pages expire. If the input is insufficient to guarantee that, the
update raises ``IncompleteInputError`` and leaves the table unchanged.

Every update takes an optional ``origin`` (see ``Lake.origin``), which is stored with the table.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.times import as_utc
from feedwarden.operators import merge
from feedwarden.session import checkpoint, run_concurrently
from feedwarden.sources.folders import path_exists
from feedwarden.sources.ledger import (
    LEDGER_PATH,
    Backlog,
    get_backlog,
    build_ledger_entries,
)
from feedwarden.sources.warehouse import Warehouse
from feedwarden.tables import cves, history, repositories
from feedwarden.tables.lake import DAILY_RULES

HISTORY_TABLE = "packages_scd"

_MERGED_RULES = "merged"
_MAX_TIME_SENTINEL = 2**62
_OPEN, _SETTLED = "rows=open", "rows=settled"


def _find_unaffected_parts(
    parts: list[dict], backlog: Backlog
) -> tuple[list[dict], int | None]:
    """Return the settled parts unaffected by the backlog, and the timestamp from which rows must be rewritten."""
    if parts and not backlog.is_late:
        return parts, (
            _MAX_TIME_SENTINEL if backlog.since_micros is None else backlog.since_micros
        )
    unaffected_count = sum(part["since"] <= backlog.since_micros for part in parts[1:])
    return parts[:unaffected_count], (
        parts[unaffected_count]["since"] if unaffected_count else None
    )


def _write_in_parts(
    df: DataFrame,
    path: str,
    settled_at: str,
    parts: list[dict],
    since_micros: int | None,
) -> dict:
    """Write open rows and rows settled at or after ``since_micros``, and return the full table's layout metadata."""
    is_open = F.isnull(settled_at)
    if since_micros is not None:
        df = df.filter(
            is_open | (F.col(settled_at) >= F.timestamp_micros(F.lit(since_micros)))
        )
    labeled_df = df.withColumn("rows", F.when(is_open, "open").otherwise("settled"))
    labeled_df.write.partitionBy("rows").parquet(f"{path}/own")
    if not path_exists(df.sparkSession, f"{path}/own/{_OPEN}"):
        df.limit(0).write.parquet(f"{path}/own/{_OPEN}")
    relative_dir = f"{path.rpartition('/')[2]}/own"
    if path_exists(df.sparkSession, f"{path}/own/{_SETTLED}"):
        parts = [
            *parts,
            {"folder": f"{relative_dir}/{_SETTLED}", "since": since_micros},
        ]
    return {
        "settled": parts,
        "folders": [f"{relative_dir}/{_OPEN}", *(part["folder"] for part in parts)],
    }


def _update_table(
    warehouse: Warehouse,
    name: str,
    pages: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    apply_backlog: Callable[[DataFrame, Backlog], DataFrame],
    origin: Mapping | None,
    *,
    as_of: datetime | None = None,
    settled_at: str | None = None,
) -> DataFrame:
    """Write and return ``apply_backlog(existing_df, backlog)``, or ``build(pages)`` if a full build is required.

    The write is skipped if there are no new pages and ``origin`` and ``as_of`` are unchanged. A row is settled once
    its ``settled_at`` column is set. Only pages up to that timestamp can change it, so its files are reused instead
    of copied.
    """
    metadata = {
        "rules": DAILY_RULES,
        "as_of": as_of and as_utc(as_of).isoformat(),
        **(origin or {}),
    }
    previous_metadata = warehouse.notes(name)
    # Only the history table cannot be rebuilt, so it is updated incrementally even if it was created elsewhere.
    if previous_metadata.get("has_ledger") or (
        name == HISTORY_TABLE and warehouse.exists(name)
    ):
        is_current = metadata.items() <= previous_metadata.items()
        if is_current and origin:
            return warehouse.read(name)
        backlog = get_backlog(warehouse, name, pages, origin)
        if is_current and backlog.since_micros is None:
            return warehouse.read(name)
        df, ledger = apply_backlog(warehouse.read(name), backlog), backlog.ledger.union(
            backlog.entries
        )
        parts, since_micros = _find_unaffected_parts(
            previous_metadata.get("settled", []), backlog
        )
    else:
        df, ledger, parts, since_micros = (
            build(pages),
            build_ledger_entries(pages),
            [],
            None,
        )

    def write_version(path: str) -> dict:
        def write_rows() -> dict | None:
            if settled_at:
                return _write_in_parts(df, path, settled_at, parts, since_micros)
            return df.write.parquet(path, mode="append")

        write_tasks = write_rows, lambda: ledger.write.parquet(f"{path}/{LEDGER_PATH}")
        layout, _ = run_concurrently(warehouse.spark, lambda task: task(), write_tasks)
        return metadata | {"has_ledger": True} | (layout or {})

    warehouse.add_version(name, write_version)
    return warehouse.spark.read.schema(df.schema).parquet(*warehouse.folders(name))


def update_package_history(
    pages: DataFrame, warehouse: Warehouse, origin: Mapping | None = None
) -> DataFrame:
    """Create ``packages_scd`` or merge new pages into it. Closed versions are not rewritten."""
    return _update_table(
        warehouse,
        HISTORY_TABLE,
        pages,
        history.package_history,
        history.continued_history,
        origin,
        settled_at="valid_to",
    )


def update_repo_metrics(
    pages: DataFrame, warehouse: Warehouse, origin: Mapping | None = None
) -> DataFrame:
    """Add rows from new pages to ``repo_metrics``."""

    def apply_backlog(existing_df: DataFrame, backlog: Backlog) -> DataFrame:
        recent = backlog.all_pages_since(backlog.since)
        return repositories.extend_repo_metrics(
            existing_df, recent, backlog.since, pages
        )

    build = repositories.repo_metrics
    return _update_table(
        warehouse,
        "repo_metrics",
        pages,
        build,
        apply_backlog,
        origin,
        settled_at="snapshot_at",
    )


def update_cve_details(
    pages: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    origin: Mapping | None = None,
) -> DataFrame:
    """Upsert newly fetched CVEs into ``cve_details`` and recompute ``days_since_published`` for all rows."""

    def build(df: DataFrame) -> DataFrame:
        return cves.cve_details(df, as_of)

    def apply_backlog(existing_df: DataFrame, backlog: Backlog) -> DataFrame:
        refreshed_df = existing_df.withColumn(
            "days_since_published", cves.days_since_published(as_of)
        )
        return merge.upsert(
            refreshed_df,
            checkpoint(build(backlog.all_pages_since(backlog.since))),
            ["cve_id"],
        )

    return _update_table(
        warehouse, "cve_details", pages, build, apply_backlog, origin, as_of=as_of
    )


def update_issues(
    pages: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    origin: Mapping | None = None,
) -> DataFrame:
    """Replace the ``issues`` rows of refetched repositories and recompute ``days_open`` for all issues."""

    def build(df: DataFrame) -> DataFrame:
        return repositories.issues(df, as_of)

    def apply_backlog(existing_df: DataFrame, backlog: Backlog) -> DataFrame:
        recent = backlog.all_pages_since(backlog.since)
        retained_df = merge.without_keys(existing_df, recent, ["repo_name"]).withColumn(
            "days_open", repositories.days_open(as_of)
        )
        return retained_df.unionByName(build(recent))

    return _update_table(
        warehouse, "issues", pages, build, apply_backlog, origin, as_of=as_of
    )


def update_releases(
    pages: DataFrame, warehouse: Warehouse, origin: Mapping | None = None
) -> DataFrame:
    """Update ``releases``, replacing the rows of refetched repositories."""

    def apply_backlog(existing_df: DataFrame, backlog: Backlog) -> DataFrame:
        recent = backlog.all_pages_since(backlog.since)
        return merge.without_keys(existing_df, recent, ["repo_name"]).unionByName(
            repositories.releases(recent)
        )

    return _update_table(
        warehouse, "releases", pages, repositories.releases, apply_backlog, origin
    )


def _build_cves_with_ids(pages: DataFrame, as_of: datetime) -> DataFrame:
    return cves.cve_details(pages, as_of).dropna(subset="cve_id")


def merge_new_cves(
    new_pages: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    earlier_pages: DataFrame | None = None,
) -> DataFrame:
    """Upsert CVEs from pages the caller knows are new, and return the table with a ``merge_action`` per row.

    Unless ``cve_details`` is known to have one row per CVE (the refresh job's output does not), it is first rebuilt
    from ``earlier_pages``. Raises ``ValueError`` if an existing table needs rebuilding and they are not provided.
    """
    metadata = {"rules": _MERGED_RULES}
    incoming_df = checkpoint(_build_cves_with_ids(new_pages, as_of))
    if warehouse.notes("cve_details").get("rules") in (DAILY_RULES, _MERGED_RULES):
        existing_df = warehouse.read("cve_details")
    elif earlier_pages is not None:
        existing_df = warehouse.replace(
            "cve_details", _build_cves_with_ids(earlier_pages, as_of), metadata
        )
    elif warehouse.exists("cve_details"):
        raise ValueError(
            f"The cve_details table in {warehouse.root} was built by other rules; rebuild it first"
        )
    else:
        existing_df = incoming_df.limit(0)
    merged_df = warehouse.upsert("cve_details", incoming_df, ["cve_id"], metadata)
    return merged_df.join(
        merge.merge_actions(existing_df, incoming_df, ["cve_id"]), "cve_id"
    )

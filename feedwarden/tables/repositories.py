"""Silver tables for source repositories: counters, issues, releases, contributors and events."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.privacy import pseudonymize, redact_emails
from feedwarden.functions.text import array_contains_any, contains_any_term
from feedwarden.functions.times import days_between
from feedwarden.operators.joins import skew_safe_join, bloom_prefilter
from feedwarden.operators.ordering import with_previous
from feedwarden.operators.selection import first_row_per_key
from feedwarden.session import checkpoint, materialize
from feedwarden.sources import feeds
from feedwarden.sources.snapshots import (
    collect_min_timestamp,
    latest_fetch_per_repository,
)

# Labels (exact match) that identify security issues, and keywords that identify security releases.
SECURITY_LABELS = ("security", "vulnerability", "cve", "bug", "critical")
SECURITY_RELEASE_TERMS = ("security", "cve", "vulnerability")

_COUNTER_COLUMNS = ["repo_name", *feeds.REPOSITORY_COUNTERS, "primary_language"]
_SNAPSHOT_COLUMNS = ["snapshot_at", "snapshot_date"]
_SNAPSHOT_KEY = ["repo_name", "snapshot_at"]


def repo_snapshots(pages: DataFrame, quoted_numbers: bool = False) -> DataFrame:
    """Return one row per distinct page. ``repo_name`` comes from the payload and is null for malformed pages."""
    records = feeds.parse_repository_records(pages, quoted_numbers)
    deduplicated = first_row_per_key(
        records, feeds.get_page_key_columns(records), ["ingestion_date"]
    )
    column_mapping = {
        "full_name": "repo_name",
        "fetched_at": "snapshot_at",
        "ingestion_date": "snapshot_date",
    }
    return (
        deduplicated.drop("repo_name")
        .withColumnsRenamed(column_mapping)
        .select(
            *_COUNTER_COLUMNS,
            "repo_created_at",
            "last_push_at",
            *_SNAPSHOT_COLUMNS,
            "payload_digest",
        )
    )


def _find_duplicate_snapshot_keys(snapshots: DataFrame) -> DataFrame:
    """Return the ``(repo_name, snapshot_at)`` keys that occur more than once."""
    return (
        snapshots.groupBy(*_SNAPSHOT_KEY)
        .count()
        .filter(F.col("count") > 1)
        .select(*_SNAPSHOT_KEY)
    )


def repo_metrics(pages: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Build ``repo_metrics``: counters over time, with star and fork deltas (0 if there is no previous value).

    Ties on repository name and snapshot time are broken by the raw payload, which is joined back for tied rows only.
    ``earlier`` optionally supplies existing table rows that precede those parsed from ``pages``.
    """
    tracked_columns = ("stars", "forks")
    snapshots = materialize(repo_snapshots(pages), "snapshots")
    tied_snapshots = skew_safe_join(
        snapshots,
        _find_duplicate_snapshot_keys(snapshots),
        _SNAPSHOT_KEY,
        "left_semi",
        match_nulls=True,
    )
    payloads = bloom_prefilter(
        feeds.with_digest(pages.select("raw_data")), tied_snapshots, ["payload_digest"]
    ).distinct()
    metrics = skew_safe_join(snapshots, payloads, ["payload_digest"]).drop(
        "payload_digest"
    )
    if earlier is not None:
        metrics = metrics.unionByName(
            earlier.select(*_SNAPSHOT_KEY, *tracked_columns), allowMissingColumns=True
        )
    metrics = with_previous(
        metrics, ["repo_name"], ["snapshot_at", "raw_data"], tracked_columns
    )
    deltas = {
        f"{name}_delta": F.try_subtract(name, F.coalesce(f"previous.{name}", name))
        for name in tracked_columns
    }
    return metrics.withColumns(deltas).drop("raw_data", "previous")


def extend_repo_metrics(
    stored_metrics: DataFrame,
    recent_pages: DataFrame,
    since: Column,
    all_pages: DataFrame,
) -> DataFrame:
    """Retain stored rows before ``since`` and append metrics from ``recent_pages`` at or after that time.

    Deltas continue from each repository's latest retained row. Older ``all_pages`` are reparsed only if it is tied.
    """
    retained = stored_metrics.filter(F.col("snapshot_at") < since)
    recency_rank = F.rank().over(
        Window.partitionBy("repo_name").orderBy(F.desc("snapshot_at"))
    )
    latest_retained = checkpoint(
        retained.select(
            *_SNAPSHOT_KEY, "stars", "forks", recency_rank.alias("recency")
        ).filter("recency = 1")
    )
    tied_timestamps = _find_duplicate_snapshot_keys(latest_retained.distinct()).select(
        F.col("snapshot_at").alias("fetched_at")
    )
    if not tied_timestamps.isEmpty():
        older_pages = all_pages.filter(
            F.col("fetched_at").between(
                collect_min_timestamp(tied_timestamps, "fetched_at"), since
            )
        )
        recent_pages = recent_pages.union(
            bloom_prefilter(older_pages, tied_timestamps, ["fetched_at"])
        )
    return retained.unionByName(
        repo_metrics(recent_pages, latest_retained).filter(
            F.col("snapshot_at") >= since
        )
    )


def build_refresh_repo_metrics(pages: DataFrame) -> DataFrame:
    """Build ``repo_metrics`` for the refresh job: counters only, accepting quoted numbers."""
    return repo_snapshots(pages, quoted_numbers=True).select(
        *_COUNTER_COLUMNS, *_SNAPSHOT_COLUMNS
    )


def latest_counters_order() -> list[Column]:
    """Return the sort order for a repository's snapshots: newest first, with ties broken by highest counters."""
    return [
        F.desc(name)
        for name in (
            "snapshot_at",
            "stars",
            "forks",
            "open_issues",
            "watchers",
            "snapshot_date",
        )
    ]


def get_latest_counters(metrics: DataFrame) -> DataFrame:
    """Return the latest successfully parsed counters for each repository."""
    latest = first_row_per_key(
        metrics.dropna(subset="repo_name"), ["repo_name"], latest_counters_order()
    )
    return latest.select(
        "repo_name", "stars", "forks", "open_issues", "watchers", "snapshot_date"
    )


def is_open() -> Column:
    """Return whether an issue's state is exactly ``open``."""
    return F.col("state") == "open"


def has_security_label() -> Column:
    """Return whether an issue has any of the ``SECURITY_LABELS``; null if unparseable labels make this unknown."""
    return array_contains_any(F.col("labels"), SECURITY_LABELS)


def days_open(as_of: datetime) -> Column:
    """Return an issue's age in calendar days, or null if it is not open."""
    return F.when(is_open(), days_between(F.col("created_at"), as_of))


def issues(pages: DataFrame, as_of: datetime) -> DataFrame:
    """Build the ``issues`` table from each repository's latest fetch, including pull requests."""
    return feeds.parse_issue_records(
        latest_fetch_per_repository(pages), distinct=True
    ).select(
        "repo_name",
        "issue_id",
        "issue_number",
        "title",
        "state",
        "body",
        "author",
        "comment_count",
        "created_at",
        "updated_at",
        "closed_at",
        "labels",
        F.isnotnull("pull_request_url").alias("is_pull_request"),
        F.col("fetched_at").alias("_ingested_at"),
        has_security_label().alias("is_security_related"),
        days_between(F.col("created_at"), F.col("closed_at")).alias("days_to_close"),
        days_open(as_of).alias("days_open"),
    )


def issue_states(pages: DataFrame) -> DataFrame:
    """Return only the ``issues`` columns needed for counts, to avoid parsing and shuffling titles and bodies."""
    records = feeds.parse_issue_records(
        latest_fetch_per_repository(pages), ["state", "labels", "pull_request_url"]
    )
    is_pull_request = F.isnotnull("pull_request_url").alias("is_pull_request")
    return feeds.deduplicate_records(
        records, "state", "labels", is_pull_request
    ).select(
        "repo_name",
        "state",
        "labels",
        "is_pull_request",
        has_security_label().alias("is_security_related"),
    )


def mask_issues(issues_df: DataFrame, secret: str) -> DataFrame:
    """Mask PII in issues for wider sharing: pseudonymize authors using ``secret`` and redact email addresses."""
    return issues_df.select(
        "repo_name",
        "issue_id",
        pseudonymize(F.col("author"), secret).alias("author_key"),
        *(redact_emails(F.col(name)).alias(name) for name in ("title", "body")),
    )


def releases(pages: DataFrame) -> DataFrame:
    """Build the ``releases`` table from each repository's latest fetch, including drafts."""
    return feeds.parse_release_records(
        latest_fetch_per_repository(pages), distinct=True
    ).select(
        "repo_name",
        "release_id",
        "tag",
        "name",
        "release_notes",
        "is_draft",
        "is_prerelease",
        "author",
        "created_at",
        "published_at",
        F.col("fetched_at").alias("_ingested_at"),
        contains_any_term(F.col("release_notes"), SECURITY_RELEASE_TERMS).alias(
            "is_security_release"
        ),
    )


def contributors(pages: DataFrame) -> DataFrame:
    """Build the ``contributors`` table from each repository's latest fetch."""
    return feeds.parse_contributor_records(
        latest_fetch_per_repository(pages), distinct=True
    ).select(
        "repo_name",
        "login",
        "contributions",
        "list_position",
        F.col("fetched_at").alias("_ingested_at"),
    )


def repo_events(pages: DataFrame) -> DataFrame:
    """Build ``repo_events``: deduplicate events, keeping the first delivery of each and a delivery count."""
    records = feeds.parse_event_records(pages).dropna(subset="event_id")
    event_columns = ("repo_name", "event_type", "actor", "created_at")
    # A 64-bit hash is enough to distinguish deliveries with the same event id and fetch time.
    delivery_hash = F.xxhash64("payload_digest", "source", "list_position")
    deliveries = records.select(
        "event_id", "fetched_at", *event_columns, delivery_hash
    ).distinct()
    return (
        deliveries.groupBy("event_id")
        .agg(
            F.min(F.struct("fetched_at", *event_columns)).alias("first"),
            F.count("*").alias("deliveries"),
        )
        .select(
            "event_id",
            *(f"first.{name}" for name in event_columns),
            F.col("first.fetched_at").alias("_ingested_at"),
            "deliveries",
        )
    )

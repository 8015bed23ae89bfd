"""Jobs and reports for the repository tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwarden import defaults
from feedwarden.plans.publishing import has_releases
from feedwarden.reports import repositories as reports
from feedwarden.sources.warehouse import Warehouse
from feedwarden.tables import repositories
from feedwarden.tables.lake import REFRESH_ORIGIN, Lake

SECRET_SETTING = "spark.feedwarden.pseudonym.secret"


def silver_repo_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``repo_metrics`` with each repository's counters over time, including star and fork deltas."""
    lake = Lake(spark, data_dir)
    metrics = repositories.repo_metrics(lake.read("repository_raw"))
    return Warehouse(spark, output_dir).replace(
        "repo_metrics", metrics, lake.origin("repo_metrics")
    )


def refresh_repo_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``repo_metrics`` using the refresh job's logic, with leniently parsed counters and no deltas."""
    metrics = repositories.build_refresh_repo_metrics(
        Lake(spark, data_dir).read("repository_raw")
    )
    return Warehouse(spark, output_dir).replace("repo_metrics", metrics, REFRESH_ORIGIN)


def silver_issues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Overwrite ``issues`` with each repository's latest fetch, adding a security flag and age columns."""
    lake = Lake(spark, data_dir, as_of)
    issues = repositories.issues(lake.read("issues_raw"), as_of)
    return Warehouse(spark, output_dir).replace("issues", issues, lake.origin("issues"))


def silver_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``releases`` with each repository's latest fetch. If the feed is missing, log it and return no rows."""
    lake = Lake(spark, data_dir)
    output = Warehouse(spark, output_dir)
    releases = repositories.releases(lake.warehouse.read_or_empty("releases_raw"))
    return (
        output.replace("releases", releases, lake.origin("releases"))
        if has_releases(lake.warehouse)
        else releases
    )


def silver_contributors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``contributors`` with each repository's latest fetch."""
    lake = Lake(spark, data_dir)
    contributors = repositories.contributors(lake.read("contributors_raw"))
    return Warehouse(spark, output_dir).replace(
        "contributors", contributors, lake.origin("contributors")
    )


def silver_repo_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``repo_events`` with deduplicated events."""
    events = repositories.repo_events(Lake(spark, data_dir).read("repo_events_raw"))
    return Warehouse(spark, output_dir).replace("repo_events", events)


def mask_personal_data(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Return issues with authors pseudonymized and email addresses redacted.

    ``secret`` defaults to the session's ``spark.feedwarden.pseudonym.secret``. Raises ``ValueError`` if neither is set.
    """
    secret = secret or spark.conf.get(SECRET_SETTING, None)
    if not secret:
        raise ValueError(f"Pseudonyms need a secret: pass one, or set {SECRET_SETTING}")
    return repositories.mask_issues(Lake(spark, data_dir).issues(), secret)


def dash_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's latest star, fork, open issue and watcher counts."""
    return repositories.get_latest_counters(Lake(spark, data_dir).repo_counters())


def recent_repo_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's five most recent snapshots of star, fork, open issue and watcher counts."""
    return reports.recent_snapshots(Lake(spark, data_dir).repo_counters())


def dash_issue_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open issues, closed issues, pull requests and security issues."""
    return reports.issue_overview(Lake(spark, data_dir).issue_states())


def issues_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current issues by label."""
    return reports.issues_by_label(Lake(spark, data_dir).issue_states())


def issue_state_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues and pull requests by state, including how many are security-related."""
    return reports.issues_by_state(Lake(spark, data_dir).issue_states())


def issue_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, open, closed and security-tagged issue counts for each fetch."""
    return reports.issue_feed_profile(Lake(spark, data_dir).read("issues_raw"))


def recent_security_issues(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the ten most recent security issues."""
    return reports.recent_security_issues(Lake(spark, data_dir, as_of).issues())


def filter_issues(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    any_label: Sequence[str] = (),
    all_labels: Sequence[str] = (),
) -> DataFrame:
    """Return each repository's issues matching all criteria, in pages of 100. Defaults to security and open issues."""
    filters = {
        "security_any": reports.build_issue_filter(
            any_label=reports.SECURITY_SEARCH_LABELS
        ),
        "security_all": reports.build_issue_filter(
            all_labels=reports.SECURITY_SEARCH_LABELS
        ),
        "open": reports.build_issue_filter(state="open"),
    }
    if state or any_label or all_labels:
        filters = {
            "given": reports.build_issue_filter(
                state=state, any_label=any_label, all_labels=all_labels
            )
        }
    return reports.filter_issues(Lake(spark, data_dir).issues(), filters)


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's five most active contributors."""
    return reports.top_contributors(Lake(spark, data_dir).contributors())


def approx_active_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of active accounts by repository and month, with totals over both."""
    return reports.estimate_active_actors(Lake(spark, data_dir).read("repo_events_raw"))

"""Jobs and reports for the CVE table."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden import defaults
from feedwarden.functions.times import as_timestamp_column
from feedwarden.plans.incremental import merge_new_cves
from feedwarden.reports import cves as reports
from feedwarden.sources.warehouse import Warehouse
from feedwarden.tables import cves
from feedwarden.tables.lake import REFRESH_ORIGIN, Lake


def silver_cve_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
) -> DataFrame:
    """Overwrite ``cve_details`` with the most recently fetched record for each CVE."""
    lake = Lake(spark, data_dir, as_of)
    output = Warehouse(spark, output_dir)
    return output.replace(
        "cve_details",
        cves.cve_details(lake.read("cve_raw"), as_of),
        lake.origin("cve_details"),
    )


def refresh_cve_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``cve_details`` using the refresh job's logic, with one row per CVE per fetch."""
    details = cves.build_refresh_cve_details(Lake(spark, data_dir).read("cve_raw"))
    return Warehouse(spark, output_dir).replace("cve_details", details, REFRESH_ORIGIN)


def cve_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.AS_OF,
    since: datetime = defaults.NEW_CVES_SINCE,
) -> DataFrame:
    """Upsert CVEs fetched at or after ``since`` into ``cve_details``, initializing it from earlier fetches if needed."""
    pages = Lake(spark, data_dir).read("cve_raw")
    output = Warehouse(spark, output_dir)
    is_new = F.col("fetched_at") >= as_timestamp_column(since)
    merged = merge_new_cves(
        pages.filter(is_new), output, as_of, earlier_pages=pages.filter(~is_new)
    )
    return merged.select(
        "cve_id",
        "status",
        "last_modified",
        "cvss_score",
        "severity",
        "_ingested_at",
        "merge_action",
    )


def dash_cve_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CVEs by severity."""
    return reports.severity_counts(Lake(spark, data_dir).cve_details())


def dash_top_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scored CVEs."""
    return reports.top_scored(Lake(spark, data_dir).cve_details())


def cve_severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize CVEs by severity: count, mean and maximum score, relevant count and publication date range."""
    return reports.severity_summary(Lake(spark, data_dir).cve_details())


def top_severe_cves(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the top ten high or critical severity CVEs by CVSS score, with their age."""
    return reports.top_severe(Lake(spark, data_dir, as_of).cve_details())


def top_relevant_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten CVEs related to agents, language models or code, by CVSS score."""
    return reports.top_relevant(Lake(spark, data_dir).cve_details())


def cve_feed_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each fetch of recent CVEs by the severity label reported in the feed."""
    return reports.feed_severity(Lake(spark, data_dir).read("cve_raw"))


def cve_response_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first three CVEs in each stored response."""
    return reports.preview_responses(Lake(spark, data_dir).read("cve_raw"))


def cve_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, score and severity of each CVE revision, flagging score increases."""
    return reports.revision_history(Lake(spark, data_dir).read("cve_raw"))


def _build_saved_searches(as_of: datetime) -> dict[str, Column]:
    return {
        "keywords": reports.build_search_filter(keywords=defaults.WATCHED_KEYWORDS),
        "recent": reports.build_search_filter(
            published_from=as_of - timedelta(days=7), published_to=as_of
        ),
        "high_llm": reports.build_search_filter(
            keywords=["llm"],
            severity="HIGH",
            published_from=as_of - timedelta(days=30),
            published_to=as_of,
        ),
        "by_id": reports.build_search_filter(ids=defaults.WATCHED_CVES),
    }


def search_cves(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = defaults.AS_OF,
    keywords: Sequence[str] = (),
    ids: Sequence[str] = (),
    severity: str | None = None,
    published_from: datetime | None = None,
    published_to: datetime | None = None,
) -> DataFrame:
    """Return CVEs matching all given criteria, in pages of 100. Run the saved searches if no criteria are given."""
    searches = _build_saved_searches(as_of)
    if any((keywords, ids, severity, published_from, published_to)):
        date_range = {"published_from": published_from, "published_to": published_to}
        searches = {
            "given": reports.build_search_filter(
                keywords=keywords, ids=ids, severity=severity, **date_range
            )
        }
    return reports.search(Lake(spark, data_dir).cve_details(), searches)

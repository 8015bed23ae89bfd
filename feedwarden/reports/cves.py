"""CVE reports and search."""

import operator
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.risk import triggered_rule_names
from feedwarden.functions.text import contains_any_term, preview
from feedwarden.functions.times import as_timestamp_column
from feedwarden.operators.ordering import paginate
from feedwarden.operators.selection import top_k_rows
from feedwarden.sources.feeds import parse_cve_records, deduplicate_records
from feedwarden.sources.landing import RECENT_CVES_SOURCE
from feedwarden.tables.cves import classify_cves

_TOP_CVE_COLUMNS = ("row_rank", "cve_id", "cvss_score", "severity")


def _highest_scored(cves: DataFrame, k: int) -> DataFrame:
    return top_k_rows(cves, [F.desc("cvss_score"), F.asc_nulls_last("cve_id")], k)


def top_scored(cves: DataFrame, k: int = 10) -> DataFrame:
    """The highest-scored CVEs."""
    return _highest_scored(cves.dropna(subset="cvss_score"), k).select(
        *_TOP_CVE_COLUMNS, preview("description", 80)
    )


def top_severe(cves: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` high or critical CVEs by CVSS score, with days since publication."""
    top_cves = _highest_scored(
        cves.filter(F.col("severity").isin("HIGH", "CRITICAL")), k
    )
    return top_cves.select(
        *_TOP_CVE_COLUMNS, "days_since_published", preview("description", 100)
    )


def top_relevant(cves: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-scoring CVEs related to agents, language models or code."""
    return _highest_scored(cves.filter("is_relevant"), k).select(
        *_TOP_CVE_COLUMNS, preview("description", 150)
    )


def severity_summary(cves: DataFrame) -> DataFrame:
    """Summarize CVE counts, CVSS scores and publication dates per severity, highest mean score first."""
    # Average as decimals, since floating-point error could round a mean of exactly 7.25 in either direction.
    mean_score = F.round(
        F.avg(F.col("cvss_score").try_cast("decimal(28, 10)")), 1
    ).cast("double")
    summary = cves.groupBy("severity").agg(
        F.count("*").alias("cve_count"),
        mean_score.alias("avg_cvss"),
        F.max("cvss_score").alias("max_cvss"),
        F.count_if("is_relevant").alias("relevant_count"),
        F.min("published_date").alias("earliest"),
        F.max("published_date").alias("latest"),
    )
    return summary.orderBy(F.desc("avg_cvss"), "severity")


def severity_counts(cves: DataFrame) -> DataFrame:
    """Count CVEs per non-null severity, most frequent first."""
    counts = (
        cves.dropna(subset="severity")
        .groupBy("severity")
        .agg(F.count("*").alias("cve_count"))
    )
    return counts.orderBy(F.desc("cve_count"), "severity")


def feed_severity(pages: DataFrame) -> DataFrame:
    """Count recent CVEs per fetch by the feed's own CVSS 3.1 severity, which is never derived from a score."""
    records = parse_cve_records(
        pages.filter(F.col("source") == RECENT_CVES_SOURCE)
    ).filter("has_v3")
    severity = F.coalesce("v3_severity", F.lit("UNKNOWN")).alias("severity")
    return (
        deduplicate_records(records, severity)
        .groupBy("fetched_at", "severity")
        .agg(F.count("*").alias("cve_count"))
    )


def preview_responses(pages: DataFrame, k: int = 3) -> DataFrame:
    """Return the first ``k`` CVEs of each response, formatted for logging."""
    score = F.col("v3_score")
    previews = deduplicate_records(
        parse_cve_records(pages).filter(F.col("list_position") < k),
        F.coalesce("cve_id", F.lit("Unknown")).alias("cve_id"),
        F.when(score.isNull(), "N/A")
        .otherwise(F.format_string("%.1f", score))
        .alias("score_text"),
        F.coalesce("v3_severity", F.lit("N/A")).alias("severity"),
        preview(F.coalesce("description", F.lit("No description")), 100),
    )
    return previews.select(
        "source",
        "fetched_at",
        "list_position",
        "cve_id",
        "score_text",
        "severity",
        "description_preview",
    )


def revision_history(pages: DataFrame) -> DataFrame:
    """Return each CVE's revisions numbered by ``last_modified``, with the previous score and severity.

    The latest fetch of each revision is kept. Partial aggregation deduplicates refetches within each task first,
    so a CVE's window partition holds one row per revision.
    """
    value_columns = ("status", "cvss_score", "severity")
    dedup_order = (
        (-F.unix_micros("fetched_at")).alias("age"),
        "source",
        "payload_digest",
        "list_position",
    )
    revisions = (
        classify_cves(
            parse_cve_records(pages).dropna(subset=["cve_id", "last_modified"])
        )
        .groupBy("cve_id", "last_modified")
        .agg(
            F.min("fetched_at").alias("first_seen_at"),
            F.min(F.struct(*dedup_order, *value_columns)).alias("record"),
        )
    )
    revision_window = Window.partitionBy("cve_id").orderBy("last_modified")
    preceding_window = revision_window.rowsBetween(Window.unboundedPreceding, -1)
    return revisions.select(
        *(
            "cve_id",
            F.row_number().over(revision_window).alias("revision_no"),
            "last_modified",
            "first_seen_at",
        ),
        *(f"record.{name}" for name in value_columns),
        F.last("record.cvss_score", ignorenulls=True)
        .over(preceding_window)
        .alias("previous_score"),
        F.lag("record.severity").over(revision_window).alias("previous_severity"),
    ).withColumn(
        "score_raised",
        F.coalesce(F.col("cvss_score") > F.col("previous_score"), F.lit(False)),
    )


def build_search_filter(
    *,
    keywords: Sequence[str] = (),
    ids: Sequence[str] = (),
    severity: str | None = None,
    published_from: datetime | None = None,
    published_to: datetime | None = None,
) -> Column:
    """Build a predicate requiring all given criteria. Lists match on any entry, and time bounds are inclusive."""
    criteria = [F.isnotnull("cve_id")]
    if keywords:
        criteria.append(contains_any_term(F.col("description"), keywords))
    if ids:
        criteria.append(F.col("cve_id").isin(*ids))
    if severity:
        criteria.append(F.col("severity") == severity)
    if published_from:
        criteria.append(F.col("published_date") >= as_timestamp_column(published_from))
    if published_to:
        criteria.append(F.col("published_date") <= as_timestamp_column(published_to))
    return reduce(operator.and_, criteria)


def search(
    cves: DataFrame, searches: Mapping[str, Column], page_size: int = 100
) -> DataFrame:
    """Run named searches in a single scan and paginate the results of each by CVE ID."""
    matches = cves.select(
        F.explode(triggered_rule_names(searches)).alias("search_name"),
        "cve_id",
        "severity",
        "published_date",
    )
    paginated = paginate(matches, ["search_name"], ["cve_id"], page_size)
    return paginated.select(
        "search_name", "cve_id", "row_rank", "page_no", "severity", "published_date"
    )

"""Builds the ``cve_details`` table for the daily job and the lightweight refresh job."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.cvss import severity
from feedwarden.functions.text import contains_any_term
from feedwarden.functions.times import days_between
from feedwarden.operators.selection import first_row_per_key
from feedwarden.sources.feeds import parse_cve_records

# Keywords that flag a CVE as relevant to agents and coding tools. Matched as substrings, not whole words.
RELEVANT_TERMS = ("agent", "llm", "ai", "code")
REFRESH_RELEVANT_TERMS = ("agent", "llm")

SHARED_COLUMNS = (
    "cve_id",
    "description",
    "status",
    "published_date",
    "last_modified",
    "cvss_score",
    "severity",
    "cvss_v3_vector",
)
# Sort columns that ``get_latest_records`` requires in addition to ``last_modified``.
PROVENANCE_COLUMNS = ["fetched_at", "source", "payload_digest", "list_position"]


def classify_cves(
    records: DataFrame, terms: Sequence[str] = RELEVANT_TERMS
) -> DataFrame:
    """Add ``cvss_score`` (CVSS v3.1, falling back to v2), ``severity`` and ``is_relevant``."""
    score = F.coalesce("v3_score", "v2_score")
    return records.withColumns(
        {
            "cvss_score": score,
            "severity": severity(F.col("v3_severity"), score),
            "is_relevant": contains_any_term(F.col("description"), terms),
        }
    )


def get_latest_records(
    records: DataFrame, key_columns: Sequence[str] = ("cve_id",)
) -> DataFrame:
    """Return the most recently fetched record per key, which may not be the CVE's latest revision."""
    order_by = [
        F.desc("fetched_at"),
        F.desc("last_modified"),
        "source",
        "payload_digest",
        "list_position",
    ]
    return first_row_per_key(records, key_columns, order_by)


def days_since_published(as_of: datetime) -> Column:
    """Return a CVE's age in calendar days."""
    return days_between(F.col("published_date"), as_of)


def cve_details(pages: DataFrame, as_of: datetime) -> DataFrame:
    """Build one row per CVE. Records with a null id collapse into one row, which the quality checks report."""
    return classify_cves(get_latest_records(parse_cve_records(pages))).select(
        *SHARED_COLUMNS,
        "reference_urls",
        "is_relevant",
        days_since_published(as_of).alias("days_since_published"),
        F.col("fetched_at").alias("_ingested_at"),
    )


def build_refresh_cve_details(pages: DataFrame) -> DataFrame:
    """Build one row per CVE and fetch, using the feed's CVSS v3.1 score and severity unchanged."""
    records = parse_cve_records(pages).dropna(subset="cve_id")
    return (
        records.withColumnsRenamed(
            {"v3_score": "cvss_score", "v3_severity": "severity"}
        )
        .select(
            *SHARED_COLUMNS,
            contains_any_term(F.col("description"), REFRESH_RELEVANT_TERMS).alias(
                "is_relevant"
            ),
            F.col("fetched_at").alias("_ingested_at"),
        )
        .distinct()
    )

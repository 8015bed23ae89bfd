"""Column expressions for extracting CVE descriptions, severity and referenced CVE ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW", "UNKNOWN")


def localized_text(entries: Column, language: str = "en") -> Column:
    """Return the value of the first ``{lang, value}`` entry matching ``language``, or null if none matches."""
    return F.get(F.filter(entries, lambda entry: entry["lang"] == language), 0)["value"]


def severity(label: Column, score: Column) -> Column:
    """Return the feed's severity label, falling back to the score's CVSS rating and then to ``UNKNOWN``."""
    rating = (
        F.when(score >= 9, "CRITICAL")
        .when(score >= 7, "HIGH")
        .when(score >= 4, "MEDIUM")
        .when(score > 0, "LOW")
    )
    return F.coalesce(label, rating, F.lit("UNKNOWN"))


def mentioned_cves(text: Column) -> Column:
    """Extract the distinct CVE ids from the text, normalized to uppercase."""
    ids = F.regexp_extract_all(text, F.lit(r"(?i)CVE-[0-9]{4}-[0-9]{4,}"), 0)
    return F.array_distinct(F.transform(ids, lambda cve_id: F.upper(cve_id)))

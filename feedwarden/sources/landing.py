"""Convert landed API responses to bronze pages.

Fetchers save every attempt, including failures and retries. A *fetch* is the set of responses that share
``FETCH_KEY``. This module selects one usable response per page and assigns a single timestamp to each fetch.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwarden.functions.payloads import entry_count, is_json, record_count
from feedwarden.functions.times import utc_date
from feedwarden.operators.joins import skew_safe_join
from feedwarden.operators.selection import first_row_per_key
from feedwarden.operators.sizing import broadcast_if_small
from feedwarden.sources.schemas import (
    ENVELOPE,
    REPOSITORY_ENVELOPE,
    RESPONSE,
    to_schema_ddl,
)
from feedwarden.sources.warehouse import Warehouse

FETCH_KEY = ("fetch_id", "source", "endpoint")

REGISTRY_SOURCE = "registry"
CVE_SOURCE_PREFIX = "vuln_api_"
CVE_LOOKUP_PREFIX = "vuln_api_cve_"
RECENT_CVES_SOURCE = "vuln_api_recent"
# Maps each repository table to its source.
REPOSITORY_SOURCES = {
    "repository_raw": "repo_api_repository",
    "issues_raw": "repo_api_issues",
    "releases_raw": "repo_api_releases",
    "contributors_raw": "repo_api_contributors",
}


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses from JSON Lines files, failing on any malformed record."""
    return spark.read.schema(to_schema_ddl(RESPONSE)).json(
        folder, mode="FAILFAST", lineSep="\n"
    )


def read_landed_responses(source: Warehouse) -> DataFrame:
    """Read the ``api_responses`` table, falling back to the JSON files in the ``landing`` subdirectory."""
    if source.exists("api_responses"):
        return source.read("api_responses")
    return read_landed_files(source.spark, f"{source.root}/landing")


def succeeded() -> Column:
    """Return a predicate for responses with a non-error HTTP status."""
    return F.col("status_code") < 400


def is_usable() -> Column:
    """Return a predicate for successful responses with a valid JSON body."""
    return succeeded() & is_json(F.col("body"))


def rate_limit_remaining() -> Column:
    """Parse the first ``x-ratelimit-remaining`` header as an integer, or return null if missing or invalid."""
    headers = F.filter(
        "headers", lambda header: F.lower(header["name"]) == "x-ratelimit-remaining"
    )
    value = F.get(headers, 0)["value"]
    return F.when(value.rlike(r"^[0-9]{1,9}\z"), value).cast("int")


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Keep successful responses and replace their headers with ``rate_limit_remaining``."""
    return (
        responses.filter(succeeded())
        .withColumn("rate_limit_remaining", rate_limit_remaining())
        .drop("headers")
    )


def to_bronze_pages(
    responses: DataFrame, records_field: str | None = None
) -> DataFrame:
    """Add the repository name, ingestion date and record count, and rename ``body`` to ``raw_data``."""
    derived_columns = {
        "repo_name": F.nullif(
            F.regexp_extract("endpoint", r"^/repos/([^/]+/[^/]+)", 1), F.lit("")
        ),
        "ingestion_date": utc_date(F.col("fetched_at")).cast("string"),
        "record_count": record_count(F.col("body"), records_field),
    }
    return responses.withColumns(derived_columns).withColumnRenamed("body", "raw_data")


def chosen_pages(responses: DataFrame, records_field: str | None = None) -> DataFrame:
    """Select the latest usable response for each page and convert it with ``to_bronze_pages``.

    Every page gets the timestamp of its fetch's first attempt, so that the pages form one snapshot.
    """
    latest_first = [F.desc("fetched_at"), F.desc("body"), "status_code"]
    latest = first_row_per_key(
        responses.filter(is_usable()), [*FETCH_KEY, "page_no"], latest_first
    ).drop("fetched_at")
    start_times = responses.groupBy(*FETCH_KEY).agg(
        F.min("fetched_at").alias("fetched_at")
    )
    return to_bronze_pages(
        skew_safe_join(latest, broadcast_if_small(start_times), FETCH_KEY, "inner"),
        records_field,
    )


def filter_complete_listings(
    pages: DataFrame, per_page: int = 100, max_pages: int = 5
) -> DataFrame:
    """Keep each fetch's pages through the first partial page or ``max_pages``, dropping fetches with missing pages.

    An incomplete listing would be mistaken for a full snapshot, so the previous fetch should remain the latest.
    """
    page_no = F.col("page_no")
    fetch_window = Window.partitionBy(*FETCH_KEY)
    first_partial_page = F.min(F.when(F.col("record_count") < per_page, page_no)).over(
        fetch_window
    )
    return (
        pages.filter(page_no.between(1, max_pages))
        .withColumn("_last_page", F.coalesce(first_partial_page, F.lit(max_pages)))
        .filter(page_no <= F.col("_last_page"))
        .withColumn("_pages_found", F.count("*").over(fetch_window))
        .filter(F.col("_pages_found") == F.col("_last_page"))
        .drop("_last_page", "_pages_found")
    )


def extract_repository_pages(responses: DataFrame) -> DataFrame:
    """Extract the pages of the four repository feeds, identified by ``source``. Empty lists are dropped."""
    repo_df = responses.filter(F.col("source").isin(*REPOSITORY_SOURCES.values()))
    is_issues = F.col("source") == REPOSITORY_SOURCES["issues_raw"]
    pages = chosen_pages(repo_df.filter(~is_issues)).union(
        filter_complete_listings(chosen_pages(repo_df.filter(is_issues)))
    )
    return pages.filter(F.isnotnull("repo_name") & (F.col("record_count") > 0)).select(
        *REPOSITORY_ENVELOPE
    )


def cve_pages(responses: DataFrame) -> DataFrame:
    """Extract CVE pages. Empty searches are dropped; empty lookups are kept because they show the ID is unknown."""
    pages = chosen_pages(
        responses.filter(F.col("source").startswith(CVE_SOURCE_PREFIX)),
        "vulnerabilities",
    )
    cve_count = entry_count(F.col("raw_data"), "vulnerabilities")
    return pages.filter(
        F.col("source").startswith(CVE_LOOKUP_PREFIX) | (cve_count > 0)
    ).select(*ENVELOPE)


def extract_registry_pages(responses: DataFrame) -> DataFrame:
    """Extract all usable registry pages, including empty pages and those from incomplete fetches."""
    return chosen_pages(responses.filter(F.col("source") == REGISTRY_SOURCE)).select(
        *ENVELOPE
    )

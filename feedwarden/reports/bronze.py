"""Ingestion volume and fetch reliability reports for the bronze layer."""

from collections.abc import Mapping
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.times import utc_hour
from feedwarden.operators.joins import union_with_label, union_all
from feedwarden.operators.selection import top_k_per_key
from feedwarden.sources import landing


def _volume_aggregates() -> list[Column]:
    return [
        F.count("*").alias("responses"),
        F.coalesce(F.sum("record_count"), F.lit(0)).alias("records"),
    ]


def summarize_ingestion(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count stored responses and their reported records per table and source. Table totals have a null source."""

    def append_total_row(source_counts: DataFrame) -> DataFrame:
        totals = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("responses", "records")
        )
        return union_all([source_counts, source_counts.agg(*totals)])

    counts = {
        name: append_total_row(pages.groupBy("source").agg(*_volume_aggregates()))
        for name, pages in tables.items()
    }
    return union_with_label(counts, "table_name")


def recent_fetches(tables: Mapping[str, DataFrame], k: int = 5) -> DataFrame:
    """Return the latest ``k`` fetches per table, with response and record counts."""
    pages = union_with_label(tables, "table_name").withColumn(
        "hour", utc_hour(F.col("fetched_at"))
    )
    # The latest k fetches fall within the latest k non-empty hours, so only those hours need to be aggregated.
    hours = top_k_per_key(
        pages.select("table_name", "hour").distinct(),
        ["table_name"],
        [F.desc("hour")],
        k,
    )
    recent_pages = pages.join(F.broadcast(hours), ["table_name", "hour"])
    repo_name = (
        F.col("repo_name")
        if "repo_name" in pages.columns
        else F.lit(None).cast("string").alias("repo_name")
    )
    fetches = recent_pages.groupBy("table_name", repo_name, "source", "fetched_at").agg(
        *_volume_aggregates()
    )
    latest_fetches = top_k_per_key(
        fetches, ["table_name"], [F.desc("fetched_at"), "source", "repo_name"], k
    )
    return latest_fetches.select(
        "table_name",
        "row_rank",
        "repo_name",
        "source",
        "fetched_at",
        "responses",
        "records",
    )


def _aggregate_page_outcomes(responses: DataFrame) -> DataFrame:
    """Aggregate attempt counts, outcomes and the minimum remaining rate limit per requested page."""
    attempts = responses.select(
        *landing.FETCH_KEY,
        "page_no",
        "fetched_at",
        "status_code",
        landing.is_usable().alias("is_usable"),
        landing.rate_limit_remaining().alias("remaining"),
    ).distinct()
    return attempts.groupBy(*landing.FETCH_KEY, "page_no").agg(
        F.count("*").alias("attempts"),
        F.count_if(~F.col("is_usable")).alias("failed_attempts"),
        F.count_if(F.col("status_code") == HTTPStatus.TOO_MANY_REQUESTS.value).alias(
            "throttled_attempts"
        ),
        F.bool_or("is_usable").alias("arrived"),
        F.min("remaining").alias("remaining"),
    )


def fetch_reliability(responses: DataFrame) -> DataFrame:
    """Count failed and throttled requests, pages recovered by a retry, and lost pages per feed."""
    is_lookup = F.col("source").startswith(landing.CVE_LOOKUP_PREFIX)
    feed = F.when(is_lookup, landing.CVE_LOOKUP_PREFIX.rstrip("_")).otherwise(
        F.col("source")
    )
    return (
        _aggregate_page_outcomes(responses)
        .groupBy(feed.alias("feed"))
        .agg(
            F.count("*").alias("pages"),
            *(
                F.sum(name).alias(name)
                for name in ("attempts", "failed_attempts", "throttled_attempts")
            ),
            F.count_if(F.col("arrived") & (F.col("failed_attempts") > 0)).alias(
                "recovered_pages"
            ),
            F.count_if(~F.col("arrived")).alias("lost_pages"),
            F.min("remaining").alias("lowest_rate_limit_remaining"),
        )
    )


def incomplete_fetches(responses: DataFrame) -> DataFrame:
    """Find fetches to retry: those missing a usable response for any page up to the last one requested."""
    fetches = _aggregate_page_outcomes(responses.filter(F.col("page_no") >= 1)).groupBy(
        *landing.FETCH_KEY
    )
    page_counts = fetches.agg(
        F.max("page_no").alias("last_page"),
        (F.max("page_no") - F.count_if("arrived")).alias("missing_pages"),
    )
    return page_counts.filter(F.col("missing_pages") > 0)

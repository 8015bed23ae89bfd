"""Select snapshots from a bronze table, where a *page* is one row and a fetch's pages share ``fetched_at``.

The timestamp filter is pushed down to the Parquet scan, so other fetches' payloads are not read.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.times import as_utc, as_timestamp_column, utc_date
from feedwarden.operators.joins import skew_safe_join, bloom_prefilter
from feedwarden.operators.sizing import broadcast_if_small

RETENTION_DAYS = 365
RETENTION_DAYS_OVERRIDES = {"repo_events_raw": 90}


def latest_fetch_time(pages: DataFrame) -> Column:
    """Return the latest fetch timestamp as a scalar subquery."""
    return pages.agg(F.max("fetched_at")).scalar()


def collect_min_timestamp(df: DataFrame, column: str) -> Column:
    """Eagerly compute a column's minimum timestamp and return it as a literal, or null for empty input."""
    micros = df.agg(F.unix_micros(F.min(column))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def latest_snapshot(pages: DataFrame) -> DataFrame:
    """Return all pages of the latest fetch."""
    return pages.filter(F.col("fetched_at") == latest_fetch_time(pages))


def latest_snapshot_days(pages: DataFrame) -> DataFrame:
    """Prune partitions before the latest fetch's first ingestion date, so their payloads are never read."""
    ingestion_date = F.col("ingestion_date")
    start_date = latest_snapshot(pages).agg(F.min(ingestion_date)).first()[0]
    return pages.filter(ingestion_date.isNull() | (ingestion_date >= F.lit(start_date)))


def earlier_snapshots(pages: DataFrame) -> DataFrame:
    """Return all pages from before the latest fetch."""
    return pages.filter(F.col("fetched_at") < latest_fetch_time(pages))


def _filter_fetched_as_of(pages: DataFrame, as_of: datetime) -> DataFrame:
    return pages.filter(F.col("fetched_at") <= as_timestamp_column(as_of))


def snapshot_as_of(pages: DataFrame, as_of: datetime) -> DataFrame:
    """Return the pages of the latest fetch at or before ``as_of``, or no rows if there is none."""
    return latest_snapshot(_filter_fetched_as_of(pages, as_of))


def snapshot_number_as_of(pages: DataFrame, as_of: datetime) -> Column:
    """Return the zero-based number of the latest snapshot at or before ``as_of``, as a scalar subquery."""
    return (
        _filter_fetched_as_of(pages, as_of)
        .agg((F.count_distinct("fetched_at") - 1).cast("int"))
        .scalar()
    )


def snapshot_by_number(pages: DataFrame, snapshot_number: int) -> DataFrame:
    """Return the pages of the snapshot with this zero-based number, or no rows if it does not exist."""
    fetch_time_df = (
        pages.select("fetched_at")
        .distinct()
        .orderBy("fetched_at")
        .offset(snapshot_number)
        .limit(1)
    )
    return pages.filter(F.col("fetched_at") == fetch_time_df.scalar())


def last_snapshot_per_day(pages: DataFrame) -> DataFrame:
    """Return the pages of each UTC day's last fetch."""
    daily_latest = pages.groupBy(utc_date(F.col("fetched_at"))).agg(
        F.max("fetched_at").alias("fetched_at")
    )
    return skew_safe_join(
        pages,
        broadcast_if_small(daily_latest.select("fetched_at")),
        ["fetched_at"],
        "left_semi",
    )


def latest_fetch_per_repository(pages: DataFrame) -> DataFrame:
    """Return the pages of each repository's latest fetch, even if they are empty or malformed.

    Payloads of earlier fetches are filtered out before any shuffle, regardless of the number of repositories.
    """
    join_keys = ["repo_name", "fetched_at"]
    latest_fetches = (
        pages.dropna(subset=join_keys)
        .groupBy("repo_name")
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
    recent = pages.filter(
        F.col("fetched_at") >= latest_fetches.agg(F.min("fetched_at")).scalar()
    )
    return skew_safe_join(
        bloom_prefilter(recent, latest_fetches, join_keys),
        latest_fetches,
        join_keys,
        "left_semi",
    )


def retention_days(table: str) -> int:
    """Return a bronze table's retention period in days."""
    return RETENTION_DAYS_OVERRIDES.get(table, RETENTION_DAYS)


def retention_cutoff(table: str, as_of: datetime) -> date:
    """Return the earliest date within a bronze table's retention period."""
    return as_utc(as_of).date() - timedelta(days=retention_days(table))

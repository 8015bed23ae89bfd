"""The current package table and the risk tables derived from it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.risk import (
    Rules,
    download_rate,
    pattern_rules,
    triggered_rule_names,
)
from feedwarden.functions.times import days_between, as_timestamp_column
from feedwarden.operators.joins import skew_safe_join
from feedwarden.operators.selection import first_row_per_key
from feedwarden.sources.feeds import parse_package_records
from feedwarden.sources.snapshots import latest_snapshot

PACKAGE_COLUMNS = (
    "package_id",
    "name",
    "description",
    "version",
    "publisher_id",
    "publisher_name",
    "is_verified",
    "downloads",
    "stars",
    "license",
    "repository_url",
    "keywords",
    "risk_flags",
    "risk_score",
    "is_suspicious",
    "created_at",
    "updated_at",
    "_ingested_at",
)
RISK_SCORE_COLUMNS = (
    "package_id",
    "name",
    "description",
    "publisher_name",
    "is_verified",
    "downloads",
    "stars",
    "risk_flags",
    "risk_score",
    "is_suspicious",
    "created_at",
    "updated_at",
    "days_since_creation",
    "downloads_per_day",
    "has_history_changes",
    "scored_at",
)


def record_hash() -> Column:
    """Return the MD5 hash of the package attributes tracked for SCD Type 2 change detection."""
    empty_string = F.lit("")
    return F.md5(
        F.concat_ws(
            "||",
            F.coalesce("description", empty_string),
            F.coalesce("publisher_id", empty_string),
            F.col("is_verified").cast("string"),
            F.coalesce("version", empty_string),
        )
    )


def deduplication_order() -> list[Column]:
    """Return the sort order for deduplicating records with the same id within a snapshot.

    Payload digest and list position break ties, so the result is deterministic across jobs and task retries.
    """
    return [
        F.desc("updated_at"),
        F.desc("downloads"),
        F.col("payload_digest"),
        F.col("list_position"),
    ]


def best_records(records: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate to one record per package and snapshot."""
    return first_row_per_key(
        records.dropna(subset="package_id"),
        ["package_id", "fetched_at"],
        deduplication_order(),
    )


def get_current_records(pages: DataFrame) -> DataFrame:
    """Return all records in the latest snapshot, including those with null or duplicate ids."""
    return parse_package_records(latest_snapshot(pages), distinct=True)


def get_deduplicated_current_records(pages: DataFrame) -> DataFrame:
    """Return one record per non-null id in the latest snapshot."""
    return best_records(parse_package_records(latest_snapshot(pages)))


def score_risk(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``risk_flags`` (triggered rules), ``risk_score`` (their count) and ``is_suspicious`` (score above 0)."""
    score = F.size("risk_flags")
    flagged = df.withColumn("risk_flags", triggered_rule_names(rules))
    return flagged.withColumns({"risk_score": score, "is_suspicious": score > 0})


def flag_suspicious_patterns(
    df: DataFrame,
    as_of: datetime,
    name_column: str = "name",
    description_column: str = "description",
    downloads_column: str = "downloads",
    created_at_column: str = "created_at",
) -> DataFrame:
    """Add ``risk_flags`` and ``risk_score`` to any package table, using the given input column names."""
    rules = pattern_rules(
        as_of,
        F.col(name_column),
        F.col(description_column),
        F.col(downloads_column),
        F.col(created_at_column),
    )
    return df.withColumn("risk_flags", triggered_rule_names(rules)).withColumn(
        "risk_score", F.size("risk_flags")
    )


def packages(pages: DataFrame, rules: Rules) -> DataFrame:
    """Build ``packages`` by scoring the latest snapshot. Invalid keys are retained for the quality checks to report."""
    scored = score_risk(get_current_records(pages), rules)
    return scored.withColumnRenamed("fetched_at", "_ingested_at").select(
        *PACKAGE_COLUMNS
    )


def risk_scores(
    current_packages: DataFrame, as_of: datetime, history: DataFrame | None = None
) -> DataFrame:
    """Build ``package_risk_scores``: each package's risk, age, download rate and whether it has ever changed."""
    if history is None:
        enriched = current_packages.withColumn("has_history_changes", F.lit(False))
    else:
        # A package has changed if and only if it has a closed SCD2 version.
        change_counts = (
            history.filter(~F.col("is_current"))
            .groupBy("package_id")
            .agg(F.count("*").alias("changes"))
        )
        enriched = skew_safe_join(
            current_packages, change_counts, ["package_id"]
        ).withColumn("has_history_changes", F.isnotnull("changes"))
    age_days = days_between(F.col("created_at"), as_of)
    return enriched.withColumns(
        {
            "days_since_creation": age_days,
            "downloads_per_day": download_rate(F.col("downloads"), age_days),
            "scored_at": as_timestamp_column(as_of),
        }
    ).select(*RISK_SCORE_COLUMNS)

"""Package registry and risk reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.risk import daily_rules
from feedwarden.functions.text import preview
from feedwarden.functions.times import utc_date
from feedwarden.operators.selection import top_k_rows
from feedwarden.sources.feeds import deduplicate_records, parse_package_records
from feedwarden.tables.packages import score_risk
from feedwarden.tables.reviews import VERDICTS, get_latest_decisions


def _identity_order() -> list[Column]:
    return [F.asc_nulls_last("package_id"), F.asc_nulls_last("name")]


def _risk_and_downloads_order() -> list[Column]:
    return [F.desc("risk_score"), F.desc("downloads"), *_identity_order()]


def top_review_priorities(queue: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` queued packages by risk score, breaking ties by most downloads."""
    flags_text = F.array_join("risk_flags", ", ").alias("flags_text")
    top_packages = top_k_rows(queue, _risk_and_downloads_order(), k)
    return top_packages.select(
        "row_rank", "package_id", "name", "risk_score", "downloads", flags_text
    )


def top_threats(queue: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` queued packages by risk score, then ID, so daily download changes do not reorder them."""
    top_packages = top_k_rows(
        queue, [F.desc("risk_score"), *_identity_order(), F.desc("downloads")], k
    )
    return top_packages.select(
        "row_rank", "package_id", "name", "risk_flags", "downloads", "risk_score"
    )


def top_risk_packages(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` packages with a positive risk score, including their download rate and age."""
    top_packages = top_k_rows(
        scores.filter(F.col("risk_score") > 0), _risk_and_downloads_order(), k
    )
    return top_packages.select(
        "row_rank",
        "package_id",
        "name",
        "risk_score",
        "risk_flags",
        "downloads",
        "downloads_per_day",
        "is_verified",
        "days_since_creation",
    )


def risk_distribution(packages: DataFrame) -> DataFrame:
    """Count packages per risk score, lowest score first."""
    counts = (
        packages.groupBy("risk_score")
        .agg(F.count("*").alias("packages"))
        .orderBy("risk_score")
    )
    return counts.select(
        "risk_score",
        F.format_string("Risk Score %d", "risk_score").alias("risk_level"),
        "packages",
    )


def risk_profile(packages: DataFrame) -> DataFrame:
    """Return a single row with suspicious and verified package counts and the mean and maximum risk score."""
    return packages.agg(
        F.count("*").alias("total_packages"),
        F.count_if("is_suspicious").alias("suspicious_packages"),
        F.try_divide(F.count_if("is_suspicious"), F.count("*")).alias(
            "suspicious_share"
        ),
        F.count_if("is_verified").alias("verified_packages"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
    )


def upstream_flagged(pages: DataFrame) -> DataFrame:
    """Return the packages in ``pages`` that the upstream registry flagged as suspicious."""
    return (
        parse_package_records(pages, distinct=True)
        .filter("source_flagged")
        .select(
            "package_id",
            "name",
            preview("description", 60),
            "downloads",
            utc_date(F.col("created_at")).alias("created_date"),
            "is_verified",
        )
    )


def feed_profile(pages: DataFrame) -> DataFrame:
    """Summarize package counts, verified and registry-flagged shares, and total downloads per snapshot."""
    total_count = F.count("*")
    verified_count = F.count_if("is_verified")
    flagged_count = F.count_if("source_flagged")
    columns = ["is_verified", "source_flagged", "downloads"]
    records = deduplicate_records(parse_package_records(pages, columns), *columns)
    return records.groupBy(F.col("fetched_at").alias("snapshot_at")).agg(
        total_count.alias("total_packages"),
        verified_count.alias("verified_packages"),
        flagged_count.alias("flagged_packages"),
        (verified_count / total_count).alias("verified_share"),
        (flagged_count / total_count).alias("flagged_share"),
        F.coalesce(F.sum("downloads"), F.lit(0)).alias("total_downloads"),
    )


def download_percentiles(
    pages: DataFrame, ranks: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate download percentiles per snapshot, with a relative rank error of at most ``1 / accuracy``."""
    records = deduplicate_records(
        parse_package_records(pages, ["downloads"]).dropna(subset="downloads"),
        "downloads",
    )
    percentiles = records.groupBy(F.col("fetched_at").alias("snapshot_at")).agg(
        F.count("*").alias("value_count"),
        F.percentile_approx(
            "downloads", [rank / 100 for rank in ranks], accuracy
        ).alias("values"),
    )
    by_rank = F.explode(F.map_from_arrays(F.lit(list(ranks)), "values")).alias(
        "percentile_rank", "approx_downloads"
    )
    return percentiles.select("*", by_rank).select(
        "snapshot_at", "percentile_rank", "value_count", "approx_downloads"
    )


def score_historical_snapshot(snapshot: DataFrame, snapshot_no: Column) -> DataFrame:
    """Score a snapshot's packages as of its fetch time and label them with ``snapshot_no``."""
    scored = score_risk(
        parse_package_records(snapshot, distinct=True), daily_rules(F.col("fetched_at"))
    )
    return scored.select(
        snapshot_no.alias("snapshot_no"),
        F.col("fetched_at").alias("snapshot_at"),
        "package_id",
        "name",
        "version",
        "publisher_id",
        "downloads",
        "risk_score",
    )


def flag_precision(observations: DataFrame, reviews: DataFrame) -> DataFrame:
    """For each risk flag, count packages ever flagged, those flagged at their latest verdict, and those then blocked.

    Each verdict is matched to the package's latest observation at or before the review. Later changes are ignored.
    """
    verdicts = get_latest_decisions(reviews, VERDICTS).select(
        "package_id", "review_status", "reviewed_at"
    )
    pre_review_seen_at = F.when(
        F.col("seen_at") <= F.col("reviewed_at"), F.col("seen_at")
    )
    flags = (
        observations.join(verdicts, "package_id", "left")
        .groupBy("package_id", "review_status")
        .agg(
            F.array_distinct(F.flatten(F.collect_set("risk_flags"))).alias("ever"),
            F.max_by("risk_flags", pre_review_seen_at).alias("when_judged"),
        )
        .withColumn("risk_flag", F.explode("ever"))
    )
    flagged_at_review = F.array_contains("when_judged", F.col("risk_flag"))
    reviewed_count = F.count_if(flagged_at_review)
    blocked_count = F.count_if(
        flagged_at_review & (F.col("review_status") == "BLOCKED")
    )
    return flags.groupBy("risk_flag").agg(
        F.count("*").alias("flagged_packages"),
        reviewed_count.alias("judged_packages"),
        blocked_count.alias("blocked_packages"),
        F.try_divide(blocked_count, reviewed_count).alias("blocked_share"),
    )

"""The review queue of suspicious packages and the analyst decisions applied to it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.risk import daily_rules
from feedwarden.functions.times import as_timestamp_column
from feedwarden.operators.joins import union_all
from feedwarden.operators.merge import update_matched
from feedwarden.operators.selection import first_row_per_key
from feedwarden.tables.history import sightings, extract_tracked_records
from feedwarden.tables.packages import get_deduplicated_current_records, score_risk

REVIEW_STATUSES = ("PENDING", "REVIEWED", "CLEARED", "BLOCKED")
VERDICTS = ("CLEARED", "BLOCKED")

QUEUE_COLUMNS = (
    "package_id",
    "name",
    "description",
    "publisher_name",
    "is_verified",
    "downloads",
    "risk_score",
    "risk_flags",
    "days_since_creation",
    "downloads_per_day",
    "created_at",
)
_DECISION_COLUMNS = ("review_status", "reviewer_notes")


def _build_pending_queue(
    scored: DataFrame, columns: Sequence[str], as_of: datetime
) -> DataFrame:
    return scored.filter("is_suspicious").select(
        *columns,
        F.lit("PENDING").alias("review_status"),
        F.lit(None).cast("string").alias("reviewer_notes"),
        as_timestamp_column(as_of).alias("flagged_at"),
    )


def review_queue(scores: DataFrame, as_of: datetime) -> DataFrame:
    """Build ``suspicious_packages``: every flagged package with status ``PENDING``, ignoring prior reviews."""
    return _build_pending_queue(scores, QUEUE_COLUMNS, as_of)


def filter_decisions(
    reviews: DataFrame, statuses: Sequence[str] = REVIEW_STATUSES
) -> DataFrame:
    """Return reviews with a package id and one of ``statuses``, trimming and uppercasing the hand-entered status."""
    normalized = reviews.dropna(subset="package_id").withColumn(
        "review_status", F.upper(F.trim("review_status"))
    )
    return normalized.filter(F.col("review_status").isin(*statuses))


def get_latest_decisions(
    reviews: DataFrame, statuses: Sequence[str] = REVIEW_STATUSES
) -> DataFrame:
    """Return each package's latest review with one of ``statuses``. A null ``reviewed_at`` sorts as oldest."""
    return first_row_per_key(
        filter_decisions(reviews, statuses),
        ["package_id"],
        [F.desc("reviewed_at"), F.desc("review_id")],
    )


def with_decisions(queue: DataFrame, reviews: DataFrame) -> DataFrame:
    """Update the queue with the status and notes of each package's latest review. Unmatched rows are unchanged."""
    latest_decisions = get_latest_decisions(reviews).select(
        "package_id", *_DECISION_COLUMNS
    )
    assignments = {name: F.col(f"incoming.{name}") for name in _DECISION_COLUMNS}
    return update_matched(queue, latest_decisions, ["package_id"], assignments)


def carry_forward_queue(
    pages: DataFrame,
    reviews: DataFrame,
    as_of: datetime,
    previous_queue: DataFrame | None = None,
) -> DataFrame:
    """Return one row per suspicious package, with its latest decision and the time it was first flagged.

    ``previous_queue`` supplies decisions and timestamps that may no longer be in the review log or bronze table.
    """
    flagged = sightings(extract_tracked_records(pages)).filter(F.col("risk_score") > 0)
    flagged = flagged.select("package_id", F.col("seen_at").alias("flagged_at"))
    if previous_queue is not None:
        flagged = flagged.union(previous_queue.select("package_id", "flagged_at"))
        reviews = union_all(
            [reviews, previous_queue.select("package_id", *_DECISION_COLUMNS)]
        )
    first_flagged = flagged.groupBy("package_id").agg(
        F.min("flagged_at").alias("flagged_at")
    )

    scored = score_risk(get_deduplicated_current_records(pages), daily_rules(as_of))
    queue = with_decisions(
        _build_pending_queue(scored, ["package_id", "name", "risk_score"], as_of),
        reviews,
    )
    return update_matched(
        queue,
        first_flagged,
        ["package_id"],
        {"flagged_at": F.col("incoming.flagged_at")},
    )

"""The ``packages_scd`` table: SCD Type 2 history of each package's description, publisher, verification and version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.functions.risk import RULE_INPUTS, daily_rules, triggered_rule_names
from feedwarden.functions.times import TimestampLike, as_timestamp_column
from feedwarden.operators import scd2
from feedwarden.operators.selection import first_row_per_key
from feedwarden.session import checkpoint
from feedwarden.sources.feeds import parse_package_records
from feedwarden.sources.ledger import Backlog, IncompleteInputError
from feedwarden.sources.snapshots import earlier_snapshots, collect_min_timestamp
from feedwarden.tables.packages import (
    deduplication_order,
    best_records,
    get_deduplicated_current_records,
    record_hash,
    score_risk,
)

KEY = "package_id"
VERSION_COLUMNS = (
    "package_id",
    "name",
    "description",
    "version",
    "publisher_id",
    "publisher_name",
    "is_verified",
    "downloads",
    "risk_flags",
    "risk_score",
)
_RECORD_COLUMNS = (
    KEY,
    "version",
    "publisher_id",
    "publisher_name",
    "updated_at",
    *RULE_INPUTS,
)
_SCORING_COLUMNS = tuple(name for name in RULE_INPUTS if name not in VERSION_COLUMNS)


def extract_tracked_records(pages: DataFrame) -> DataFrame:
    """Return registry records with a non-null id, with the columns needed for history tracking and risk scoring."""
    return parse_package_records(pages, _RECORD_COLUMNS).dropna(subset=KEY)


def sightings(records: DataFrame) -> DataFrame:
    """Return one observation per package and snapshot, with risk scored as of the snapshot time."""
    scored = score_risk(best_records(records), daily_rules(F.col("fetched_at")))
    return scored.select(
        *VERSION_COLUMNS,
        record_hash().alias("record_hash"),
        F.col("fetched_at").alias("seen_at"),
    )


def _build_unscored_observations(records: DataFrame) -> DataFrame:
    """Build observations, deferring scoring to ``_score_new_versions`` because most do not create a new version."""
    null_risk_columns = {
        "risk_flags": F.lit(None).cast("array<string>"),
        "risk_score": F.lit(None).cast("int"),
    }
    metadata_columns = (
        record_hash().alias("record_hash"),
        F.col("fetched_at").alias("seen_at"),
        F.lit(True).alias("_unscored"),
    )
    return (
        best_records(records)
        .withColumns(null_risk_columns)
        .select(*VERSION_COLUMNS, *_SCORING_COLUMNS, *metadata_columns)
    )


def _score_new_versions(versions: DataFrame) -> DataFrame:
    """Score each new version as of its ``valid_from``. Existing versions keep their scores."""
    is_new = F.col("_unscored")
    flags = triggered_rule_names(daily_rules(F.col("valid_from")))
    return (
        versions.withColumn(
            "risk_flags", F.when(is_new, flags).otherwise(F.col("risk_flags"))
        )
        .withColumn(
            "risk_score",
            F.when(is_new, F.size("risk_flags")).otherwise(F.col("risk_score")),
        )
        .drop("_unscored", *_SCORING_COLUMNS)
    )


def _merge_and_score(history: DataFrame, records: DataFrame) -> DataFrame:
    return _score_new_versions(
        scd2.merge_history(history, _build_unscored_observations(records), KEY)
    )


def package_history(pages: DataFrame) -> DataFrame:
    """Build the full history from all snapshots in a single pass instead of one merge per snapshot."""
    return _score_new_versions(
        scd2.build_history(
            _build_unscored_observations(extract_tracked_records(pages)), KEY
        )
    )


def replay_since(
    history: DataFrame, records: DataFrame, since: TimestampLike
) -> DataFrame:
    """Roll back an existing history to ``since``, then merge all records fetched at or after that time."""
    recent_records = records.filter(F.col("fetched_at") >= as_timestamp_column(since))
    return scd2.merge_history(
        scd2.rollback_history(history, since), sightings(recent_records), KEY
    )


def continued_history(history: DataFrame, pending: Backlog) -> DataFrame:
    """Incrementally merge unprocessed pages into an existing history.

    Only packages with late-arriving records (fetched at or before their last-seen time) are rolled back and replayed.
    Raises ``IncompleteInputError`` if a page required for the replay is missing from the input.
    """
    records = extract_tracked_records(pending.new_pages())
    last_seen = history.filter("is_current").select(KEY, "_updated_at")
    if last_seen.filter(F.col("_updated_at") >= pending.since).isEmpty():
        return _merge_and_score(history, records)

    records = checkpoint(records)
    earliest_fetches = records.groupBy(KEY).agg(F.min("fetched_at").alias("fetched_at"))
    late_packages = checkpoint(
        earliest_fetches.join(last_seen, KEY).filter(
            F.col("fetched_at") <= F.col("_updated_at")
        )
    )
    if late_packages.isEmpty():
        return _merge_and_score(history, records)

    since = collect_min_timestamp(late_packages, "fetched_at")
    affected_history = history.join(late_packages, KEY, "left_semi")
    replay_records = checkpoint(
        extract_tracked_records(pending.all_pages_since(since)).join(
            late_packages, KEY, "left_semi"
        )
    )
    # An imported history has no ledger, but its version timestamps identify some of the snapshots already processed.
    known_observations = affected_history.select(
        KEY, F.explode(F.array("valid_from", "_updated_at")).alias("fetched_at")
    )
    if (
        missing_count := known_observations.filter(F.col("fetched_at") >= since)
        .subtract(replay_records.select(KEY, "fetched_at"))
        .count()
    ):
        raise IncompleteInputError(
            f"A page is late, and the input lacks {missing_count} sightings stored since its fetch"
        )
    rolled_back_history = history.join(late_packages, KEY, "left_anti").unionByName(
        scd2.rollback_history(affected_history, since)
    )
    return _merge_and_score(rolled_back_history, records.unionByName(replay_records))


def classify_latest_changes(pages: DataFrame) -> DataFrame:
    """Classify how each package in the latest snapshot differs from its most recent record in earlier snapshots."""
    previous_records = first_row_per_key(
        extract_tracked_records(earlier_snapshots(pages)),
        [KEY],
        [F.desc("fetched_at"), *deduplication_order()],
    )
    hash_columns = {"record_hash": record_hash()}
    return scd2.classify_changes(
        previous_records.withColumns(hash_columns),
        get_deduplicated_current_records(pages).withColumns(hash_columns),
        KEY,
    )

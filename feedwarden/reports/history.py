"""Reports on the SCD Type 2 package history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwarden.functions.payloads import is_json_array
from feedwarden.operators import scd2
from feedwarden.operators.selection import top_k_rows
from feedwarden.session import checkpoint
from feedwarden.sources.snapshots import latest_snapshot, latest_fetch_time
from feedwarden.tables.history import KEY, VERSION_COLUMNS
from feedwarden.tables.reviews import filter_decisions, get_latest_decisions

_ID_FIELD_PATTERN = r'"id"\s*:\s*"(?:[^"\\]++|\\.)*+"'


def change_counts(observations: DataFrame) -> DataFrame:
    """Count new, changed and unchanged packages per snapshot."""
    changes = scd2.classify_observations(observations, KEY)
    return changes.groupBy(F.col("seen_at").alias("snapshot_at"), "change_type").agg(
        F.count("*").alias("packages")
    )


def current_versions(history: DataFrame) -> DataFrame:
    """Return the current version of every package, including delisted packages."""
    return history.filter("is_current").select(
        "package_id",
        "name",
        "version",
        "publisher_id",
        "is_verified",
        "downloads",
        "risk_score",
        "valid_from",
        "_updated_at",
    )


def state_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each package that was valid at ``as_of``."""
    return scd2.get_versions_as_of(history, as_of).select(
        "package_id",
        "name",
        "description",
        "version",
        "publisher_id",
        "is_verified",
        "risk_score",
        "valid_from",
        "valid_to",
    )


def _version_no() -> Column:
    return (
        F.row_number()
        .over(Window.partitionBy(KEY).orderBy("valid_from"))
        .alias("version_no")
    )


def get_package_versions(
    history: DataFrame, package_id: str, as_of: datetime
) -> DataFrame:
    """Return a package's versions, numbered oldest first. ``in_force`` flags the version valid at ``as_of``."""
    return history.filter(F.col(KEY) == package_id).select(
        *(
            KEY,
            _version_no(),
            *VERSION_COLUMNS[1:],
            "valid_from",
            "valid_to",
            "is_current",
        ),
        scd2.in_force(as_of).alias("in_force"),
    )


def audit_trail(history: DataFrame, packages: DataFrame) -> DataFrame:
    """Return all versions of the given packages, numbered oldest first."""
    versions = history.join(packages.select(KEY).distinct(), KEY, "left_semi")
    return versions.select(
        KEY,
        _version_no(),
        "name",
        "description",
        "version",
        "publisher_id",
        "is_verified",
        "valid_from",
        "valid_to",
    )


def blocked_audit_trail(history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the ``audit_trail`` of every package that was ever blocked, even if it was cleared later."""
    return audit_trail(history, filter_decisions(reviews, ["BLOCKED"]))


def state_at_review(history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join each review to the package version valid at review time, and flag whether it has changed since."""
    reviewed_versions = scd2.join_version_as_of(reviews, history, KEY, at="reviewed_at")
    return reviewed_versions.select(
        "review_id",
        "package_id",
        "reviewed_at",
        "version",
        "publisher_id",
        "risk_score",
        "valid_from",
        (~F.col("is_current")).alias("changed_since"),
    )


def stats(history: DataFrame) -> DataFrame:
    """Return a single row with counts of total, current and historical versions, and of distinct packages."""
    return history.agg(
        F.count("*").alias("total_records"),
        F.count_if("is_current").alias("current_records"),
        F.count_if(~F.col("is_current")).alias("historical_records"),
        F.count_distinct(KEY).alias("unique_packages"),
    )


def most_changed(history: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` changed packages by version count, grouped by package ID and name."""
    counts = (
        history.groupBy(KEY, "name")
        .agg(F.count("*").alias("version_count"))
        .filter(F.col("version_count") > 1)
    )
    top_packages = top_k_rows(
        counts, [F.desc("version_count"), KEY, F.asc_nulls_last("name")], k
    )
    return top_packages.select("row_rank", KEY, "name", "version_count")


def diff_history(history: DataFrame, before: datetime, after: datetime) -> DataFrame:
    """Classify packages as added, changed or unchanged between two timestamps. Reverted edits count as unchanged."""
    state = F.struct("record_hash", "version", "publisher_id")
    states = (
        history.filter(scd2.in_force(before) | scd2.in_force(after))
        .groupBy(KEY)
        .agg(
            *(
                F.max(F.when(scd2.in_force(as_of), state)).alias(name)
                for name, as_of in (("old", before), ("new", after))
            )
        )
    )
    old_hash = F.col("old.record_hash")
    new_hash = F.col("new.record_hash")
    diff_type = (
        F.when(old_hash.isNull(), "ADDED")
        .when(old_hash != new_hash, "CHANGED")
        .otherwise("UNCHANGED")
    )
    return states.dropna(subset="new").select(
        KEY,
        diff_type.alias("diff_type"),
        F.col("old.version").alias("version_before"),
        F.col("new.version").alias("version_after"),
        F.col("old.publisher_id").alias("publisher_before"),
        F.col("new.publisher_id").alias("publisher_after"),
    )


def find_delisted_packages(history: DataFrame, pages: DataFrame) -> DataFrame:
    """Find packages missing from the latest snapshot. The history table never closes their versions.

    IDs found in the raw text of a malformed page are not reported as delisted. Such a page may have contained
    other IDs that cannot be recovered, so ``is_certain`` is true only if the snapshot has no malformed pages.
    """
    malformed = latest_snapshot(pages).filter(~is_json_array(F.col("raw_data")))
    id_matches = checkpoint(
        malformed.select(
            F.regexp_extract_all("raw_data", F.lit(_ID_FIELD_PATTERN), 0).alias(
                "fields"
            )
        )
    )
    recovered_ids = id_matches.select(F.explode("fields").alias("field")).select(
        F.get_json_object(F.concat(F.lit("{"), "field", F.lit("}")), "$.id").alias(KEY)
    )
    candidates = history.filter(
        F.col("is_current") & (F.col("_updated_at") < latest_fetch_time(pages))
    )
    return candidates.join(recovered_ids, KEY, "left_anti").select(
        *(KEY, "name", "publisher_id", "risk_score"),
        F.col("_updated_at").alias("last_seen_at"),
        id_matches.agg(F.count("*") == 0).scalar().alias("is_certain"),
    )


def stale_clearances(history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find packages that need re-review because they changed after their latest review cleared them."""
    cleared = get_latest_decisions(reviews).filter(F.col("review_status") == "CLEARED")
    cleared_at = F.col("reviewed_at")
    valid_at_review = scd2.in_force(cleared_at)
    publisher = F.coalesce("publisher_id", F.lit(""))
    return (
        history.join(cleared.select(KEY, "reviewed_at"), KEY)
        .groupBy(KEY, cleared_at.alias("cleared_at"))
        .agg(
            F.count_if(F.col("valid_from") > cleared_at).alias("changes_since"),
            F.max(F.when(valid_at_review, F.col("version"))).alias("cleared_version"),
            F.max_by("version", "valid_from").alias("current_version"),
            (
                F.max(F.when(valid_at_review, publisher))
                != F.max_by(publisher, "valid_from")
            ).alias("publisher_changed"),
        )
        # publisher_changed is null when the review predates the package's first version.
        .filter((F.col("changes_since") > 0) & F.isnotnull("publisher_changed"))
    )

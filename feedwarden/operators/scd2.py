"""Slowly changing dimension (SCD) Type 2 history: one row per entity version, valid over ``[valid_from, valid_to)``.

History is built from *observations*: at most one row per key and ``seen_at``, with a ``record_hash`` of the
tracked columns. Untracked columns keep the values they had when the version was opened. A key's window therefore
holds at most one row per snapshot, and any number of snapshots can be applied in a single shuffle.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedwarden.functions.times import TimestampLike, as_timestamp_column
from feedwarden.operators.joins import skew_safe_join


def _as_open_versions(observations: DataFrame) -> DataFrame:
    return observations.withColumns(
        {"valid_from": F.col("seen_at"), "_updated_at": F.col("seen_at")}
    ).drop("seen_at")


def _unbounded_key_window(key: str) -> WindowSpec:
    """Return an unbounded window per key, ordered like the other windows so that they share a single sort."""
    window = Window.partitionBy(key).orderBy("valid_from")
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _collapse_unchanged_versions(candidates: DataFrame, key: str) -> DataFrame:
    """Deduplicate consecutive versions with the same hash, and close each remaining one when the next starts."""
    window = Window.partitionBy(key).orderBy("valid_from")
    return (
        candidates.withColumns(
            {
                "_opens": ~F.lag("record_hash")
                .over(window)
                .eqNullSafe(F.col("record_hash")),
                "_last_seen": F.max("_updated_at").over(_unbounded_key_window(key)),
            }
        )
        .filter("_opens")
        .drop("_opens", "_updated_at")
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .withColumns(
            {
                "is_current": F.isnull("valid_to"),
                "_updated_at": F.coalesce("valid_to", "_last_seen"),
            }
        )
        .drop("_last_seen")
    )


def build_history(observations: DataFrame, key: str) -> DataFrame:
    """Build the initial history. ``_updated_at`` is when a version closed or, if current, was last observed."""
    return _collapse_unchanged_versions(_as_open_versions(observations), key)


def merge_history(history: DataFrame, observations: DataFrame, key: str) -> DataFrame:
    """Merge new observations: version changed keys, insert new keys, and refresh ``_updated_at`` on unchanged keys.

    Keys with no observation stay current, and closed versions pass through without a shuffle. An observation no
    newer than its key's latest is treated as already applied, which makes reruns idempotent. To ingest
    late-arriving data, call ``rollback_history`` first.
    """
    current = (
        history.filter("is_current")
        .drop("valid_to", "is_current")
        .withColumn("_stored", F.col("_updated_at"))
    )
    candidates = (
        current.unionByName(_as_open_versions(observations), allowMissingColumns=True)
        .withColumn("_applied", F.max("_stored").over(_unbounded_key_window(key)))
        .filter(
            F.isnotnull("_stored")
            | F.isnull("_applied")
            | (F.col("valid_from") > F.col("_applied"))
        )
        .drop("_stored", "_applied")
    )
    return history.filter(~F.col("is_current")).unionByName(
        _collapse_unchanged_versions(candidates, key), allowMissingColumns=True
    )


def rollback_history(history: DataFrame, cutoff: TimestampLike) -> DataFrame:
    """Roll back all observations at or after ``cutoff``, so they can be replayed along with late-arriving data."""
    cutoff = as_timestamp_column(cutoff)
    valid_to = F.when(F.col("valid_to") < cutoff, F.col("valid_to"))
    last_seen = F.when(F.col("_updated_at") < cutoff, F.col("_updated_at")).otherwise(
        F.col("valid_from")
    )
    return history.filter(F.col("valid_from") < cutoff).withColumns(
        {
            "valid_to": valid_to,
            "is_current": valid_to.isNull(),
            "_updated_at": last_seen,
        }
    )


def _with_change_type(hashes: DataFrame) -> DataFrame:
    old_hash = F.col("old_hash")
    new_hash = F.col("new_hash")
    return hashes.withColumn(
        "change_type",
        F.when(old_hash.isNull(), "INSERT")
        .when(old_hash != new_hash, "UPDATE")
        .otherwise("NO_CHANGE"),
    )


def classify_changes(current: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """Classify each snapshot key as ``INSERT``, ``UPDATE`` or ``NO_CHANGE`` relative to the current versions."""
    old_hashes = current.select(key, F.col("record_hash").alias("old_hash"))
    new_hashes = snapshot.select(key, F.col("record_hash").alias("new_hash"))
    return _with_change_type(
        new_hashes.join(old_hashes, key, "left").select(key, "old_hash", "new_hash")
    )


def classify_observations(observations: DataFrame, key: str) -> DataFrame:
    """Classify each observation against its key's previous one, like ``classify_changes`` across all snapshots."""
    old_hash = F.lag("record_hash").over(Window.partitionBy(key).orderBy("seen_at"))
    return _with_change_type(
        observations.select(
            key,
            "seen_at",
            old_hash.alias("old_hash"),
            F.col("record_hash").alias("new_hash"),
        )
    )


def in_force(at: TimestampLike) -> Column:
    """Return whether a version was valid at time ``at``. ``valid_from`` is inclusive and ``valid_to`` is exclusive."""
    at = as_timestamp_column(at)
    return (F.col("valid_from") <= at) & (
        F.isnull("valid_to") | (F.col("valid_to") > at)
    )


def get_versions_as_of(history: DataFrame, at: TimestampLike) -> DataFrame:
    """Return the version of each key that was valid at time ``at``."""
    return history.filter(in_force(at))


def join_version_as_of(
    df: DataFrame, history: DataFrame, key: str, at: str
) -> DataFrame:
    """Left join each row to its key's version as of the timestamp in column ``at``; unmatched rows get nulls."""
    return skew_safe_join(df, history, [key], where=in_force(F.col(at)))

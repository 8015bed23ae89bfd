"""SQL ``MERGE`` semantics implemented as DataFrame operations that work with any table format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.joins import skew_safe_join


class DuplicateKeyError(ValueError):
    """Raised when incoming rows contain a duplicate key, making the merge ambiguous."""


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if ``df`` contains duplicate keys."""
    duplicate = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
        .drop("_rows")
        .first()
    )
    if duplicate is not None:
        raise DuplicateKeyError(f"Incoming rows repeat the key {duplicate.asDict()}")


def without_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing rows whose keys are absent from ``incoming``, using a null-safe anti join."""
    return skew_safe_join(
        existing, incoming.select(*keys).distinct(), keys, "left_anti", match_nulls=True
    )


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all incoming rows, plus the existing rows with no matching incoming key."""
    return without_keys(existing, incoming, keys).unionByName(
        incoming, allowMissingColumns=True
    )


def merge_actions(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``merge_action`` that ``upsert`` applies to each key: ``INSERTED``, ``UPDATED`` or ``KEPT``."""
    tagged_keys = existing.select(*keys, F.lit(False).alias("is_new")).union(
        incoming.select(*keys, F.lit(True))
    )
    action = (
        F.when(F.bool_and("is_new"), "INSERTED")
        .when(F.bool_or("is_new"), "UPDATED")
        .otherwise("KEPT")
    )
    return tagged_keys.groupBy(*keys).agg(action.alias("merge_action"))


def update_matched(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
    where: Column | None = None,
) -> DataFrame:
    """Apply ``assignments`` to existing rows that match an incoming row and satisfy ``where``; keep others unchanged.

    ``incoming`` must have one row per key. Expressions can reference its columns as ``incoming.<name>``.
    """
    joined = skew_safe_join(
        existing, incoming.select(*keys, F.struct("*").alias("incoming")), keys
    )
    is_matched = F.col("incoming").isNotNull()
    if where is not None:
        is_matched &= where
    updates = {
        name: F.when(is_matched, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return joined.withColumns(updates).drop("incoming")

"""Ranks, running totals and lagged values for groups too large for one task.

A standard window sorts each key in a single task. These operators instead range-partition the rows into evenly
sized slices, so a hot key spans many partitions. The window runs within each slice, and a key that continues
from earlier slices receives a single carry-over value from them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedwarden.operators.joins import skew_safe_join
from feedwarden.operators.selection import SortOrder
from feedwarden.session import checkpoint

_HELPER_COLUMNS = ("_slice", "_position", "_carry")


def _assign_slices(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Assign slice IDs and row positions. The checkpoint pins the partition boundaries, which come from sampling."""
    # The source partition ID is the last sort key, so even a large run of equal rows can be split across partitions.
    sort_keys = [*keys, *order, "_origin"]
    return checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
        .drop("_origin")
    )


def _slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("_slice", *keys).orderBy("_position")


def _with_carry(
    sliced: DataFrame, keys: Sequence[str], partial_agg: Column, carry_agg: Column
) -> DataFrame:
    """Add ``_carry`` by applying ``carry_agg`` to the ``partial_agg`` results (``_part``) of a key's earlier slices."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_keys = ["_slice", *keys]
    partials = sliced.groupBy(*slice_keys).agg(partial_agg.alias("_part"))
    carry_values = partials.select(
        *slice_keys, carry_agg.over(preceding).alias("_carry")
    ).dropna(subset="_carry")
    # Safe to broadcast: only a slice's first key can continue from another slice, giving at most one row per partition.
    return skew_safe_join(
        sliced, F.broadcast(carry_values), slice_keys, match_nulls=True
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: SortOrder, value: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of a non-null ``value`` within each key, including the current row."""
    sliced = _with_carry(
        _assign_slices(df, keys, order), keys, F.sum(value), F.sum("_part")
    )
    running_sum = F.sum(value).over(
        _slice_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sliced.withColumn(
        output_col, running_sum + F.coalesce("_carry", F.lit(0))
    ).drop(*_HELPER_COLUMNS)


def with_rank(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str = "row_rank"
) -> DataFrame:
    """Add a 1-based bigint row number within each key, or across the whole table if ``keys`` is empty."""
    return with_running_total(df, keys, order, F.lit(1), output_col)


def paginate(
    df: DataFrame, keys: Sequence[str], order: SortOrder, page_size: int
) -> DataFrame:
    """Add ``row_rank`` and a 1-based ``page_no`` within each key."""
    return with_rank(df, keys, order).withColumn(
        "page_no", F.ceil(F.col("row_rank") / page_size)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row; null for its first row."""
    values = F.struct(*columns)
    sliced = _with_carry(
        _assign_slices(df, keys, order),
        keys,
        F.max_by(values, "_position"),
        F.last("_part"),
    )
    previous = F.coalesce(F.lag(values).over(_slice_window(keys)), "_carry")
    return sliced.withColumn("previous", previous).drop(*_HELPER_COLUMNS)


def get_top_fraction_cutoff(df: DataFrame, value_col: str, one_in: int) -> DataFrame:
    """Return a single row with ``cutoff``, the exact k-th largest non-null value, where k = ceil(n / ``one_in``)."""
    counts = df.dropna(subset=value_col).groupBy(value_col).count()
    cumulative_counts = with_running_total(
        counts, [], [F.desc(value_col)], F.col("count"), "reached"
    )
    total = cumulative_counts.agg(F.sum("count")).scalar()
    return cumulative_counts.filter(F.col("reached") * one_in >= total).agg(
        F.max(value_col).alias("cutoff")
    )

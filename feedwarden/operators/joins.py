"""Join and union helpers for skewed or unevenly sized inputs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOOM_FILTER_WORDS = 1 << 21


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, which may have a hot key, to a ``lookup`` table with few rows per key that satisfy ``where``.

    Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle. A table
    just aggregated by the join key keeps its partitioning instead, so the hot key ends up in one task. A null-safe
    comparison requires a different partitioning, which makes Spark reshuffle that side and enables the split.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    right = (
        lookup if match_nulls else lookup.dropna(subset=list(keys))
    ).withColumnsRenamed(aliases)
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(
        right, conditions if where is None else [*conditions, where], how
    ).drop(*aliases.values())


def bloom_prefilter(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter ``df`` to the rows whose keys appear in ``lookup``, plus some false positives, without shuffling it.

    The lookup keys populate a fixed-size Bloom filter, which can always be broadcast. With ten million keys the false
    positive rate is about 1 in 14, so follow up with an exact join where that matters.
    """
    key_hash = F.xxhash64(*keys)
    word_idx = F.pmod(F.shiftright(key_hash, 6), _BLOOM_FILTER_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap = lookup.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_idx == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(F.broadcast(bitmap), is_set, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply ``union_all``, prepending a ``label_col`` column that names each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )

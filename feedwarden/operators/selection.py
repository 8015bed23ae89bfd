"""Top-k row selection, globally or per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def top_k_rows(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``row_rank``. Each task keeps only ``k`` rows, avoiding a full sort."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("row_rank", F.row_number().over(Window.orderBy(*order)))
    )


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank: str = "row_rank"
) -> DataFrame:
    """Return the top ``k`` rows for each key, with their rank.

    For ``k`` up to 1000, Spark also applies the limit before the shuffle (a partial ``WindowGroupLimit``), so
    each task shuffles at most ``k`` rows per key, even for a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) <= k)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row for each key, including null keys, with the pre-shuffle limit of ``top_k_per_key``."""
    return top_k_per_key(df, keys, order, 1, rank="_place").drop("_place")

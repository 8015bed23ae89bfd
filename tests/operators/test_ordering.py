import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedwarden.operators import ordering
from tests.support import to_multiset, make_df, collect_multiset, settings


@pytest.fixture(autouse=True)
def many_slices(spark):
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        yield


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with two hot keys (one null) and many low-frequency keys."""
    rng = random.Random(3)
    keys = ["hot"] * 400 + [None] * 300 + [f"k{rng.randrange(60)}" for _ in range(300)]
    records = [
        (key, rng.choice([None, *range(50)]), row_id) for row_id, key in enumerate(keys)
    ]
    return make_df(spark, "key string, value int, id int", records)


def test_with_rank_matches_window_row_number(rows):
    order_by = [F.desc("value"), "id"]
    for keys in (["key"], []):
        expected_df = rows.withColumn(
            "row_rank",
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
        assert collect_multiset(
            ordering.with_rank(rows, keys, order_by)
        ) == collect_multiset(expected_df)


def test_with_previous_matches_lag_across_partitions_including_nulls(rows):
    expected_df = rows.withColumn(
        "previous",
        F.lag(F.struct("value")).over(Window.partitionBy("key").orderBy("id")),
    )
    assert collect_multiset(
        ordering.with_previous(rows, ["key"], ["id"], ["value"])
    ) == collect_multiset(expected_df)


def test_identical_rows_are_ranked_across_multiple_partitions(spark):
    duplicates_df = spark.range(1200, numPartitions=12).select(
        *(F.least("id", F.lit(0)).alias(name) for name in "ab")
    )
    paginated_df = ordering.paginate(duplicates_df, ["a"], ["b"], 100)
    assert collect_multiset(paginated_df, "row_rank", "page_no") == to_multiset(
        (rank, math.ceil(rank / 100)) for rank in range(1, 1201)
    )
    partition_ids_df = paginated_df.select(
        "row_rank", F.spark_partition_id().alias("task")
    ).checkpoint()
    assert max(collect_multiset(partition_ids_df, "task").values()) <= 600


@pytest.mark.parametrize(
    "values",
    [[], [None], [5], [7] * 30, list(range(10)), [*range(-5, 6), None], [1, 9] * 101],
)
def test_cutoff_is_the_exact_kth_largest(spark, values):
    non_null_values = sorted(
        (value for value in values if value is not None), reverse=True
    )
    expected = (
        non_null_values[math.ceil(len(non_null_values) / 10) - 1]
        if non_null_values
        else None
    )
    df = make_df(spark, "value bigint", [(value,) for value in values])
    assert (
        ordering.get_top_fraction_cutoff(df, "value", one_in=10).first().cutoff
        == expected
    )

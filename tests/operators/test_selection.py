import re

from pyspark.sql import functions as F

from feedwarden.operators.selection import first_row_per_key, top_k_per_key, top_k_rows
from tests.support import to_multiset, make_df, get_physical_plan, collect_multiset

ROWS = [("a", 1), ("a", 3), ("a", None), ("b", None), (None, 2), (None, 5)]


def test_selects_top_rows_globally_and_per_key(spark):
    df = make_df(spark, "key string, value int", ROWS)
    order_by = [F.desc("value")]
    assert collect_multiset(top_k_rows(df, order_by, 2)) == to_multiset(
        [(None, 5, 1), ("a", 3, 2)]
    )
    assert collect_multiset(first_row_per_key(df, ["key"], order_by)) == to_multiset(
        [("a", 3), ("b", None), (None, 5)]
    )
    assert collect_multiset(
        top_k_per_key(df, ["key"], order_by, 2).filter("row_rank = 2")
    ) == to_multiset([("a", 1, 2), (None, 2, 2)])


def test_hot_key_is_reduced_before_shuffle(spark):
    skewed_df = spark.range(1000).withColumn("key", F.least("id", F.lit(1)))
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(first_row_per_key(skewed_df, ["key"], ["id"])),
    )

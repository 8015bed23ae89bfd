import pytest
from pyspark.sql import functions as F

from feedwarden.operators import merge
from tests.support import collect_by_key, make_df, collect_multiset

SCHEMA = "key string, value int"


@pytest.fixture
def stored(spark):
    return make_df(spark, SCHEMA, [("kept", 1), ("both", 2), (None, 3)])


@pytest.fixture
def incoming(spark):
    return make_df(spark, SCHEMA, [("both", None), ("new", 5), (None, 6)])


def test_upsert_replaces_whole_rows_and_is_idempotent(stored, incoming):
    merged_df = merge.upsert(stored, incoming, ["key"])
    assert collect_by_key(merged_df, "key", "value") == {
        "kept": 1,
        "both": None,
        "new": 5,
        None: 6,
    }
    assert collect_multiset(
        merge.upsert(merged_df, incoming, ["key"])
    ) == collect_multiset(merged_df)


def test_merge_actions(stored, incoming):
    actions = collect_by_key(
        merge.merge_actions(stored, incoming, ["key"]), "key", "merge_action"
    )
    assert actions == {
        "kept": "KEPT",
        "both": "UPDATED",
        "new": "INSERTED",
        None: "UPDATED",
    }


def test_update_matched_requires_key_match_and_condition(spark):
    stored_df = make_df(spark, SCHEMA, [("a", 1), ("b", 2), ("c", 3)])
    incoming_df = make_df(spark, SCHEMA, [("a", 10), ("b", 20), ("d", 40)])
    assignments = {"value": F.col("value") + F.col("incoming.value")}
    updated_df = merge.update_matched(
        stored_df, incoming_df, ["key"], assignments, where=F.col("value") > 1
    )
    assert collect_by_key(updated_df, "key", "value") == {"a": 1, "b": 22, "c": 3}


def test_require_unique_reports_duplicate_keys(stored, incoming):
    merge.require_unique(stored, ["key"])
    with pytest.raises(merge.DuplicateKeyError, match="both"):
        merge.require_unique(stored.union(incoming).dropna(subset="key"), ["key"])

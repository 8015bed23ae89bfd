from hypothesis import given, settings
from hypothesis import strategies as st

from feedwarden.operators import scd2
from tests.support import to_multiset, collect_by_key, make_df, jan, collect_multiset

SCHEMA = "key string, note int, record_hash string, seen_at timestamp"

timelines = st.dictionaries(
    st.tuples(st.sampled_from("abcdef"), st.integers(1, 6)),
    st.sampled_from("xy"),
    min_size=12,
)


def make_snapshots_df(spark, timeline):
    return make_df(
        spark,
        SCHEMA,
        [
            (key, day, record_hash, jan(day))
            for (key, day), record_hash in timeline.items()
        ],
    )


def build_expected_history(timeline):
    """Build the expected SCD2 history in plain Python by closing, inserting or updating one version at a time."""
    closed_versions, current_versions = [], {}
    for (key, day), record_hash in sorted(
        timeline.items(), key=lambda item: item[0][1]
    ):
        version = current_versions.get(key)
        if version and version[2] == record_hash:
            current_versions[key] = (*version[:6], jan(day))
            continue
        if version:
            closed_versions.append((*version[:4], jan(day), False, jan(day)))
        current_versions[key] = (key, day, record_hash, jan(day), None, True, jan(day))
    return to_multiset([*closed_versions, *current_versions.values()])


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(timelines, st.integers(2, 6))
def test_full_build_merge_replay_and_rollback_produce_same_history(
    spark, timeline, split_day
):
    expected = build_expected_history(timeline)
    snapshots_df = make_snapshots_df(spark, timeline)
    incoming_df = make_snapshots_df(
        spark,
        {
            key_day: record_hash
            for key_day, record_hash in timeline.items()
            if key_day[1] >= split_day
        },
    )
    initial_history_df = scd2.build_history(snapshots_df.exceptAll(incoming_df), "key")
    history_with_gaps_df = scd2.build_history(
        snapshots_df.exceptAll(incoming_df.filter("note % 2 = 0")), "key"
    )
    full_history_df = scd2.build_history(snapshots_df, "key")

    assert collect_multiset(full_history_df) == expected
    assert (
        collect_multiset(scd2.merge_history(initial_history_df, incoming_df, "key"))
        == expected
    )
    assert (
        collect_multiset(scd2.merge_history(full_history_df, incoming_df, "key"))
        == expected
    )
    assert (
        collect_multiset(
            scd2.merge_history(
                scd2.rollback_history(history_with_gaps_df, jan(split_day)),
                incoming_df,
                "key",
            )
        )
        == expected
    )


def test_as_of_lookup_returns_only_newer_version_at_boundary(spark):
    history_df = scd2.build_history(
        make_snapshots_df(spark, {("a", 2): "x", ("a", 4): "y"}), "key"
    )
    assert collect_by_key(
        scd2.get_versions_as_of(history_df, jan(4)), "key", "record_hash"
    ) == {"a": "y"}

    lookups = [
        (1, "a", jan(1)),
        (2, "a", jan(3)),
        (3, "a", jan(4)),
        (4, "a", None),
        (5, None, jan(4)),
        (6, "b", jan(4)),
    ]
    joined_df = scd2.join_version_as_of(
        make_df(spark, "id int, key string, at timestamp", lookups),
        history_df,
        "key",
        "at",
    )
    assert collect_by_key(joined_df, "id", "record_hash") == {
        1: None,
        2: "x",
        3: "y",
        4: None,
        5: None,
        6: None,
    }


def test_changes_are_classified_against_current_versions(spark):
    current_df = make_snapshots_df(
        spark, {("same", 1): "x", ("edited", 1): "x", ("gone", 1): "x"}
    )
    snapshot_df = make_snapshots_df(
        spark, {("same", 2): "x", ("edited", 2): "y", ("new", 2): "x"}
    )
    changes = collect_by_key(
        scd2.classify_changes(current_df, snapshot_df, "key"), "key", "change_type"
    )
    assert changes == {"same": "NO_CHANGE", "edited": "UPDATE", "new": "INSERT"}

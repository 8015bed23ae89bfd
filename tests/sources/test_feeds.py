import json

from feedwarden.sources import feeds, snapshots
from tests.support import (
    to_multiset,
    collect_by_key,
    make_cve,
    jan,
    package,
    make_page,
    get_physical_plan,
    collect_multiset,
    table,
)


def test_deduplicates_pages_but_keeps_duplicate_records_within_a_page(spark):
    duplicate_page = make_page([package("a"), package("a"), package(None)], jan(1))
    pages_df = table(
        spark,
        "packages_raw",
        [
            duplicate_page,
            duplicate_page | {"status_code": None},
            duplicate_page | {"source": "mirror"},
        ],
    )
    expected = to_multiset([("a",)] * 4 + [(None,)] * 2)
    assert (
        collect_multiset(
            feeds.parse_package_records(pages_df, distinct=True), "package_id"
        )
        == expected
    )
    assert (
        collect_multiset(
            feeds.deduplicate_records(
                feeds.parse_package_records(pages_df), "package_id"
            ),
            "package_id",
        )
        == expected
    )


def test_malformed_pages_and_error_messages_yield_no_records(spark):
    valid_json = json.dumps([package("a"), package("b")])
    # Synthetic malformed payloads.
    payloads = [
        valid_json[:-1],
        valid_json[: len(valid_json) // 2 + 20],
        valid_json + "]",
        {"message": "slow down"},
        package("c"),
        "",
        [],
    ]
    pages_df = table(
        spark, "packages_raw", [make_page(payload, jan(1)) for payload in payloads]
    )
    assert feeds.parse_package_records(pages_df).isEmpty()
    assert collect_multiset(
        feeds.parse_package_records(pages_df, keep_empty=True), "list_position"
    ) == to_multiset([(None,)] * len(payloads))


def test_missing_cve_fields_parse_as_null(spark):
    entries = [
        {"cve": None},
        {"cve": {"id": "bare"}},
        {
            "cve": make_cve(
                "empty",
                descriptions=[],
                metrics={"cvssMetricV31": [], "cvssMetricV2": []},
            )
        },
        {"cve": make_cve("quoted", score="9.8", label="HIGH", urls=["u", None, "u"])},
    ]
    records_df = feeds.parse_cve_records(
        table(spark, "cve_raw", [make_page({"vulnerabilities": entries}, jan(1))])
    )
    columns = (
        "list_position",
        "cve_id",
        "description",
        "v3_score",
        "v3_severity",
        "reference_urls",
    )
    assert collect_multiset(records_df, *columns) == to_multiset(
        [
            (0, "bare", None, None, None, None),
            (1, "empty", None, None, None, []),
            (2, "quoted", "Buffer overflow", None, "HIGH", ["u", None, "u"]),
        ]
    )


def test_quoted_counters_are_parsed_only_when_enabled(spark):
    payload = {
        "stargazers_count": "12",
        "forks_count": "n/a",
        "subscribers_count": 3,
        "watchers_count": 99,
    }
    pages_df = table(spark, "repository_raw", [make_page(payload, jan(1))])
    for allow_quoted, stars in ((False, None), (True, 12)):
        assert collect_multiset(
            feeds.parse_repository_records(pages_df, allow_quoted),
            "stars",
            "forks",
            "watchers",
        ) == to_multiset([(stars, None, 3)])


def test_selects_snapshots_by_timestamp_and_number(spark):
    pages_df = table(
        spark,
        "packages_raw",
        [make_page([n], jan(day)) for day in (1, 5, 9) for n in range(2)],
    )

    def collect_fetch_days(snapshot_df):
        return [row.fetched_at.day for row in snapshot_df.collect()]

    assert collect_fetch_days(snapshots.latest_snapshot(pages_df)) == [9, 9]
    assert (
        collect_fetch_days(snapshots.snapshot_as_of(pages_df, jan(5)))
        == collect_fetch_days(snapshots.snapshot_by_number(pages_df, 1))
        == [5, 5]
    )
    assert (
        collect_fetch_days(snapshots.snapshot_as_of(pages_df, jan(1, 7)))
        == collect_fetch_days(snapshots.snapshot_by_number(pages_df, 3))
        == []
    )
    assert (
        pages_df.select(snapshots.snapshot_number_as_of(pages_df, jan(8))).first()[0]
        == 1
    )


def test_empty_latest_fetch_supersedes_earlier_fetch(spark):
    pages = [
        make_page([1], jan(1), repo_name="a/a"),
        make_page([], jan(2), repo_name="a/a"),
        make_page([2], jan(1), repo_name="b/b"),
    ]
    latest_df = snapshots.latest_fetch_per_repository(table(spark, "issues_raw", pages))
    assert collect_by_key(latest_df, "repo_name", "raw_data") == {
        "a/a": "[]",
        "b/b": "[2]",
    }


def test_latest_snapshot_filter_is_pushed_down_to_scan(spark, warehouse):
    stored_df = warehouse.replace(
        "packages_raw", table(spark, "packages_raw", [make_page([], jan(1))])
    )
    assert "EqualTo(fetched_at" in get_physical_plan(
        snapshots.latest_snapshot(stored_df)
    )

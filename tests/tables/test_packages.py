import hashlib

import pytest

from feedwarden.functions.risk import daily_rules, refresh_rules
from feedwarden.tables import history, packages
from tests.support import (
    AS_OF,
    to_multiset,
    collect_by_key,
    make_df,
    jan,
    package,
    make_page,
    collect_multiset,
    table,
)

CRYPTO = "CRYPTO_KEYWORDS"
SHORT = "SHORT_DESCRIPTION"
UNVERIFIED = "UNVERIFIED_HIGH_DOWNLOADS"
NEW = "NEW_WITH_HIGH_DOWNLOADS"
WARNED = "SOURCE_FLAGGED"

# Each case is (field overrides, expected daily job flags, expected refresh job flags).
CASES = [
    ({}, [], []),
    ({"name": "method-kit"}, [CRYPTO], []),
    ({"name": "Private-Notes"}, [CRYPTO], [CRYPTO]),
    (
        {"name": None, "description": "Keeps a WALLET safe on any of your machines"},
        [CRYPTO],
        [CRYPTO],
    ),
    ({"description": "A method for formatting tables and charts"}, [], []),
    ({"description": "😀" * 29}, [SHORT], [SHORT]),
    ({"description": " " * 30}, [], []),
    ({"description": None}, [SHORT], [SHORT]),
    ({"verified": False, "downloads": 3000}, [], []),
    ({"verified": False, "downloads": 3001}, [UNVERIFIED], [UNVERIFIED]),
    ({"verified": None, "downloads": 9000}, [], []),
    ({"verified": False, "downloads": "n/a"}, [], []),
    ({"downloads": 500, "created_at": "2024-01-18T00:00:00Z"}, [], []),
    ({"downloads": 501, "created_at": "2024-01-18T00:00:00Z"}, [NEW], []),
    ({"downloads": 501, "created_at": "2024-01-18T00:30:00+01:00"}, [], []),
    ({"downloads": 501, "created_at": "2024-03-01T00:00:00Z"}, [NEW], []),
    ({"downloads": 501, "created_at": "unknown"}, [], []),
    (
        {
            "description": "seed",
            "verified": False,
            "downloads": 2**33,
            "created_at": "2024-01-30T00:00:00Z",
            "_is_suspicious": True,
        },
        [CRYPTO, SHORT, UNVERIFIED, NEW, WARNED],
        [CRYPTO, SHORT, UNVERIFIED, WARNED],
    ),
]


def make_snapshots_df(spark, *snapshots):
    return table(
        spark,
        "packages_raw",
        [
            make_page(records, jan(day))
            for day, records in enumerate(snapshots, start=1)
        ],
    )


def test_daily_and_refresh_flags(spark):
    pages_df = make_snapshots_df(
        spark, [package(str(i), **fields) for i, (fields, _, _) in enumerate(CASES)]
    )
    for flags_index, rules in ((1, daily_rules(AS_OF)), (2, refresh_rules())):
        expected = {str(i): case[flags_index] for i, case in enumerate(CASES)}
        actual = collect_multiset(
            packages.packages(pages_df, rules),
            "package_id",
            "risk_flags",
            "risk_score",
            "is_suspicious",
        )
        assert actual == to_multiset(
            (package_id, flags, len(flags), bool(flags))
            for package_id, flags in expected.items()
        )


def test_flag_suspicious_patterns_supports_custom_column_names(spark):
    benign_description = "A robust data processing library"
    description_flag = "SUSPICIOUS_DESCRIPTION"
    rapid_downloads_flag = "RAPID_DOWNLOADS"
    cases = [
        ("crypto-helper", benign_description, 0, jan(1), [CRYPTO]),
        ("private_key-store", benign_description, 0, jan(1), [CRYPTO]),
        ("private-notes", "Holds one private\nkey and one private  key", 0, jan(1), []),
        ("normal-util", "This is a test package", 0, jan(1), [description_flag]),
        ("nineteen", "x" * 19, 0, jan(1), [description_flag]),
        ("twenty", "x" * 20, 1000, jan(25), []),
        ("young", None, 1001, jan(25), [rapid_downloads_flag]),
        ("week-old", None, 1001, jan(24), []),
    ]
    input_df = make_df(
        spark,
        "title string, about string, installs int, born timestamp",
        [case[:4] for case in cases],
    )
    flagged_df = packages.flag_suspicious_patterns(
        input_df, AS_OF, "title", "about", "installs", "born"
    )
    assert collect_by_key(flagged_df, "title", "risk_flags") == {
        case[0]: case[4] for case in cases
    }


def test_download_rate_and_history_changes(spark):
    created_at_by_id = {
        "old": "2024-01-23T23:00:00Z",
        "today": "2024-01-31T01:00:00Z",
        "future": "2024-02-01",
        None: None,
    }
    latest_records = [
        package(package_id, created_at=created_at)
        for package_id, created_at in created_at_by_id.items()
    ]
    pages_df = make_snapshots_df(
        spark,
        [package("old", version="0.9"), package(None, version="0.9")],
        latest_records,
    )
    scores_df = packages.risk_scores(
        packages.packages(pages_df, refresh_rules()),
        AS_OF,
        history.package_history(pages_df),
    )
    assert collect_multiset(
        scores_df,
        "package_id",
        "days_since_creation",
        "downloads_per_day",
        "has_history_changes",
    ) == to_multiset(
        [
            ("old", 8, 12.5, True),
            ("today", 0, 100.0, False),
            ("future", -1, 100.0, False),
            (None, None, 100.0, False),
        ]
    )


@pytest.mark.parametrize(
    ("fields", "text"),
    [
        ({"description": "é"}, "é||acme||true||1.0"),
        ({"description": None, "verified": None}, "||acme||1.0"),
    ],
)
def test_record_hash(spark, fields, text):
    [version] = history.package_history(
        make_snapshots_df(spark, [package("a", **fields)])
    ).collect()
    assert version.record_hash == hashlib.md5(text.encode()).hexdigest()


def test_only_tracked_changes_in_deduplicated_record_create_new_version(spark):
    updated_at = "2024-01-02T00:00:00Z"
    pages_df = make_snapshots_df(
        spark,
        [package("grows"), package("sold"), package("gone")],
        [
            package("grows", downloads=999, name="renamed"),
            package("sold", publisher="stale", updated_at=None, downloads=10**6),
            package("sold", publisher="minor", updated_at=updated_at, downloads=None),
            package("sold", publisher="buyer", updated_at=updated_at, downloads=5),
        ],
    )
    columns = (
        "package_id",
        "publisher_id",
        "downloads",
        "valid_from",
        "valid_to",
        "_updated_at",
    )
    assert collect_multiset(history.package_history(pages_df), *columns) == to_multiset(
        [
            ("grows", "acme", 100, jan(1), None, jan(2)),
            ("gone", "acme", 100, jan(1), None, jan(1)),
            ("sold", "acme", 100, jan(1), jan(2), jan(2)),
            ("sold", "buyer", 5, jan(2), None, jan(2)),
        ]
    )

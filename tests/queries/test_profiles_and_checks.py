"""Test feed profiles and quality checks against hand-computed rows. All records are synthetic."""

from datetime import date

from tests.support import (
    to_multiset,
    make_cve,
    make_cve_page,
    make_issue,
    jan,
    package,
    make_page,
    make_review,
)


def make_repository_page(name, stars, forks, fetched_at):
    counters = {
        "stargazers_count": stars,
        "forks_count": forks,
        "open_issues_count": 1,
        "subscribers_count": 2,
    }
    return make_page({"full_name": name, **counters}, fetched_at, repo_name=name)


def test_suspicious_pattern_rules_at_boundaries(given):
    padding = " for plain terminals"
    records = [
        package("joined", description="Reads a PRIVATE_key" + padding),
        package("apart", description="Reads a private\nkey" + padding),
        package("inside", description="The latest charts" + padding),
        package("nineteen", description="😀" * 19),
        package("twenty", description="😀" * 20),
        package("fast", downloads=1001, created_at="2024-01-25"),
        package("week", downloads=1001, created_at="2024-01-25T01:00:00+02:00"),
        package("thousand", downloads=1000, created_at="2024-01-31"),
        package(
            None,
            name="Wallet",
            description=None,
            downloads=1001,
            created_at="2025-01-01",
        ),
    ]
    run = given(packages_raw=[make_page(records, jan(2))] * 2)
    assert run(
        "suspicious_patterns", "package_id", "risk_flags", "risk_score"
    ) == to_multiset(
        [
            ("joined", ["CRYPTO_KEYWORDS"], 1),
            *((name, ["SUSPICIOUS_DESCRIPTION"], 1) for name in ("inside", "nineteen")),
            ("fast", ["RAPID_DOWNLOADS"], 1),
            (None, ["CRYPTO_KEYWORDS", "RAPID_DOWNLOADS"], 2),
            *((name, [], 0) for name in ("apart", "twenty", "week", "thousand")),
        ]
    )


def test_registry_profiles_count_duplicate_records_but_not_duplicate_pages(given):
    flagged_package = package(
        "a",
        description="😀" * 61,
        created_at="2023-05-01T23:00:00-02:00",
        _is_suspicious=True,
    )
    sparse_package = package(
        None,
        name=None,
        description=None,
        downloads="n/a",
        verified=None,
        _is_suspicious=True,
    )
    latest_page = make_page(
        [
            flagged_package,
            flagged_package,
            sparse_package,
            package("b", downloads=-30, verified=False),
        ],
        jan(3),
    )
    run = given(
        packages_raw=[
            make_page([flagged_package], jan(1)),
            make_page([], jan(2)),
            latest_page,
            latest_page,
            make_page('[{"id"', jan(3)),
        ]
    )
    assert run("registry_feed_profile") == to_multiset(
        [(jan(1), 1, 1, 1, 1.0, 1.0, 100), (jan(3), 4, 2, 3, 0.5, 0.75, 170)]
    )
    assert run("upstream_flagged_packages") == to_multiset(
        [
            *[("a", "a-lib", "😀" * 60, 100, date(2023, 5, 2), True)] * 2,
            (None, None, None, None, date(2023, 1, 1), None),
        ]
    )
    assert run("dash_risk_distribution") == to_multiset(
        (score, f"Risk Score {score}", count) for score, count in enumerate((1, 2, 1))
    )


def test_change_detection_compares_with_last_snapshot_containing_package(given):
    first_snapshot = [
        package("back"),
        package("renamed"),
        package("blank", description=None),
        package("case"),
        package("gone"),
    ]
    latest_snapshot = [
        package("back"),
        package("renamed", name="other", downloads=7),
        package("blank", description=""),
        package("case", publisher="Acme"),
        package("new", version="2.0", downloads=1, updated_at="2023-02-01"),
        package("new"),
        package(None),
    ]
    run = given(
        packages_raw=[
            make_page(first_snapshot, jan(1)),
            make_page([package("gone")], jan(2)),
            make_page(latest_snapshot, jan(3)),
        ]
    )
    assert run("classify_package_changes", "package_id", "change_type") == to_multiset(
        [
            *((name, "NO_CHANGE") for name in ("back", "renamed", "blank")),
            ("case", "UPDATE"),
            ("new", "INSERT"),
        ]
    )
    expected_latest_counts = [
        (jan(3), "NO_CHANGE", 3),
        (jan(3), "UPDATE", 1),
        (jan(3), "INSERT", 1),
    ]
    assert run("package_change_counts") == to_multiset(
        [(jan(1), "INSERT", 5), (jan(2), "NO_CHANGE", 1), *expected_latest_counts]
    )
    assert run(
        "history_current_versions",
        "name",
        "version",
        "downloads",
        "valid_from",
        "_updated_at",
    ) == to_multiset(
        [
            *(
                (f"{name}-lib", "1.0", 100, jan(1), jan(3))
                for name in ("back", "renamed", "blank")
            ),
            ("case-lib", "1.0", 100, jan(3), jan(3)),
            ("gone-lib", "1.0", 100, jan(1), jan(2)),
            ("new-lib", "2.0", 1, jan(3), jan(3)),
        ]
    )


def test_top_decile_rounds_up_and_includes_ties(given):
    top_packages = [
        ("first", 90, True),
        ("tied", 80, False),
        ("also", 80, False),
        ("unknown", 80, None),
    ]
    records = [
        package(name, downloads=count, verified=verified)
        for name, count, verified in top_packages
    ]
    records += [
        package(f"p{count}", downloads=count, verified=False)
        for count in (*range(73, 80), None, "n/a")
    ]
    run = given(
        packages_raw=[
            make_page([*records, package(None, downloads=99, verified=False)], jan(1))
        ]
    )
    assert run("unverified_top_decile", "package_id", "cutoff") == to_multiset(
        [("tied", 80), ("also", 80)]
    )


def test_cve_profiles_preserve_source_severity_labels(given):
    cvss_v2_metrics = {"cvssMetricV2": [{"cvssData": {"baseScore": 5.0}}]}
    records = [
        make_cve("CVE-1", score=10, label="low", text="é" * 101),
        make_cve(None, score=9.8, descriptions=[{"lang": "EN", "value": "Overflow"}]),
        make_cve("CVE-3", metrics=cvss_v2_metrics),
        make_cve("CVE-1", score=1.0, label="low"),
    ]
    lookup_page = make_cve_page(
        [make_cve("CVE-5", score=7.0, label="HIGH", text=None)],
        jan(2),
        "vuln_api_cve_CVE-5",
    )
    run = given(
        cve_raw=[
            *[make_cve_page(records, jan(1))] * 2,
            make_cve_page([], jan(3)),
            lookup_page,
        ]
    )
    assert run("cve_feed_severity") == to_multiset(
        [(jan(1), "low", 2), (jan(1), "UNKNOWN", 1)]
    )
    assert run("cve_response_digest") == to_multiset(
        [
            ("vuln_api_recent", jan(1), 0, "CVE-1", "10.0", "low", "é" * 100),
            ("vuln_api_recent", jan(1), 1, "Unknown", "9.8", "N/A", "No description"),
            ("vuln_api_recent", jan(1), 2, "CVE-3", "N/A", "N/A", "Buffer overflow"),
            ("vuln_api_cve_CVE-5", jan(2), 0, "CVE-5", "7.0", "HIGH", "No description"),
        ]
    )


def test_event_deduplication_keeps_first_delivery(given):
    push_event = {
        "id": "1",
        "type": "Push",
        "actor": {"login": "kim"},
        "created_at": "2024-01-01T09:00:00+01:00",
    }
    first_page = make_page([push_event, {"id": None}], jan(2), repo_name="a/a")
    late_page = make_page(
        [push_event | {"type": "Fork"}, {"id": "01", "created_at": "soon"}], jan(11)
    )
    run = given(
        repo_events_raw=[
            late_page,
            make_page([push_event], jan(2), repo_name="b/b"),
            first_page,
            first_page,
            make_page("[{", jan(1)),
        ]
    )
    assert run("silver_repo_events") == to_multiset(
        [
            ("1", "a/a", "Push", "kim", jan(1), jan(2), 3),
            ("01", "octo/kit", None, None, None, jan(11), 1),
        ]
    )


def test_dashboard_metrics_use_latest_valid_fetch_per_repository(given):
    run = given(
        repository_raw=[
            make_repository_page("a/a", 50, 5, jan(1)),
            make_repository_page("a/a", None, 6, jan(2)),
            make_page('{"full_name": "a/a"', jan(3), repo_name="a/a"),
            *(
                make_repository_page("b/b", stars, forks, jan(2))
                for stars, forks in ((None, 9), (7, 1), (7, 3))
            ),
        ],
        issues_raw=[
            make_page(
                [
                    make_issue(1, labels=["bug"]),
                    make_issue(2, "OPEN", ["bug"]),
                    make_issue(3),
                ],
                jan(2),
            )
        ],
        cve_raw=[
            make_cve_page(
                [make_cve("CVE-1", score=9.8, label="CRITICAL"), make_cve("CVE-2")],
                jan(day),
            )
            for day in (1, 2)
        ],
    )
    assert run("dash_repo_activity") == to_multiset(
        [("a/a", None, 6, 1, 2, "2024-01-02"), ("b/b", 7, 3, 1, 2, "2024-01-02")]
    )
    assert run("dash_key_metrics") == to_multiset([(7, 9, 2, 0, 0, 2, 1, 1)])


def test_issue_feed_profile_and_state_breakdown_use_different_label_rules(given):
    records = [
        make_issue(1, labels=["Security", "CVE"]),
        *[make_issue(2, labels=["bug"])] * 2,
        make_issue(3, None, [None, " cve"]),
        make_issue(
            4,
            "closed",
            ["cve"],
            pull_request={"url": "https://code.example/octo/kit/pull/4"},
        ),
    ]
    stale_repo_pages = [
        make_page([make_issue(5)], jan(1), repo_name="b/b"),
        make_page("[{", jan(2), repo_name="b/b"),
    ]
    run = given(issues_raw=[*[make_page(records, jan(2))] * 2, *stale_repo_pages])
    assert run("issue_state_breakdown") == to_multiset(
        [("open", False, 3, 2), (None, False, 1, 0), ("closed", True, 1, 1)]
    )
    assert run("issue_feed_profile") == to_multiset(
        [
            ("octo/kit", jan(2), 5, 3, 2, 2),
            ("b/b", jan(1), 1, 1, 0, 0),
            ("b/b", jan(2), 0, 0, 0, 0),
        ]
    )


def test_null_ratio_and_range_checks_use_inclusive_bounds(given):
    edge_cases = [
        package(
            None,
            name="",
            description=None,
            downloads=0,
            created_at="2024-01-31T23:59:59Z",
        ),
        package("future", downloads=-1, created_at="2024-02-01"),
        *[package("twice", downloads=None, created_at=None)] * 2,
    ]
    records = [
        record | {"license": "MIT"} for record in (*edge_cases, *map(package, "abcdef"))
    ]
    cves = [
        make_cve(f"CVE-{number}", score=score)
        for number, score in enumerate((0, 10, 10.1, None))
    ]
    run = given(
        packages_raw=[make_page(records, jan(1))], cve_raw=[make_cve_page(cves, jan(1))]
    )
    assert run("check_not_null", "column_name", "null_ratio", "passed") == to_multiset(
        [
            ("package_id", 0.1, False),
            ("description", 0.1, True),
            ("downloads", 0.2, False),
            ("cvss_score", 0.25, False),
            *((name, 0.0, True) for name in ("name", "license", "cve_id", "severity")),
        ]
    )
    assert run("check_range") == to_multiset(
        [
            ("cvss_score", 3, 0, 1, False),
            ("risk_score", 10, 0, 0, True),
            ("downloads", 8, 1, 0, False),
            ("days_since_creation", 8, 1, 0, False),
        ]
    )


def test_unique_check_compares_keys_exactly_and_quality_gate_fails_fast(given):
    run = given(
        packages_raw=[
            make_page(
                [
                    *map(package, ("a", "A", "a ", "a")),
                    package(None, _is_suspicious=True),
                ],
                jan(1),
            )
        ],
        cve_raw=[make_cve_page([make_cve("CVE-1")], jan(day)) for day in (1, 2)],
        package_downloads=[
            ("a", date(2024, 1, day), count) for day, count in ((1, 1), (1, 2), (2, 3))
        ],
    )
    assert run("check_unique") == to_multiset(
        [
            ("packages", 5, 4, 1, 1, False, False),
            ("packages_scd", 3, 3, 0, 0, True, True),
            ("cve_details", 1, 1, 0, 0, True, True),
            ("suspicious_packages", 1, 1, 0, 1, True, False),
            ("package_downloads", 3, 2, 1, 0, False, False),
        ]
    )
    assert run("quality_gate_publish") == to_multiset(
        [
            ("packages", 1, "row_count_range", 5, True, False),
            ("packages", 2, "unique", 1, False, False),
            ("cve_details", 1, "row_count_range", 1, True, True),
            ("cve_details", 2, "unique", 0, True, True),
            ("cve_details", 3, "not_null", 0, True, True),
            ("releases", 1, "row_count_range", 0, False, False),
        ]
    )


def test_values_in_set_check_rejects_wrong_case_extra_whitespace_and_nulls(given):
    statuses = ("BLOCKED", "BLOCKED ", None, None)
    run = given(
        cve_raw=[
            make_cve_page(
                [make_cve("CVE-1", score=9.8, label="CRITICAL"), make_cve("CVE-2")],
                jan(1),
            )
        ],
        issues_raw=[
            make_page(
                [
                    make_issue(1),
                    make_issue(2, "Open"),
                    make_issue(2, "Open"),
                    make_issue(3, None),
                ],
                jan(1),
            )
        ],
        package_reviews=[
            make_review(number, "a", status, jan(1))
            for number, status in enumerate(statuses)
        ],
    )
    assert run("check_values_in_set") == to_multiset(
        [
            ("state", "Open", 2),
            ("state", None, 1),
            ("review_status", "BLOCKED ", 1),
            ("review_status", None, 2),
        ]
    )

"""Test queries against hand-computed rows covering nulls, ties and boundaries. All records are synthetic."""

import json
from datetime import date
from decimal import Decimal

from tests.support import (
    to_multiset,
    make_cve,
    make_cve_page,
    make_issue,
    jan,
    package,
    make_page,
    make_response,
    make_review,
)

URL = "https://code.example/octo/kit"


def make_release(notes, published, **fields):
    return {"body": notes, "published_at": published} | fields


def test_takeover_signals_and_package_risk_view(given):
    before = [
        package("sold"),
        package("edge"),
        package("early"),
        package("blank", publisher=None),
        package("gone"),
    ]
    changed_fields = {"description": "todo"}
    after = [
        package("sold", publisher="buyer", verified=False),
        package("edge", **changed_fields),
        package("early", **changed_fields),
    ]
    run = given(
        packages_raw=[
            make_page(before, jan(1)),
            make_page([package("early", **changed_fields)], jan(17, 5, 59)),
            make_page(
                [
                    *after,
                    package("blank", publisher="", verified=None, created_at=None),
                ],
                jan(17, 6),
            ),
        ],
        package_downloads=[
            *(
                ("sold", date(2024, 1, day), count)
                for day, count in ((1, 0), (2, 1), (3, 4))
            ),
            *(
                ("edge", date(2024, 1, day), count)
                for day, count in ((1, 0), (2, 1), (3, 4), (4, None))
            ),
            ("early", date(2024, 1, 1), 5),
        ],
    )
    assert run("takeover_signals") == to_multiset(
        [
            ("sold", True, jan(17, 6), "acme", False, ["UNVERIFIED_PUBLISHER"]),
            ("edge", False, None, None, True, ["RECENT_DESCRIPTION_CHANGE"]),
            *(
                (name, False, None, None, False, [])
                for name in ("early", "blank", "gone")
            ),
        ]
    )
    assert run(
        "package_risk_view",
        "package_id",
        "risk_flags",
        "download_zscore",
        "days_since_creation",
    ) == to_multiset(
        [
            ("sold", ["UNVERIFIED_PUBLISHER"], Decimal("0.71"), 395),
            (
                "edge",
                ["SUSPICIOUS_DESCRIPTION", "RECENT_DESCRIPTION_CHANGE"],
                None,
                395,
            ),
            ("early", ["SUSPICIOUS_DESCRIPTION"], Decimal("0"), 395),
            ("blank", [], None, None),
        ]
    )
    anomaly_flags = run(
        "download_velocity_anomalies",
        "package_id",
        "is_download_anomaly",
        threshold=0.7,
    )
    assert anomaly_flags[("sold", True)] == 2


def test_publisher_risk_rollup_and_transfer_groups(given):
    first_snapshot = [
        package("a", publisher="p3"),
        package("b", publisher="p2", _is_suspicious=True),
    ]
    latest_snapshot = [
        package("a", publisher="p2", downloads=None, description=None),
        package("b", publisher="p1", downloads=-5),
        package("c", publisher="p2", downloads=1, description=None),
        *(package(name, publisher=None) for name in "ed"),
        package("f", publisher="solo"),
    ]
    run = given(
        packages_raw=[
            make_page(first_snapshot, jan(1)),
            make_page(latest_snapshot, jan(2)),
        ]
    )
    assert run("publisher_risk_rollup") == to_multiset(
        [
            ("p2", 2, 2, 1, 1, 1.0, "c"),
            ("p1", 1, 0, -5, 0, 0.0, "b"),
            (None, 2, 0, 200, 0, 0.0, "d"),
            ("solo", 1, 0, 100, 0, 0.0, "f"),
        ]
    )
    transfer_group = [(name, "p1", 3, 3, 1) for name in ("p1", "p2", "p3")]
    assert run("publisher_transfer_groups") == to_multiset(
        [*transfer_group, ("solo", "solo", 1, 1, 0)]
    )


def test_tracks_vulnerabilities_from_disclosure_to_patch(given):
    def make_published_cve(number, published, score, *urls):
        return make_cve(
            f"CVE-2024-{number}", score=score, urls=urls, published=published
        )

    cves = [
        make_published_cve(1000, "2024-01-27", 9.0, URL, f"{URL.upper()}.git"),
        make_published_cve(2000, "2024-01-28T23:00:00-05:00", 7.0, f"{URL}/issues/1"),
        make_published_cve(3000, "2024-01-29", 9.9, f"{URL}s"),
        make_published_cve(4000, None, None, f"{URL}#top"),
    ]
    releases = [
        make_release(
            "cve-2024-1000 and CVE-2024-20001", "2024-01-30T01:00:00Z", prerelease=True
        ),
        make_release("CVE-2024-1000", "2024-01-31"),
        make_release("CVE-2024-2000", "2024-01-29", draft=True),
        make_release("CVE-2024-2000", None),
        make_release("CVE-2024-3000", "2024-01-20"),
    ]
    run = given(
        cve_raw=[make_cve_page([*cves, make_cve(None)], jan(30))],
        releases_raw=[make_page(releases, jan(31))],
        packages_raw=[
            make_page(
                [
                    package("a", repository=URL, description=None),
                    package("b", repository="x"),
                ],
                jan(1),
            )
        ],
        repository_raw=[
            make_page({}, jan(1), repo_name=name)
            for name in ("Octo/Kit", "octo/kit", "quiet/one")
        ],
        issues_raw=[
            make_page(
                [
                    make_issue(1, labels=["bug"]),
                    make_issue(2, "closed", ["bug"]),
                    make_issue(3),
                ],
                jan(1),
            )
        ],
    )
    assert run("vulnerability_timeline") == to_multiset(
        [
            (
                "CVE-2024-1000",
                date(2024, 1, 27),
                "CRITICAL",
                date(2024, 1, 30),
                3,
                "PATCHED",
            ),
            ("CVE-2024-2000", date(2024, 1, 29), "HIGH", None, None, "OPEN"),
            (
                "CVE-2024-3000",
                date(2024, 1, 29),
                "CRITICAL",
                date(2024, 1, 20),
                -9,
                "PATCHED",
            ),
            ("CVE-2024-4000", None, "UNKNOWN", None, None, "OPEN"),
        ]
    )
    expected_backlog = {
        27: (1, 1, 1, 0.0),
        28: (1, 1, 1, 1.0),
        29: (3, 2, 1, 1.0),
        30: (3, 1, 0, 1.0),
        31: (3, 1, 0, 2.0),
    }
    assert run("unpatched_cve_backlog") == to_multiset(
        (date(2024, 1, day), *counts) for day, counts in expected_backlog.items()
    )
    assert run("unpatched_cve_backlog", as_of=jan(26)) == to_multiset([])
    assert run("package_cve_exposure") == to_multiset(
        [("a", "a-lib", "octo/kit", 3, 2, 7.0)]
    )
    expected_health = [
        ("octo/kit", 1, 1, 1, 1, 96, 94, "Good"),
        ("quiet/one", 0, 0, 0, 0, 100, 100, "Good"),
    ]
    assert run("repo_health_scores") == to_multiset(expected_health)


def test_patched_downloads_include_fix_release_and_later_releases(given):
    tags = {
        "v3": ("", "2024-01-01T09:00"),
        "v1": ("CVE-2024-1000", "2024-01-01T10:00"),
        "v2": ("", "2024-01-05"),
    }
    download_counts = [(1, 60), (2, 10), (2, 30), (3, 10), (3, -1), (4, 999), (99, 999)]
    run = given(
        releases_raw=[
            make_page(
                [make_release(*fields, tag_name=tag) for tag, fields in tags.items()],
                jan(9),
            )
        ],
        package_versions=[
            (n, "a", "1", "OCTO/kit", tag, None)
            for n, tag in enumerate([*tags, "unknown"], start=1)
        ],
        version_downloads=[
            (version, date(2024, 1, 8), count) for version, count in download_counts
        ],
    )
    assert run("patched_download_shares") == to_multiset(
        [("CVE-2024-1000", "octo/kit", 7, date(2024, 1, 8), 100, 40, 0.4)]
    )


def test_history_queries_at_scd2_validity_boundaries(given):
    def make_snapshot_page(fetched_at, **versions):
        return make_page(
            [package(name, version=version) for name, version in versions.items()],
            fetched_at,
        )

    reviews = [
        make_review(1, "undone", " blocked", jan(20)),
        make_review(2, "undone", "BLOCKED", None),
        make_review(3, "moved", "CLEARED", jan(10, 12)),
        make_review(4, "added", "CLEARED", jan(2)),
    ]
    run = given(
        packages_raw=[
            make_snapshot_page(jan(10, 12), undone="1", moved="1", gone="1"),
            make_snapshot_page(jan(20), undone="2"),
            make_snapshot_page(jan(29, 12), undone="1", moved="2", added="1"),
            make_snapshot_page(jan(29, 12, 1), added="2", unborn="1"),
        ],
        package_reviews=reviews,
    )
    assert run(
        "snapshot_diff", "package_id", "diff_type", "version_before", "version_after"
    ) == to_multiset(
        [
            ("undone", "UNCHANGED", "1", "1"),
            ("gone", "UNCHANGED", "1", "1"),
            ("moved", "CHANGED", "1", "2"),
            ("added", "ADDED", None, "1"),
        ]
    )
    expected_at_review = [
        (1, "2", True),
        (2, None, None),
        (3, "1", True),
        (4, None, None),
    ]
    assert run(
        "package_state_at_review", "review_id", "version", "changed_since"
    ) == to_multiset(expected_at_review)
    assert run("blocked_package_audit_trail", "version_no", "version") == to_multiset(
        [(1, "1"), (2, "2"), (3, "1")]
    )
    expected_ranking = [(1, "undone", 3), (2, "added", 2), (3, "moved", 2)]
    assert run(
        "most_changed_packages", "row_rank", "package_id", "version_count"
    ) == to_multiset(expected_ranking)
    assert run("history_stats") == to_multiset([(9, 5, 4, 5)])
    expected_as_of = [("undone", "2"), ("moved", "1"), ("gone", "1")]
    assert run("history_as_of", "package_id", "version") == to_multiset(expected_as_of)
    assert run("stale_clearances") == to_multiset(
        [("moved", jan(10, 12), 1, "1", "2", False)]
    )
    columns = ("version_no", "is_current", "in_force")
    history_rows = run(
        "package_history_lookup",
        *columns,
        package_id="undone",
        at="2024-01-20T09:00+01:00",
    )
    assert history_rows == to_multiset(
        [(1, False, False), (2, False, True), (3, True, False)]
    )
    assert run("package_history_lookup", package_id="Undone") == to_multiset([])


def test_package_in_truncated_page_is_not_reported_as_vanished(given):
    earlier_page = make_page(
        [package(name) for name in ("kept", "cut", "gone")], jan(1)
    )
    truncated_page = make_page(
        json.dumps([package("cut"), package("gone")])[:60], jan(2)
    )
    columns = ("package_id", "last_seen_at", "is_certain")
    run = given(
        packages_raw=[
            earlier_page,
            make_page([package("kept")], jan(2)),
            truncated_page,
        ]
    )
    assert run("vanished_packages", *columns) == to_multiset([("gone", jan(1), False)])
    run = given(packages_raw=[earlier_page, truncated_page, make_page([], jan(3))])
    assert run("vanished_packages", *columns) == to_multiset(
        (name, jan(1), True) for name in ("kept", "cut", "gone")
    )


def test_risk_flag_precision_ignores_verdicts_that_predate_the_flag(given):
    def make_flagged_package(name):
        return package(name, _is_suspicious=True)

    verdicts = [
        ("delisted", "BLOCKED", 1),
        ("later", "BLOCKED", 5),
        ("cleared", "CLEARED", 5),
        ("new", "BLOCKED", 5),
    ]
    run = given(
        packages_raw=[
            make_page(
                [
                    make_flagged_package("delisted"),
                    package("later"),
                    make_flagged_package("cleared"),
                    make_flagged_package("unjudged"),
                ],
                jan(1),
            ),
            make_page(
                [
                    make_flagged_package("later"),
                    package("cleared"),
                    make_flagged_package("new"),
                ],
                jan(9),
            ),
        ],
        package_reviews=[
            make_review(n, name, status, jan(day))
            for n, (name, status, day) in enumerate(verdicts)
        ],
    )
    assert run("risk_flag_precision") == to_multiset([("SOURCE_FLAGGED", 5, 2, 1, 0.5)])


def test_cve_searches_and_rankings(given):
    cves = [
        make_cve(
            "a",
            score=7.2,
            text="An AI Agent " + "é" * 200,
            published="2024-01-24T06:00:00",
        ),
        make_cve("b", score=7.3, text="LLM", published="2024-01-01T06:00:00"),
        make_cve(
            "c", score=7.3, text="llm", published="2024-01-01T05:59:59", label="high"
        ),
        make_cve("d", text=None, published="2024-01-31T06:00:01"),
        make_cve(
            None,
            score=7.3,
            text="code assistant",
            published="2024-01-31T06:00:00",
            label="LOW",
        ),
    ]
    run = given(cve_raw=[make_cve_page(cves, jan(31))])
    assert run("search_cves", "search_name", "cve_id") == to_multiset(
        [("keywords", "a"), ("recent", "a"), ("high_llm", "b")]
    )
    assert run(
        "search_cves", "cve_id", "row_rank", keywords=["LLM"], published_to=jan(2)
    ) == to_multiset([("b", 1), ("c", 2)])
    expected_ranking = to_multiset([(1, "b"), (2, "c"), (3, None), (4, "a")])
    assert (
        run("dash_top_cves", "row_rank", "cve_id")
        == run("top_relevant_cves", "row_rank", "cve_id")
        == expected_ranking
    )
    expected_severe = [(1, "b", 30, "LLM"), (2, "a", 7, "An AI Agent " + "é" * 88)]
    assert run(
        "top_severe_cves",
        "row_rank",
        "cve_id",
        "days_since_published",
        "description_preview",
    ) == to_multiset(expected_severe)
    expected_summary = [
        ("HIGH", 2, 7.3),
        ("high", 1, 7.3),
        ("LOW", 1, 7.3),
        ("UNKNOWN", 1, None),
    ]
    assert run(
        "cve_severity_summary", "severity", "cve_count", "avg_cvss"
    ) == to_multiset(expected_summary)


def test_cve_revisions_are_ordered_by_modified_time_not_fetch_time(given):
    def make_revision_page(day, last_modified, score, source="vuln_api_recent"):
        return make_cve_page(
            [make_cve("a", score=score, lastModified=last_modified)], jan(day), source
        )

    pages = [
        make_revision_page(9, "2024-01-01", 5.0),
        make_revision_page(3, "2024-01-02", None),
        make_revision_page(4, "2024-01-03T01:00+01:00", 1.0),
        make_revision_page(5, "2024-01-03", 9.0, "vuln_api_a"),
        make_revision_page(5, "2024-01-03", 2.0, "vuln_api_b"),
        make_revision_page(6, "2024-01-04", 9.0),
        make_revision_page(7, "unknown", 9.9),
    ]
    columns = (
        "revision_no",
        "first_seen_at",
        "cvss_score",
        "previous_score",
        "previous_severity",
        "score_raised",
    )
    assert given(cve_raw=pages * 2)("cve_revision_history", *columns) == to_multiset(
        [
            (1, jan(9), 5.0, None, None, False),
            (2, jan(3), None, 5.0, "MEDIUM", False),
            (3, jan(4), 9.0, 5.0, "UNKNOWN", True),
            (4, jan(6), 9.0, 9.0, "CRITICAL", False),
        ]
    )


def test_issue_filtering_pagination_and_rankings(given):
    jan_1_timestamps = {"updated_at": "2024-01-01", "created_at": "2024-01-01"}
    labelled_issues = [
        make_issue(
            1, "closed", ["security", "vulnerability", "cve", "cve"], **jan_1_timestamps
        ),
        make_issue(2, "Open", ["cve"], updated_at="2024-01-02"),
        make_issue(None, None, ["security"], **jan_1_timestamps),
        make_issue(4, "closed", ["CVE"]),
    ]
    contributors = [
        {"login": login, "contributions": count}
        for login, count in zip([None, *"bazyx"], [5, 5, 5, None, 9, 1])
    ]
    emptied_repo_pages = [
        make_page(contributors, jan(1), repo_name="o/x"),
        make_page([], jan(2), repo_name="o/x"),
    ]
    run = given(
        issues_raw=[
            make_page(labelled_issues, jan(3)),
            make_page(
                [make_issue(number) for number in range(101)], jan(3), repo_name="o/big"
            ),
        ],
        contributors_raw=[make_page(contributors, jan(1)), *emptied_repo_pages],
    )
    expected_security = [
        ("security_any", 1, 1, 2),
        ("security_any", 2, 1, 1),
        ("security_any", 3, 1, None),
    ]
    expected_open = [
        ("open", number + 1, 1 if number < 100 else 2, number) for number in range(101)
    ]
    columns = ("filter_name", "row_rank", "page_no", "issue_id")
    assert run("filter_issues", *columns) == to_multiset(
        [*expected_security, ("security_all", 1, 1, 1), *expected_open]
    )
    assert run(
        "filter_issues", "issue_id", state="closed", any_label=["CVE", "x"]
    ) == to_multiset([(4,)])
    assert run("recent_security_issues", "row_rank", "issue_number") == to_multiset(
        [(1, 1), (2, None), (3, 2)]
    )
    assert run("issues_by_label") == to_multiset(
        [("security", 2, 0), ("vulnerability", 1, 0), ("cve", 2, 0), ("CVE", 1, 0)]
    )
    assert run("dash_issue_overview") == to_multiset([(101, 2, 0, 3, 105)])
    assert run("top_contributors", "row_rank", "login") == to_multiset(
        enumerate(["y", "a", "b", None, "x"], start=1)
    )


def test_package_rankings_use_query_specific_tiebreakers(given):
    tied_packages = [
        package(name, description=None, downloads=count)
        for name, count in (("a", None), ("b", 7), (None, 7))
    ]
    run = given(
        packages_raw=[
            make_page(
                [
                    *tied_packages,
                    package("z", description="seed", downloads=1),
                    package("ok"),
                ],
                jan(1),
            )
        ]
    )
    expected_ranking = to_multiset([(1, "z"), (2, "b"), (3, None), (4, "a")])
    assert run("dash_suspicious_packages", "row_rank", "package_id") == expected_ranking
    assert run("top_risky_packages", "row_rank", "package_id") == expected_ranking
    assert run("top_threats", "row_rank", "package_id") == to_multiset(
        [(1, "z"), (2, "a"), (3, "b"), (4, None)]
    )
    assert ("CRYPTO_KEYWORDS, SHORT_DESCRIPTION",) in run(
        "dash_suspicious_packages", "flags_text"
    )


def test_quality_log_preserves_first_results_for_each_snapshot(given, tmp_path):
    fresh_package = package("a", name="", updated_at="2024-01-01T08:00:00Z")
    initial_pages = [
        make_page(
            [fresh_package, fresh_package, package(None), package(None, name=None)],
            jan(2),
        )
    ] * 2 + [make_page("[", jan(2))]
    columns = (
        "checked_at",
        "check_name",
        "column_name",
        "passed",
        "observed",
        "total_rows",
    )
    output_dir = str(tmp_path)
    expected = [
        (jan(2), "row_count_range", None, True, 2.0, 4),
        (jan(2), "unique", "package_id", False, 2.0, 4),
        (jan(2), "not_null", "package_id", False, 0.5, 4),
        (jan(2), "not_null", "name", False, 0.25, 4),
        (jan(2), "freshness", "updated_at", True, 24.0, 4),
    ]
    assert given(packages_raw=initial_pages)(
        "quality_results_log", *columns, output_dir=output_dir
    ) == to_multiset(expected)
    expected += [
        (jan(3), "row_count_range", None, False, 1.0, 0),
        (jan(3), "unique", "package_id", True, 0.0, 0),
        *((jan(3), "not_null", name, True, 0.0, 0) for name in ("package_id", "name")),
        (jan(3), "freshness", "updated_at", False, None, 0),
    ]
    run = given(packages_raw=[*initial_pages, make_page([], jan(3))])
    for _ in range(2):
        assert run(
            "quality_results_log", *columns, output_dir=output_dir, min_rows=3
        ) == to_multiset(expected)
    details = [
        json.loads(text)
        for (text,) in run("quality_results_log", "details", output_dir=output_dir)
    ]
    assert any(
        detail.items()
        >= {"column_name": "name", "null_names": 1, "max_null_share": 0}.items()
        for detail in details
    )


def test_bronze_audits_include_duplicate_pages_and_schema_drift_excludes_them(given):
    duplicate_page = make_page(
        [{"id": None, "ID": "a", "publisher": {"inner": 1}}, {"id": "b"}], jan(1)
    )
    run = given(
        packages_raw=[
            duplicate_page,
            duplicate_page,
            make_page([{"id": "c"}], jan(2)) | {"record_count": None},
            make_page('[{"x": 1', jan(2)),
        ],
        repository_raw=[
            *(
                make_page(
                    {"full_name": "o/a", "stargazers_count": day},
                    jan(day),
                    repo_name="o/a",
                )
                for day in range(1, 7)
            ),
            make_page({"message": "gone"}, jan(6), repo_name="o/b"),
        ],
    )
    audit = run("ingest_audit")
    assert {
        ("packages_raw", "registry", 4, 3),
        ("packages_raw", None, 4, 3),
        ("cve_raw", None, 0, 0),
    } <= set(audit)
    assert audit.total() == 9
    expected_fetches = [
        ("packages_raw", 1, None, jan(2), 2, 1),
        ("packages_raw", 2, None, jan(1), 2, 2),
    ]
    expected_order = [("o/a", 6), ("o/b", 6), ("o/a", 5), ("o/a", 4), ("o/a", 3)]
    expected_fetches += [
        ("repository_raw", rank, name, jan(day), 1, 1)
        for rank, (name, day) in enumerate(expected_order, start=1)
    ]
    columns = (
        "table_name",
        "row_rank",
        "repo_name",
        "fetched_at",
        "responses",
        "records",
    )
    assert run("recent_fetches", *columns) == to_multiset(expected_fetches)
    assert run("recent_repo_snapshots", "row_rank", "stars") == to_multiset(
        enumerate([6, 5, 4, 3, 2], start=1)
    )
    assert run("payload_schema_drift") == to_multiset(
        [
            ("packages_raw", "id", True, 3, jan(1), jan(2)),
            ("packages_raw", "ID", False, 1, jan(1), jan(1)),
            ("packages_raw", "publisher", True, 1, jan(1), jan(1)),
            *(
                ("repository_raw", name, True, 6, jan(1), jan(6))
                for name in ("full_name", "stargazers_count")
            ),
            ("repository_raw", "message", False, 1, jan(6), jan(6)),
        ]
    )


def test_reports_retried_and_missing_pages(given):
    throttled = make_response(
        None, status=429, headers=[("X-RateLimit-Remaining", "0")]
    )
    responses = [
        throttled,
        throttled,
        make_response([], at=jan(31, 2)),
        make_response("<html>", page_no=3),
    ]
    run = given(api_responses=[*responses, make_response([], fetch_id=2)])
    assert run("fetch_reliability") == to_multiset([("registry", 3, 4, 2, 1, 1, 1, 0)])
    assert run("incomplete_fetches") == to_multiset(
        [(1, "registry", "/packages", 3, 2)]
    )


def test_payloads_with_trailing_content_are_malformed(given):
    # Synthetic JSON injection payloads.
    malicious_payloads = [
        '[{"id":"a"}],"x":1',
        '[{"id":"a"}],"_end":true} junk',
        '[],"payload":[{"id":"evil"}]',
    ]
    run = given(
        packages_raw=[make_page(text, jan(1)) for text in malicious_payloads],
        api_responses=[
            make_response([]),
            *(make_response(text, at=jan(31, 2)) for text in malicious_payloads),
        ],
    )
    assert run("silver_packages") == to_multiset([])
    assert ("packages_raw", 3) in run(
        "check_bronze_contracts", "table_name", "broken_rows"
    )
    assert run("ingest_package_registry", "raw_data") == to_multiset([("[]",)])

import json

import pytest

from feedwarden.sources import landing
from feedwarden.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    collect_by_key,
    jan,
    make_response,
    collect_multiset,
    table,
)


def test_selects_latest_valid_response_with_first_attempt_timestamp(spark):
    responses = [
        make_response(None, status=503, at=jan(30, 23, 59)),
        make_response(["early"], at=jan(31, 1)),
        make_response(["a"], at=jan(31, 2)),
        make_response(["b"], at=jan(31, 2), status=203),
        make_response(["b"], at=jan(31, 2)),
        make_response(["error"], at=jan(31, 3), status=429),
        # Synthetic truncated response body.
        make_response('["cut', at=jan(31, 4)),
        make_response([], page_no=3),
    ]
    pages_df = landing.extract_registry_pages(
        table(spark, "api_responses", responses * 2)
    )
    metadata = ("registry", jan(30, 23, 59), "2024-01-30", 200)
    assert collect_multiset(pages_df) == to_multiset(
        [('["b"]', *metadata, 1), ("[]", *metadata, 0)]
    )


def test_issue_pagination_stops_at_partial_page_and_rejects_gaps(spark):
    page_sizes = {
        "short": {1: 100, 2: 40, 3: 100},
        "empty": {1: 100, 2: 0, 3: 100},
        "long": dict.fromkeys(range(1, 8), 100),
        "gap": {1: 100, 3: 40},
        "unfinished": {1: 100, 2: 100},
        "headless": {2: 40},
    }
    responses = [
        make_response(
            [{}] * size,
            source=f"repo_api_{feed}",
            endpoint=f"/repos/octo/{name}/{feed}",
            page_no=page_no,
        )
        for feed in ("issues", "releases")
        for name, pages in page_sizes.items()
        for page_no, size in pages.items()
    ]
    counts_df = (
        landing.extract_repository_pages(table(spark, "api_responses", responses))
        .groupBy("source", "repo_name")
        .count()
    )
    issues_df, releases_df = (
        counts_df.filter(counts_df.source == f"repo_api_{feed}")
        for feed in ("issues", "releases")
    )
    assert collect_by_key(issues_df, "repo_name", "count") == {
        "octo/short": 2,
        "octo/empty": 1,
        "octo/long": 5,
    }
    assert sum(collect_by_key(releases_df, "repo_name", "count").values()) == 17


def test_keeps_empty_cve_lookups_and_drops_empty_searches(spark):
    bodies = {
        "vuln_api_cve_CVE-2024-0001": {"vulnerabilities": []},
        "vuln_api_search_agent": {"vulnerabilities": []},
        "vuln_api_search_notice": {"message": "slow down"},
        "vuln_api_recent": {"vulnerabilities": [{}, {}]},
    }
    responses = [make_response(body, source=source) for source, body in bodies.items()]
    pages_df = landing.cve_pages(table(spark, "api_responses", responses))
    assert collect_by_key(pages_df, "source", "record_count") == {
        "vuln_api_cve_CVE-2024-0001": 0,
        "vuln_api_recent": 2,
    }


def test_landed_responses_round_trip_without_data_loss(spark, tmp_path):
    bodies = [None, "", ' \t{"a":\r\n"\u2028😀\\n"} ', "x" * 100_000]
    header = "X-RateLimit-Remaining"
    rate_limit_headers = [
        [(header.lower(), "007")],
        [(header, "-1"), (header, "5")],
        [],
        None,
    ]
    fetched_at = jan(31).replace(microsecond=123456)
    responses = [
        make_response(body, fetch_id=i, at=fetched_at, headers=rate_limit_headers[i])
        for i, body in enumerate(bodies)
    ]
    responses.append(make_response("[]", status=404))
    lines = [
        json.dumps(response | {"fetched_at": f"{fetched_at.isoformat()}Z"})
        for response in responses
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "responses.json").write_text("\n".join(lines))

    loaded_df = landing.filter_successful_responses(
        landing.read_landed_responses(Warehouse(spark, tmp_path))
    )
    expected = to_multiset(
        (body, fetched_at, remaining)
        for body, remaining in zip(bodies, [7, None, None, None])
    )
    assert (
        collect_multiset(loaded_df, "body", "fetched_at", "rate_limit_remaining")
        == expected
    )


def test_malformed_landed_file_fails_fast(spark, tmp_path):
    # Synthetic truncated JSON line.
    (tmp_path / "responses.json").write_text(
        '{"fetch_id": 1, "status_code": 200, "body": "['
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        landing.read_landed_files(spark, str(tmp_path)).collect()

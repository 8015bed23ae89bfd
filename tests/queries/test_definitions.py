"""Check that each query with a SQL definition matches it exactly on the sample tables plus edge-case rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from feedwarden.queries import get_all_queries
from feedwarden.queries.definitions import has_definition, get_sql_definition
from tests.support import (
    to_multiset,
    make_cve,
    make_cve_page,
    jan,
    package,
    make_page,
    get_physical_plan,
    make_response,
    create_sql_engine,
    write_tables,
)

FORBIDDEN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def make_edge_case_rows():
    """Return synthetic sparse, extreme and malformed rows, keyed by table name."""
    repo_fields = {"repo_name": "Odd/Repo"}
    url = "https://code.example/odd/repo"
    repository = {"full_name": "Odd/Repo", "forks_count": 4}
    return {
        "packages_raw": [
            make_page(
                [
                    {},
                    {"id": "bare"},
                    None,
                    7,
                    package("", name="", description="", repository=url),
                ],
                jan(30),
            ),
            make_page(
                [
                    package(
                        "huge",
                        name="😀-seed",
                        description="é" * 70_000,
                        downloads=2**53,
                        verified=False,
                    )
                ],
                jan(30),
            ),
            make_page([package("bare", publisher=None, description="")], jan(20)),
            make_page([package("bare", publisher="")], jan(10)),
            make_page("[{", jan(12)),
        ],
        "cve_raw": [
            make_cve_page([{}, {"id": "bare"}], jan(25, 0)),
            make_cve_page(
                [make_cve("cve-2024-0001", score=-2.5, urls=[url, f"{url}.git", None])],
                jan(25, 0),
            ),
            make_cve_page(
                [
                    make_cve(
                        "CVE-2024-0002",
                        score=99.9,
                        label="",
                        text="LLM " * 5000,
                        urls=[url],
                    )
                ],
                jan(24, 23, 59),
            ),
            make_page(
                {"vulnerabilities": [None, {"cve": None}, {}]},
                jan(3),
                source="vuln_api_recent",
            ),
            make_page(
                [{"vulnerabilities": [{"cve": make_cve("in-an-array")}]}],
                jan(3),
                source="vuln_api_recent",
            ),
        ],
        "repository_raw": [
            *(
                make_page(
                    repository | {"stargazers_count": stars}, jan(3), **repo_fields
                )
                for stars in (9, 10, None, "11")
            ),
            make_page([repository], jan(4), **repo_fields),
        ],
        "issues_raw": [
            make_page(
                [
                    {},
                    {},
                    {
                        "state": "open",
                        "labels": [None, {"name": "cve"}, {"name": "cve"}],
                    },
                ],
                jan(9),
                **repo_fields,
            ),
            make_page(
                [{"state": "open", "labels": [{"name": "bug"}]}],
                jan(9),
                repo_name="odd/emptied",
            ),
            make_page("[{", jan(21), repo_name="odd/emptied"),
        ],
        "releases_raw": [
            make_page(
                [
                    {},
                    {
                        "body": "xCVE-2024-0001.",
                        "published_at": "2023-12-31T23:00:00-05:00",
                    },
                ],
                jan(9),
            )
        ],
        "contributors_raw": [
            make_page(
                [{}, None, {"login": "", "contributions": -1}], jan(9), **repo_fields
            )
        ],
        "repo_events_raw": [
            make_page([{"id": "odd"}, {}], jan(9), repo_name=name)
            for name in ("odd/b", "odd/a")
        ],
        "api_responses": [
            make_response(
                "null", source="repo_api_issues", endpoint="/repos/odd/repo/issues"
            ),
            make_response({}, source="repo_api_repository", endpoint="/repos/odd"),
            make_response(
                [1, 2], source="vuln_api_cve_odd", endpoint="/cves", page_no=3
            ),
        ],
        "package_downloads": [
            ("odd", date(2024, 1, day), n)
            for day, n in ((1, None), (2, 5), (2, None), (9, -4))
        ],
        "package_reviews": [
            (-1, None, None, "BLOCKED", None, None),
            (-2, "bare", None, " cleared", "", jan(10)),
        ],
    }


@pytest.fixture(scope="module")
def folder(spark, samples, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"), samples / "sf0.01", **make_edge_case_rows()
    )


@pytest.fixture(scope="module")
def results(spark, folder, request):
    """Run the selected queries concurrently, since a single query on so few rows would leave most cores idle."""

    def run_query(name):
        result_df = get_all_queries()[name](spark, folder)
        return result_df, result_df.collect()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if has_definition(name)]
)
def test_query_matches_sql_definition(folder, results, name):
    expected = create_sql_engine(folder).sql(get_sql_definition(name))
    result_df, rows = results[name].result()
    assert rows
    assert result_df.columns == expected.columns
    assert to_multiset(rows) == to_multiset(expected.fetchall())
    assert not [
        node for node in FORBIDDEN_NODES if node in get_physical_plan(result_df)
    ]

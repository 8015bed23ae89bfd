from unittest import mock

import pytest

from feedwarden.plans import daily
from feedwarden.plans.refresh import run_refresh
from feedwarden.queries.cves import top_severe_cves
from feedwarden.queries.definitions import get_sql_definition, prepend_sql_dependencies
from feedwarden.queries.packages import dash_suspicious_packages
from feedwarden.reports.summary import latest_summaries
from feedwarden.sources import landing
from feedwarden.sources.warehouse import Warehouse
from tests.support import (
    AS_OF,
    to_multiset,
    collect_by_key,
    make_cve,
    make_cve_page,
    jan,
    package,
    make_page,
    get_physical_plan,
    make_response,
    collect_multiset,
    create_sql_engine,
    table,
    write_tables,
)

# Maps each table written by the daily job to its reference SQL definition.
DEFINITIONS = {
    "packages": "silver_packages",
    "packages_scd": "silver_package_history",
    "cve_details": "silver_cve_details",
    "repo_metrics": "silver_repo_metrics",
    "issues": "silver_issues",
    "releases": "silver_releases",
    "daily_security_summary": "gold_daily_summary",
    "package_risk_scores": "gold_package_risk_scores",
    "suspicious_packages": "gold_review_queue",
}
REFRESH_DEFINITIONS = {
    "packages": "refresh_packages",
    "cve_details": "refresh_cve_details",
    "repo_metrics": "refresh_repo_metrics",
    "package_risk_scores": "refresh_risk_scores",
}


def create_engine_with_extra_rows(input_dir, queries_by_table):
    """Create a SQL engine with each query's results appended to the corresponding bronze table."""
    engine = create_sql_engine(input_dir)
    for name, query in queries_by_table.items():
        resolved_query = prepend_sql_dependencies(query)
        engine.sql(
            f"CREATE TABLE all_{name} AS FROM {name} SELECT * REPLACE (fetched_at::TIMESTAMP AS fetched_at)"
        )
        engine.sql(f"INSERT INTO all_{name} BY NAME {resolved_query}")
        engine.sql(f"CREATE OR REPLACE VIEW {name} AS FROM all_{name}")
    return engine


def assert_stored(warehouse, engine, definitions):
    for name, definition in definitions.items():
        expected = engine.sql(get_sql_definition(definition))
        assert collect_multiset(warehouse.read(name), *expected.columns) == to_multiset(
            expected.fetchall()
        ), name


def assert_daily_tables(warehouse, input_dir):
    ingest_queries = {
        "packages_raw": "SELECT * FROM ingest_package_registry",
        "cve_raw": "SELECT * FROM ingest_cve_feed",
    }
    for name in landing.REPOSITORY_SOURCES:
        ingest_queries[name] = (
            f"SELECT * EXCLUDE (table_name) FROM ingest_repository_feeds WHERE table_name = '{name}'"
        )
    assert_stored(
        warehouse,
        create_engine_with_extra_rows(input_dir, ingest_queries),
        DEFINITIONS | {name: name for name in ingest_queries},
    )


def make_small_input(spark, input_dir):
    """Write a small input dataset with API responses for one new package and one new CVE, and no releases table."""
    source = Warehouse(spark, str(input_dir))
    tables = {
        "packages_raw": [make_page([package("old")], jan(1))],
        "cve_raw": [make_cve_page([make_cve("old")], jan(1))],
        "repository_raw": [],
        "issues_raw": [make_page([{"state": "open"}], jan(1))],
        "api_responses": [
            make_response([package("new")]),
            make_response(
                {
                    "vulnerabilities": [
                        {"cve": make_cve("new", score=9.9, label="CRITICAL")}
                    ]
                },
                source="vuln_api_recent",
            ),
            make_response(
                [], source="repo_api_issues", endpoint="/repos/octo/kit/issues"
            ),
        ],
    }
    for name, rows in tables.items():
        source.replace(name, table(spark, name, rows))
    return source.root


def test_run_resumed_after_interruption_matches_reference_sql(
    spark, samples, warehouse
):
    input_dir = str(samples / "sf0.001")
    with mock.patch.object(
        daily, "publish_packages", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        daily.run_daily(spark, input_dir, warehouse.root, AS_OF)
    assert not any(map(warehouse.exists, daily.LAYERS["gold"]))
    row_counts = collect_by_key(
        daily.run_daily(spark, input_dir, warehouse.root, AS_OF),
        "table_name",
        "row_count",
    )

    assert_daily_tables(warehouse, input_dir)
    table_names = ["packages_raw", "cve_raw", *landing.REPOSITORY_SOURCES, *DEFINITIONS]
    assert row_counts == {name: warehouse.read(name).count() for name in table_names}
    assert "from_json" not in get_physical_plan(
        dash_suspicious_packages(spark, warehouse.root)
    )


def test_second_daily_run_updates_tables_incrementally(
    spark, samples, tmp_path, warehouse
):
    input_dir = str(samples / "sf0.001")
    first_run_source = Warehouse(spark, write_tables(tmp_path / "in", input_dir))
    responses_df = first_run_source.read("api_responses")
    first_run_source.replace(
        "api_responses",
        responses_df.filter("source != 'registry' AND hash(fetch_id) > 0"),
    )

    daily.run_daily(spark, first_run_source.root, warehouse.root, jan(30, 6))
    daily.run_daily(spark, input_dir, warehouse.root, AS_OF)

    summaries_df = warehouse.read("daily_security_summary")
    assert collect_multiset(summaries_df, "computed_at") == to_multiset(
        [(jan(30, 6),), (AS_OF,)]
    )
    warehouse.replace("daily_security_summary", latest_summaries(summaries_df))
    assert_daily_tables(warehouse, input_dir)


def test_failed_feed_retains_previous_data_until_refresh(
    spark, tmp_path, warehouse, caplog
):
    input_dir = make_small_input(spark, tmp_path / "in")
    with mock.patch.object(landing, "cve_pages", side_effect=OSError("unreadable")):
        row_counts = collect_by_key(
            daily.run_daily(spark, input_dir, warehouse.root, AS_OF),
            "table_name",
            "row_count",
        )
    assert collect_multiset(warehouse.read("cve_details"), "cve_id") == to_multiset(
        [("old",)]
    )
    assert collect_multiset(warehouse.read("packages"), "package_id") == to_multiset(
        [("new",)]
    )
    assert row_counts["releases"] is None
    assert daily.get_failed_feeds(warehouse, "daily", AS_OF) == {
        "CVE": "OSError: unreadable"
    }
    quality_results = collect_by_key(warehouse.read("quality_results"), "check_name")
    assert (
        quality_results["unique"].run_at == AS_OF
        and '"duplicates":0' in quality_results["unique"].details
    )
    assert "CVE feed failed" in caplog.text
    assert "releases are skipped" in caplog.text

    locations_before = [warehouse.location(name) for name in ("issues", "packages_scd")]
    [row] = run_refresh(spark, input_dir, warehouse.root, AS_OF).collect()
    assert (row.total_cves, row.total_issues, row.security_score) == (2, 1, 97)
    assert [
        warehouse.location(name) for name in ("issues", "packages_scd")
    ] == locations_before
    assert warehouse.read("daily_security_summary").count() == 1
    assert collect_multiset(
        top_severe_cves(spark, warehouse.root), "cve_id", "days_since_published"
    ) == to_multiset([("new", 30)])

"""Test that reports stay correct after each step when jobs run sequentially against a shared warehouse."""

from datetime import date

from feedwarden.plans.ingest import apply_retention, import_bronze
from feedwarden.queries import cves, history, packages, quality, repositories, summary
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
    write_tables,
)

# Only the daily rules flag this package, and only while it is under 14 days old.
RECENT_PACKAGE = package("young", downloads=600, created_at="2024-01-25T00:00:00Z")
CRITICAL = make_cve("c", score=9.5)
FIRST_PAGES = {
    "packages_raw": [make_page([RECENT_PACKAGE, package("plain")], jan(27))],
    "cve_raw": [make_cve_page([CRITICAL], jan(day)) for day in (20, 21)],
    "contributors_raw": [make_page([{"login": "early"}], jan(27))],
}


def test_reports_stay_consistent_across_backfill_daily_job_refresh_and_merge(
    spark, tmp_path, warehouse
):
    input_dir = write_tables(tmp_path / "in", **FIRST_PAGES)
    root = warehouse.root

    def assert_reports(trend_days, critical_count, top_contributor):
        assert collect_multiset(
            packages.package_risk_profile(spark, root), "suspicious_packages"
        ) == to_multiset([(1,)])
        assert collect_multiset(cves.dash_cve_severity(spark, root)) == to_multiset(
            [("CRITICAL", critical_count)]
        )
        assert [
            row.summary_date.day
            for row in summary.dash_score_trend(spark, root).collect()
        ] == trend_days
        assert collect_multiset(
            repositories.top_contributors(spark, root), "login"
        ) == to_multiset([(top_contributor,)])

    summary.score_trend_backfill(spark, input_dir, root)
    repositories.silver_contributors(spark, input_dir, root)
    summary.daily_full_run(spark, input_dir, root, jan(28, 6))
    assert_reports([27], 1, "early")
    assert (
        packages.dash_suspicious_packages(
            spark, root, as_of=jan(28).replace(month=3)
        ).count()
        == 0
    )

    summary.scheduled_refresh_run(spark, input_dir, root, jan(28, 12))
    assert (
        summary.gold_daily_summary(spark, root, as_of=jan(28, 13))
        .first()
        .suspicious_packages
        == 1
    )
    assert collect_multiset(
        cves.cve_incremental_merge(spark, root, root), "cve_id", "merge_action"
    ) == to_multiset([("c", "KEPT")])
    assert_reports([27], 1, "early")

    next_batch = {
        "packages_raw": [
            make_page([RECENT_PACKAGE, package("plain", version="2")], jan(29))
        ],
        "cve_raw": [
            make_cve_page([make_cve("late", score=9.5)], jan(3)),
            FIRST_PAGES["cve_raw"][0],
        ],
        "contributors_raw": [make_page([{"login": "recent"}], jan(29))],
    }
    write_tables(input_dir, input_dir, **next_batch)
    assert (
        collect_by_key(
            summary.daily_full_run(spark, input_dir, root, jan(30, 6)),
            "table_name",
            "row_count",
        )["cve_raw"]
        == 4
    )
    assert_reports([27, 29], 2, "recent")
    assert quality.check_trend(spark, root).first().summary_date == date(2024, 1, 29)
    assert [
        row.summary_date.day
        for row in summary.published_score_series(spark, root).collect()
    ] == [28, 30]
    assert "from_json" not in get_physical_plan(cves.dash_cve_severity(spark, root))


def test_reports_extend_stored_history_and_expired_partitions_are_not_reimported(
    spark, tmp_path, warehouse
):
    old_page = make_page([package("a")], jan(1).replace(year=2022))
    new_page = make_page([package("a", version="2")], jan(1))
    source = Warehouse(spark, write_tables(tmp_path / "in", packages_raw=[old_page]))
    import_bronze(source, warehouse, ["packages_raw"])
    history.silver_package_history(spark, warehouse.root, warehouse.root)
    apply_retention(warehouse, warehouse, AS_OF)
    write_tables(source.root, packages_raw=[old_page, new_page])
    import_bronze(source, warehouse, ["packages_raw"])
    assert warehouse.read("packages_raw").count() == 1
    assert history.history_stats(spark, warehouse.root).collect() == [(2, 1, 1, 1)]


def test_consecutive_daily_runs_are_point_in_time_correct_and_idempotent(
    spark, tmp_path, warehouse
):
    snapshots = [
        make_page([package("plain", version=str(hour))], jan(30, hour))
        for hour in (6, 20)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        **FIRST_PAGES
        | {"packages_raw": [*FIRST_PAGES["packages_raw"], *snapshots, snapshots[0]]},
        api_responses=[
            make_response(
                [package("plain", version="20"), package("landed"), package("also")]
            )
        ],
    )
    columns = (
        "computed_at",
        "suspicious_packages",
        "total_packages",
        "bronze_rows",
        "history_versions",
    )
    expected = to_multiset([(jan(30, 6), 1, 2, 4, 2), (AS_OF, 0, 3, 8, 6)])
    for _ in range(2):
        assert (
            collect_multiset(
                summary.consecutive_daily_runs(
                    spark, input_dir, warehouse.root, days=2
                ),
                *columns,
            )
            == expected
        )

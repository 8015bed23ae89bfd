from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from feedwarden.plans import incremental
from feedwarden.plans.ingest import apply_retention
from feedwarden.sources.ledger import IncompleteInputError
from feedwarden.tables import cves, repositories
from feedwarden.tables.history import package_history
from feedwarden.tables.lake import Lake
from tests.support import (
    AS_OF,
    to_multiset,
    collect_by_key,
    make_cve,
    make_cve_page,
    jan,
    package,
    make_page,
    collect_multiset,
    table,
)


def make_packages_page(day, minute=0, **versions):
    return make_page(
        [package(name, version=version) for name, version in versions.items()],
        jan(day, minute=minute),
    )


def make_repo_metrics_page(repo_name, day, stars):
    return make_page(
        {"full_name": repo_name, "stargazers_count": stars},
        jan(day),
        repo_name=repo_name,
    )


@pytest.mark.parametrize(
    ("new_pages", "expected"),
    [
        (
            [make_packages_page(1, 30, a="2")],
            [("a", "1", False), ("a", "2", True), ("b", "1", True)],
        ),
        (
            [make_packages_page(1, 30, a="2"), make_packages_page(1, 30, c="1")],
            [("a", "1", False), ("a", "2", True), ("b", "1", True), ("c", "1", True)],
        ),
        (
            [make_packages_page(1, c="1")],
            [("a", "1", True), ("b", "1", True), ("c", "1", True)],
        ),
    ],
)
def test_incremental_batch_within_same_hour_preserves_history(
    spark, warehouse, new_pages, expected
):
    incremental.update_package_history(
        table(spark, "packages_raw", [make_packages_page(1, a="1", b="1")]), warehouse
    )
    merged_df = incremental.update_package_history(
        table(spark, "packages_raw", new_pages), warehouse
    )
    assert collect_multiset(
        merged_df, "package_id", "version", "is_current"
    ) == to_multiset(expected)


@pytest.mark.parametrize("has_ledger", [True, False])
def test_rejects_late_page_without_subsequent_pages(spark, warehouse, has_ledger):
    initial_pages_df = table(
        spark,
        "packages_raw",
        [make_packages_page(day, a=str(day)) for day in (1, 5, 9)],
    )
    if has_ledger:
        incremental.update_package_history(initial_pages_df, warehouse)
    else:
        warehouse.replace(incremental.HISTORY_TABLE, package_history(initial_pages_df))
    with pytest.raises(IncompleteInputError):
        incremental.update_package_history(
            table(spark, "packages_raw", [make_packages_page(3, a="3")]), warehouse
        )
    assert collect_multiset(
        warehouse.read(incremental.HISTORY_TABLE)
    ) == collect_multiset(package_history(initial_pages_df))


def test_history_matches_full_rebuild_after_new_and_late_pages(spark, warehouse):
    pages = []
    for batch in (
        [make_packages_page(1, a="1")],
        [make_packages_page(5, a="2", b="1")],
        [make_packages_page(3, a="2")],
        [make_packages_page(1, b="0")],
    ):
        pages += batch
        bronze_df = table(spark, "packages_raw", pages)
        assert collect_multiset(
            incremental.update_package_history(bronze_df, warehouse)
        ) == collect_multiset(package_history(bronze_df))

    location = warehouse.location(incremental.HISTORY_TABLE)
    incremental.update_package_history(bronze_df, warehouse)
    assert warehouse.location(incremental.HISTORY_TABLE) == location


def test_history_survives_interrupted_write_and_snapshot_expiry(spark, warehouse):
    def write_and_interrupt(name, write):
        write(f"{warehouse.root}/{name}/000002-stopped")
        raise InterruptedError

    old_df, new_df = (
        table(spark, "packages_raw", [snapshot])
        for snapshot in (
            make_packages_page(1, a="1", b="1"),
            make_packages_page(2, a="2"),
        )
    )
    incremental.update_package_history(old_df, warehouse)
    with mock.patch.object(
        warehouse, "add_version", write_and_interrupt
    ), pytest.raises(InterruptedError):
        incremental.update_package_history(new_df, warehouse)
    assert collect_multiset(
        incremental.update_package_history(new_df, warehouse)
    ) == collect_multiset(package_history(old_df.union(new_df)))


def test_merges_into_externally_written_history(spark, warehouse):
    old_df, new_df = (
        table(spark, "packages_raw", [snapshot])
        for snapshot in (
            make_packages_page(1, a="1", b="1"),
            make_packages_page(2, a="2"),
        )
    )
    warehouse.replace(incremental.HISTORY_TABLE, package_history(old_df))
    assert collect_multiset(
        incremental.update_package_history(new_df, warehouse)
    ) == collect_multiset(package_history(old_df.union(new_df)))


def test_incremental_updates_match_full_rebuild(spark, warehouse):
    def make_issues_page(repo_name, day, *ids):
        return make_page(
            [
                {"id": issue_id, "state": "open", "created_at": "2024-01-01"}
                for issue_id in ids
            ],
            jan(day),
            repo_name=repo_name,
        )

    def make_scored_cve_page(day, *ids):
        return make_cve_page(
            [make_cve(cve_id, score=float(day)) for cve_id in ids], jan(day)
        )

    batches_by_day = {
        10: (
            [
                make_issues_page("o/a", 2, 1, 2),
                make_issues_page("o/b", 5, 3),
                make_issues_page("o/c", 1, 4),
            ],
            [make_scored_cve_page(2, "x", None), make_scored_cve_page(5, "y")],
        ),
        11: (
            [make_issues_page("o/a", 11), make_issues_page("o/d", 11, 5)],
            [make_scored_cve_page(11, "x", "z", None)],
        ),
        12: (
            [make_issues_page("o/b", 3, 6), make_issues_page("o/b", 5, 7)],
            [make_scored_cve_page(3, "x", "y", "late")],
        ),
        13: ([], []),
    }
    issue_pages, cve_pages = [], []
    for day, (new_issue_pages, new_cve_pages) in batches_by_day.items():
        issue_pages = issue_pages + new_issue_pages
        cve_pages = cve_pages + new_cve_pages
        as_of = jan(day)
        issue_pages_df = table(spark, "issues_raw", issue_pages)
        cve_pages_df = table(spark, "cve_raw", cve_pages)
        for updated_df, rebuilt_df in (
            (
                incremental.update_issues(issue_pages_df, warehouse, as_of),
                repositories.issues(issue_pages_df, as_of),
            ),
            (
                incremental.update_releases(issue_pages_df, warehouse),
                repositories.releases(issue_pages_df),
            ),
            (
                incremental.update_cve_details(cve_pages_df, warehouse, as_of),
                cves.cve_details(cve_pages_df, as_of),
            ),
        ):
            assert collect_multiset(updated_df) == collect_multiset(rebuilt_df)


def test_rebuilds_table_overwritten_by_another_job(spark, warehouse):
    def run_update(**fetch_days):
        pages_df = table(
            spark,
            "cve_raw",
            [
                make_cve_page([make_cve(cve_id)], jan(day))
                for cve_id, day in fetch_days.items()
            ],
        )
        return {
            row.cve_id
            for row in incremental.update_cve_details(
                pages_df, warehouse, AS_OF
            ).collect()
        }

    run_update(first=1)
    assert run_update(second=3) == {"first", "second"}
    with pytest.raises(IncompleteInputError):
        run_update(late=2)
    warehouse.replace("cve_details", spark.range(1))
    assert run_update(late=2) == {"late"}


def test_incremental_repo_metrics_handle_timestamp_ties_and_late_pages(
    spark, warehouse
):
    batches = [
        [
            make_repo_metrics_page("o/a", 1, 10),
            make_repo_metrics_page("o/b", 2, 9),
            make_repo_metrics_page("o/b", 2, 100),
            make_page("{", jan(2)),
        ],
        [
            make_repo_metrics_page("o/a", 5, 15),
            make_repo_metrics_page("o/b", 5, 20),
            make_repo_metrics_page("o/c", 5, 1),
        ],
        [make_repo_metrics_page("o/a", 8, 17)],
        [make_repo_metrics_page("o/a", 6, 11)],
    ]
    for batch_count in range(1, len(batches) + 1):
        pages_df = table(spark, "repository_raw", sum(batches[:batch_count], []))
        updated_df = incremental.update_repo_metrics(pages_df, warehouse)
    assert collect_multiset(updated_df) == collect_multiset(
        repositories.repo_metrics(pages_df)
    )
    expected_deltas = {
        10: 0,
        100: 0,
        9: -91,
        None: None,
        15: 5,
        20: 11,
        1: 0,
        11: -4,
        17: 6,
    }
    assert collect_by_key(updated_df, "stars", "stars_delta") == expected_deltas


def test_incremental_run_skips_old_pages_and_writes_only_changed_rows(spark, warehouse):
    lake = Lake(spark, warehouse.root)

    def run_incremental_load(*days):
        warehouse.append_pages(
            "packages_raw",
            table(
                spark,
                "packages_raw",
                [make_packages_page(day, a=str(day)) for day in days],
            ),
        )
        warehouse.append_pages(
            "repository_raw",
            table(
                spark,
                "repository_raw",
                [make_repo_metrics_page("o/a", d, d) for d in days],
            ),
        )
        return (
            incremental.update_package_history(
                lake.read("packages_raw"), warehouse, lake.origin("packages_scd")
            ),
            incremental.update_repo_metrics(
                lake.read("repository_raw"), warehouse, lake.origin("repo_metrics")
            ),
        )

    run_incremental_load(1, 2)
    # Corrupt the already processed pages so that any attempt to read them fails.
    for path in Path(warehouse.root).glob("*_raw/*/*/*.parquet"):
        path.write_text("corrupted")
    history_df, metrics_df = run_incremental_load(5)
    assert collect_multiset(history_df, "version", "valid_to") == to_multiset(
        [("1", jan(2)), ("2", jan(5)), ("5", None)]
    )
    assert collect_multiset(metrics_df, "stars", "stars_delta") == to_multiset(
        [(1, 0), (2, 1), (5, 3)]
    )
    written_dfs = {
        name: spark.read.parquet(f"{warehouse.location(name)}/own")
        for name in ("packages_scd", "repo_metrics")
    }
    assert collect_multiset(written_dfs["packages_scd"], "version") == to_multiset(
        [("2",), ("5",)]
    )
    assert collect_multiset(written_dfs["repo_metrics"], "stars") == to_multiset([(5,)])


def test_cve_upsert_replaces_entire_row(spark, warehouse):
    def merge_cves(day, *records):
        merged_df = incremental.merge_new_cves(
            table(spark, "cve_raw", [make_cve_page(records, jan(day))]),
            warehouse,
            AS_OF,
        )
        return collect_multiset(merged_df, "cve_id", "cvss_score", "merge_action")

    first_result = merge_cves(
        1, make_cve("kept", score=1.0), make_cve("revised", score=9.0), make_cve(None)
    )
    assert first_result == to_multiset(
        [("kept", 1.0, "INSERTED"), ("revised", 9.0, "INSERTED")]
    )
    second_result = merge_cves(
        2, make_cve("revised", lastModified="2020-01-01"), make_cve("new")
    )
    assert second_result == to_multiset(
        [("kept", 1.0, "KEPT"), ("revised", None, "UPDATED"), ("new", None, "INSERTED")]
    )


def test_retention_keeps_cutoff_day_and_is_idempotent(spark, warehouse):
    days = [
        datetime(2023, 1, 30),
        datetime(2023, 1, 31),
        datetime(2023, 11, 1),
        datetime(2023, 11, 2),
    ]
    for name in ("cve_raw", "repo_events_raw"):
        warehouse.append_pages(
            name,
            table(spark, name, [make_page([], day) for day in days]).withColumn(
                "added", F.lit(1)
            ),
        )
    columns = ("table_name", "expired_rows", "kept_rows", "oldest_kept")

    first_run_df = apply_retention(warehouse, warehouse, AS_OF)
    assert collect_multiset(first_run_df, *columns) == to_multiset(
        [("cve_raw", 1, 3, "2023-01-31"), ("repo_events_raw", 3, 1, "2023-11-02")]
    )
    second_run_df = apply_retention(warehouse, warehouse, AS_OF)
    assert collect_multiset(second_run_df, *columns) == to_multiset(
        [("cve_raw", 0, 3, "2023-01-31"), ("repo_events_raw", 0, 1, "2023-11-02")]
    )
    assert collect_multiset(
        warehouse.read_evolved("repo_events_raw"), "ingestion_date", "added"
    ) == to_multiset([("2023-11-02", 1)])

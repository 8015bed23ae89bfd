"""Test that incremental nightly runs scale with the volume of new data, not the volume already stored."""

import random
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from feedwarden.plans import incremental, ingest
from feedwarden.sources.schemas import ENVELOPE
from feedwarden.sources.snapshots import latest_snapshot_days
from feedwarden.sources.warehouse import Warehouse
from feedwarden.tables import history
from tests.support import to_multiset, jan, package, make_page, collect_multiset, table


@pytest.fixture
def source(spark, tmp_path):
    source_warehouse = Warehouse(spark, str(tmp_path / "in"))
    source_warehouse.replace(
        "cve_raw",
        table(spark, "cve_raw", [make_page([day], jan(day)) for day in (1, 2, 2, 3)]),
    )
    return source_warehouse


def read_raw_cve_pages(warehouse):
    return collect_multiset(warehouse.read("cve_raw"), *ENVELOPE)


def test_incremental_import_skips_payload_comparison(source, warehouse):
    with mock.patch.object(
        ingest, "_likely_missing", side_effect=AssertionError("payloads were compared")
    ):
        for cutoff, expected_count in ((jan(2), 1), (jan(3), 3), (None, 4)):
            ingest.import_bronze(source, warehouse, ["cve_raw"], cutoff)
            assert warehouse.read("cve_raw").count() == expected_count
    assert read_raw_cve_pages(warehouse) == read_raw_cve_pages(source)


def test_import_avoids_duplicates_on_retry_and_includes_late_pages(
    spark, source, warehouse
):
    ingest.import_bronze(source, warehouse, ["cve_raw"], jan(2))
    with mock.patch.object(
        warehouse, "add_version", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        ingest.import_bronze(source, warehouse, ["cve_raw"], jan(3))
    ingest.import_bronze(source, warehouse, ["cve_raw"], jan(3))
    source.replace(
        "cve_raw",
        source.read("cve_raw").union(
            table(spark, "cve_raw", [make_page(["late"], jan(1))])
        ),
    )
    ingest.import_bronze(source, warehouse, ["cve_raw"])
    assert read_raw_cve_pages(warehouse) == read_raw_cve_pages(source)


def test_large_daily_partition_is_split_into_row_groups_for_parallel_reads(
    spark, warehouse
):
    # Use random synthetic payloads so that the data compresses poorly.
    rng = random.Random(0)
    pages = [make_page([rng.randbytes(4000).hex()], jan(1)) for _ in range(800)]
    warehouse.append_pages("cve_raw", table(spark, "cve_raw", pages))
    file_metadata = [
        pq.read_metadata(path) for path in Path(warehouse.root).rglob("*.parquet")
    ]
    row_group_sizes = [
        metadata.row_group(i).num_rows
        for metadata in file_metadata
        for i in range(metadata.num_row_groups)
    ]
    assert sum(row_group_sizes) == 800 and max(row_group_sizes) <= 400


def test_keeps_all_ingestion_dates_of_latest_snapshot(spark):
    ingestion_dates = ["2024-01-04", "2024-01-05", None]
    pages = [
        make_page([], jan(1)),
        *(make_page([], jan(5)) | {"ingestion_date": day} for day in ingestion_dates),
    ]
    latest_df = latest_snapshot_days(table(spark, "packages_raw", pages))
    assert collect_multiset(latest_df, "ingestion_date") == to_multiset(
        (day,) for day in ingestion_dates
    )


def test_in_order_snapshot_merges_in_one_pass_and_preserves_version_scores(
    spark, warehouse
):
    def update_history(day, **downloads):
        records = [
            package(name, version=f"{name == 'edited' and day}", downloads=n)
            for name, n in downloads.items()
        ]
        pages_df = table(
            spark,
            "packages_raw",
            [
                make_page(
                    [record | {"created_at": "2024-01-01"} for record in records],
                    jan(day),
                )
            ],
        )
        return incremental.update_package_history(pages_df, warehouse)

    update_history(1, edited=0, same=0, aged=600)
    with mock.patch.object(
        history, "checkpoint", side_effect=AssertionError("records were stored")
    ):
        versions = update_history(2, edited=600, same=600, aged=0).collect()
    flagged_versions = {
        (row.package_id, row.valid_from)
        for row in versions
        if "NEW_WITH_HIGH_DOWNLOADS" in row.risk_flags
    }
    assert flagged_versions == {("aged", jan(1)), ("edited", jan(2))}
    assert [row.risk_score - len(row.risk_flags) for row in versions] == [0] * 4

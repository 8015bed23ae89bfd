import pyarrow.parquet as pq
import pytest

from feedwarden.plans.publishing import publish_validated_tables
from feedwarden.quality.gate import QualityError, publish_if_valid
from feedwarden.quality.suites import get_publish_checks
from feedwarden.queries import quality
from tests.support import (
    to_multiset,
    collect_by_key,
    make_df,
    jan,
    package,
    make_page,
    collect_multiset,
    write_tables,
)


def make_keys_df(spark, key_column, *values):
    return make_df(spark, f"{key_column} string", [(value,) for value in values])


def test_failed_validation_preserves_existing_table(spark, warehouse):
    suite = get_publish_checks("packages")
    publish_if_valid(
        warehouse, "packages", make_keys_df(spark, "package_id", "a"), suite
    )
    with pytest.raises(QualityError, match="unique") as exc_info:
        publish_if_valid(
            warehouse, "packages", make_keys_df(spark, "package_id", None, None), suite
        )
    assert (exc_info.value.result.observed, len(exc_info.value.results)) == (1, 2)
    assert warehouse.read("packages").collect() == [("a",)]


@pytest.mark.parametrize("report_only", [False, True])
def test_tables_are_validated_independently(spark, warehouse, report_only):
    candidates = {
        "packages": make_keys_df(spark, "package_id", "a", "b"),
        "cve_details": make_keys_df(spark, "cve_id"),
    }
    results_df = publish_validated_tables(candidates, warehouse, report_only)
    expected_cve_rows = (
        [("cve_details", True)] * 3 if report_only else [("cve_details", False)]
    )
    assert collect_multiset(results_df, "table_name", "published") == to_multiset(
        [("packages", True)] * 3 + expected_cve_rows
    )
    assert (warehouse.exists("packages"), warehouse.exists("cve_details")) == (
        True,
        report_only,
    )


def test_package_quality_report_records_failures_without_raising(spark, tmp_path):
    page = make_page(
        [package("a"), package("a", name=""), package(None, name=None), package(None)],
        jan(2),
    )
    input_dir = write_tables(
        tmp_path,
        packages_raw=[make_page([], jan(1)), page, page, make_page("[", jan(2))],
    )
    report_df = quality.package_quality_report(spark, input_dir)
    assert collect_multiset(
        report_df, "check_name", "passed", "observed", "failed_checks", "pass_rate"
    ) == to_multiset(
        [
            ("row_count_range", True, 2, 2, 1 / 3),
            ("unique", False, 2, 2, 1 / 3),
            ("not_null", False, 3, 2, 1 / 3),
        ]
    )


def test_bronze_contracts_report_violations_and_quarantine_malformed_pages(
    spark, tmp_path, warehouse
):
    valid_page = make_page([{}], jan(1))
    malformed_page = make_page({}, jan(1))
    input_dir = write_tables(
        tmp_path / "in",
        packages_raw=[valid_page],
        issues_raw=[valid_page, malformed_page],
        releases_raw=[valid_page],
    )
    path = f"{input_dir}/releases_raw.parquet"
    pq.write_table(
        pq.read_table(path)
        .drop_columns("record_count")
        .rename_columns({"source": "Source"}),
        path,
    )

    report = collect_by_key(
        quality.check_bronze_contracts(spark, input_dir, warehouse.root), "table_name"
    )
    assert [name for name, row in report.items() if row.passed] == ["packages_raw"]
    assert report["releases_raw"][1:3] == (
        ["record_count", "source"],
        ["Source", "repo_name"],
    )
    assert collect_multiset(
        warehouse.read("quarantine"), "table_name", "raw_data"
    ) == to_multiset([("issues_raw", "{}")])


def test_missing_bronze_tables_fail_without_raising(spark, warehouse):
    report = quality.check_bronze_contracts(spark, warehouse.root).collect()
    assert [
        (len(row.missing_columns), row.row_count, row.passed) for row in report
    ] == [(6, 0, False)] * 7

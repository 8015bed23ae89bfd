from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedwarden.operators.merge import DuplicateKeyError
from feedwarden.sources.schemas import ENVELOPE
from feedwarden.sources.warehouse import MissingTableError
from tests.support import (
    to_multiset,
    collect_by_key,
    make_df,
    jan,
    make_page,
    collect_multiset,
    table,
)


def get_data_file_mtimes(warehouse):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse.root).rglob("*.parquet")
    }


def test_missing_table_error_includes_table_name(warehouse):
    assert not warehouse.exists("cve_raw")
    assert warehouse.read_or_empty("cve_raw").isEmpty()
    with pytest.raises(MissingTableError, match="cve_raw"):
        warehouse.read("cve_raw")
    with pytest.raises(MissingTableError, match="No bronze table"):
        warehouse.bronze_names()


def test_replace_supports_self_overwrite_with_schema_change(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    warehouse.replace(
        "numbers",
        warehouse.read("numbers").select(F.col("id").cast("string").alias("text")),
    )
    assert collect_multiset(warehouse.read("numbers"), "text") == to_multiset(
        [("0",), ("1",)]
    )
    _, previous_version_path = warehouse.versions("numbers")
    assert spark.read.parquet(previous_version_path).columns == ["id"]


def test_interrupted_write_preserves_previous_version(spark, warehouse):
    def write_then_fail(path):
        spark.range(50).write.parquet(path)
        raise InterruptedError

    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(InterruptedError):
        warehouse.add_version("numbers", write_then_fail)
    assert warehouse.read("numbers").count() == 2
    warehouse.replace("numbers", spark.range(3))
    assert warehouse.read("numbers").count() == 3


def test_upsert_inserts_updates_and_rejects_duplicate_keys(spark, warehouse):
    def upsert(*rows):
        warehouse.upsert("scores", make_df(spark, "day int, score int", rows), ["day"])

    upsert((1, 10), (2, 20))
    upsert((2, 21), (3, 30))
    with pytest.raises(DuplicateKeyError):
        upsert((1, 0), (1, 0))
    assert collect_by_key(warehouse.read("scores"), "day", "score") == {
        1: 10,
        2: 21,
        3: 30,
    }


def test_append_is_idempotent_and_completes_partial_writes(spark, warehouse):
    pages = [
        make_page([], jan(1)),
        make_page([], jan(1)),
        make_page([1], jan(2)) | {"status_code": None},
    ]
    for batch in (pages[:1], pages, pages, []):
        warehouse.append_pages("packages_raw", table(spark, "packages_raw", batch))
    assert collect_multiset(
        warehouse.read("packages_raw"), *ENVELOPE
    ) == collect_multiset(table(spark, "packages_raw", pages))


def test_append_evolves_schema_without_rewriting_files(spark, warehouse):
    warehouse.append_pages("cve_raw", table(spark, "cve_raw", [make_page({}, jan(1))]))
    mtimes_before = get_data_file_mtimes(warehouse)
    warehouse.append_pages(
        "cve_raw",
        table(spark, "cve_raw", [make_page({}, jan(2))]).withColumn("total", F.lit(7)),
    )
    assert collect_by_key(
        warehouse.read_evolved("cve_raw"), "ingestion_date", "total"
    ) == {"2024-01-01": None, "2024-01-02": 7}
    assert mtimes_before.items() < get_data_file_mtimes(warehouse).items()
    assert {path.parent.name for path in get_data_file_mtimes(warehouse)} == {
        f"ingestion_date=2024-01-0{day}" for day in (1, 2)
    }


def test_append_does_not_modify_input_table(spark, warehouse):
    input_path = f"{warehouse.root}/cve_raw.parquet"
    table(spark, "cve_raw", [make_page({}, jan(1))]).write.parquet(input_path)
    warehouse.append_pages("cve_raw", table(spark, "cve_raw", [make_page({}, jan(2))]))
    assert collect_multiset(warehouse.read("cve_raw"), "ingestion_date") == to_multiset(
        [("2024-01-01",), ("2024-01-02",)]
    )
    assert collect_multiset(
        spark.read.parquet(input_path), "ingestion_date"
    ) == to_multiset([("2024-01-01",)])


def test_empty_bronze_table_preserves_columns(spark, warehouse):
    warehouse.append_pages("cve_raw", table(spark, "cve_raw", []))
    assert warehouse.read_evolved("cve_raw").columns == list(ENVELOPE)

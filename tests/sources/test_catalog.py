from feedwarden.queries.bronze import setup_and_table_inventory
from tests.support import collect_by_key, jan, make_page, table


def test_setup_is_idempotent_and_leaves_no_probe_table(spark, warehouse, tmp_path):
    warehouse.append_pages(
        "cve_raw", table(spark, "cve_raw", [make_page({}, jan(1))] * 2)
    )
    warehouse.append_pages("issues_raw", table(spark, "issues_raw", []))
    warehouse.replace("packages", spark.range(3))
    for _ in range(2):
        inventory_df = setup_and_table_inventory(
            spark, warehouse.root, str(tmp_path / "out"), namespace="stocktaking"
        )
        row_counts = collect_by_key(
            inventory_df.filter("table_exists"), "table_name", "row_count"
        )
        assert row_counts == {"cve_raw": 2, "issues_raw": 0, "packages": 3}
        assert set(
            collect_by_key(
                inventory_df.filter("NOT table_exists"), "table_name", "row_count"
            ).values()
        ) == {None}
    assert {entry.name for entry in spark.catalog.listTables("stocktaking")} == set(
        row_counts
    )
    assert (
        spark.sql("SELECT ingestion_date FROM stocktaking.cve_raw").first()[0]
        == "2024-01-01"
    )

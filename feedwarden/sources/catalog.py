"""Register warehouse tables as SQL views and report their row counts."""

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.operators.joins import union_with_label
from feedwarden.session import run_concurrently
from feedwarden.sources.warehouse import Warehouse


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def prepare_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace if it does not exist, and fail fast if it is not writable."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_string_literal(location)}"
    )
    probe_table = _quote_identifier(namespace, f"write_probe_{uuid.uuid4().hex}")
    try:
        spark.range(1, numPartitions=1).write.saveAsTable(probe_table, format="parquet")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {probe_table}")


def _build_view_sql(warehouse: Warehouse, name: str) -> str:
    table = warehouse.read(name)
    # An empty partitioned table has no files from which to infer the view's schema.
    is_empty = table.isEmpty()
    select_list = ", ".join(
        f"CAST({'NULL' if is_empty else _quote_identifier(column)} AS {data_type}) AS {_quote_identifier(column)}"
        for column, data_type in table.dtypes
    )
    queries = (
        f"SELECT {select_list} FROM {_quote_identifier('parquet', path)}"
        for path in warehouse.folders(name)
    )
    return (
        f"SELECT {select_list} WHERE false" if is_empty else " UNION ALL ".join(queries)
    )


def register_views(
    warehouse: Warehouse, namespace: str, table_names: Iterable[str]
) -> None:
    """Create or replace a view in the namespace over each table's latest version, skipping missing tables.

    No data is copied. Call this again to refresh the views after a job writes to the tables.
    """

    def register_view(name: str) -> None:
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(namespace, name)} AS {_build_view_sql(warehouse, name)}"
        )

    run_concurrently(
        warehouse.spark, register_view, filter(warehouse.exists, table_names)
    )


def count_rows(
    spark: SparkSession, tables: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Return ``table_name``, ``table_exists`` and ``row_count`` per table. Pass ``None`` for a missing table."""
    null_count_df = spark.range(1, numPartitions=1).select(
        F.lit(None).cast("bigint").alias("row_count")
    )
    counts = {
        name: null_count_df if df is None else df.agg(F.count("*").alias("row_count"))
        for name, df in tables.items()
    }
    return union_with_label(counts, "table_name").select(
        "table_name", F.isnotnull("row_count").alias("table_exists"), "row_count"
    )


def build_table_inventory(
    spark: SparkSession, namespace: str, table_names: Iterable[str]
) -> DataFrame:
    """Report whether each table exists in the namespace, along with its row count."""

    def read_table_if_exists(name: str) -> DataFrame | None:
        qualified_name = _quote_identifier(namespace, name)
        return (
            spark.table(qualified_name)
            if spark.catalog.tableExists(qualified_name)
            else None
        )

    return count_rows(spark, {name: read_table_if_exists(name) for name in table_names})

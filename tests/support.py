"""Helpers for building small input tables and inspecting results. All records are synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwarden.sources.schemas import INPUT_TABLES, to_schema_ddl

AS_OF = datetime(2024, 1, 31, 6)


def jan(day, hour=8, minute=0):
    return datetime(2024, 1, day, hour, minute)


def package(package_id, *, publisher="acme", verified=True, **fields):
    """Build a registry record that triggers no risk flags unless overridden by ``fields``."""
    return {
        "id": package_id,
        "name": f"{package_id}-lib",
        "description": "Formats tables and charts for plain terminals",
        "version": "1.0",
        "publisher": {"id": publisher, "name": publisher, "verified": verified},
        "downloads": 100,
        "stars": 1,
        "created_at": "2023-01-01T00:00:00Z",
        "updated_at": "2023-01-01T00:00:00Z",
    } | fields


def make_cve(
    cve_id, *, score=None, label=None, text="Buffer overflow", urls=(), **fields
):
    metrics = (
        {}
        if score is None
        else {
            "cvssMetricV31": [{"cvssData": {"baseScore": score, "baseSeverity": label}}]
        }
    )
    return {
        "id": cve_id,
        "published": "2024-01-01T00:00:00.000",
        "lastModified": "2024-01-01T00:00:00.000",
        "descriptions": [{"lang": "en", "value": text}],
        "metrics": metrics,
        "references": [{"url": url} for url in urls],
    } | fields


def make_issue(number, state="open", labels=(), **fields):
    return {
        "id": number,
        "number": number,
        "state": state,
        "labels": [{"name": name} for name in labels],
    } | fields


def make_review(review_id, package_id, status, at):
    return review_id, package_id, "kim", status, None, at


def make_page(payload, fetched_at, *, source="registry", repo_name="octo/kit"):
    """Build a bronze row. String payloads are stored unchanged; other payloads are serialized to JSON."""
    return {
        "repo_name": repo_name,
        "raw_data": payload if isinstance(payload, str) else json.dumps(payload),
        "source": source,
        "fetched_at": fetched_at,
        "ingestion_date": fetched_at.date().isoformat(),
        "status_code": 200,
        "record_count": 1,
    }


def make_cve_page(records, fetched_at, source="vuln_api_recent"):
    return make_page(
        {"vulnerabilities": [{"cve": record} for record in records]},
        fetched_at,
        source=source,
    )


def make_response(
    body,
    *,
    source="registry",
    endpoint="/packages",
    fetch_id=1,
    page_no=1,
    status=200,
    at=None,
    headers=None,
):
    return {
        "fetch_id": fetch_id,
        "source": source,
        "endpoint": endpoint,
        "page_no": page_no,
        "status_code": status,
        "fetched_at": at or jan(31, 1),
        "headers": headers
        and [{"name": name, "value": value} for name, value in headers],
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def _to_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema=arrow_schema)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Naive datetimes are treated as UTC."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def table(spark, name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return make_df(spark, to_schema_ddl(INPUT_TABLES[name]), rows)


def write_tables(folder, base_dir=None, **rows_by_table):
    """Write every input table as Parquet, combining its rows from ``base_dir``, if given, with those passed for it."""
    Path(folder).mkdir(exist_ok=True)
    for name, columns in INPUT_TABLES.items():
        base_rows = (
            pq.read_table(f"{base_dir}/{name}.parquet").to_pylist() if base_dir else []
        )
        pq.write_table(
            _to_arrow_table(
                to_schema_ddl(columns), [*base_rows, *rows_by_table.get(name, ())]
            ),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{round(value, 9):.10g}")
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats so comparisons do not depend on summation order."""
    return Counter(map(_normalize_value, rows))


def collect_multiset(df, *columns):
    return to_multiset((df.select(*columns) if columns else df).collect())


def collect_by_key(df, key, value=None):
    """Collect rows, or just the ``value`` column, into a dict indexed by ``key``, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row[value] if value else row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def create_sql_engine(folder):
    """Create an in-process DuckDB connection with the input tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return connection


def get_physical_plan(df):
    """Return the physical plan. Once the DataFrame has been collected, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def measure_shuffle(df):
    """Execute a DataFrame and return the total number of shuffled records and their uncompressed size in bytes."""

    def iter_shuffle_metrics(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            yield node.metrics()
        if node_type == "AdaptiveSparkPlanExec":
            yield from iter_shuffle_metrics(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from iter_shuffle_metrics(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_metrics(node.children().apply(i))

    df.collect()
    shuffle_metrics = list(
        iter_shuffle_metrics(df._jdf.queryExecution().executedPlan())
    )
    return tuple(
        sum(metrics.apply(name).value() for metrics in shuffle_metrics)
        for name in ("shuffleRecordsWritten", "dataSize")
    )

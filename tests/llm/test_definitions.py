import duckdb
import pyarrow as pa
import pytest

from feedwarden.llm import definitions, queries
from tests.llm.support import sort_rows, make_near_duplicate, generate_text, table


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            queries.texts_without_boilerplate,
            definitions.TEXTS_WITHOUT_BOILERPLATE_SQL,
            id="lines",
        ),
        pytest.param(
            queries.benchmark_contamination,
            definitions.BENCHMARK_CONTAMINATION_SQL,
            id="contamination",
        ),
    ],
)
def test_query_matches_reference_sql(spark, samples, query, sql):
    data_dir = samples / "sf0.01"
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
    actual = query(spark, data_dir)
    expected = conn.sql(sql)
    assert actual.columns == expected.columns
    assert sort_rows(actual.collect()) == sort_rows(expected.fetchall())


def test_boilerplate_query_matches_reference_sql_with_duplicates(spark, tmp_path):
    original = f"{generate_text(100, 60)}\n{generate_text(101, 60)}"
    bodies = [original] * 10 + [
        make_near_duplicate(original, variant_id) for variant_id in range(20)
    ]
    texts = [
        f"menu\n{body}"
        for body in bodies + [generate_text(seed, seed) for seed in range(10)]
    ] + [None, ""]
    rows = [(doc_id, None, text) for doc_id, text in enumerate(texts)]
    documents = table(
        spark, rows, doc_id=pa.int64(), source=pa.string(), text=pa.string()
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    conn = duckdb.connect().register("documents", documents.toArrow())
    expected = conn.sql(definitions.TEXTS_WITHOUT_BOILERPLATE_SQL).fetchall()
    assert sort_rows(
        queries.texts_without_boilerplate(spark, tmp_path).collect()
    ) == sort_rows(expected)

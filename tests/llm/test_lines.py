import pyarrow as pa

from feedwarden.llm.lines import remove_boilerplate_lines
from feedwarden.llm.web import host_of
from tests.llm.support import sort_rows, generate_text, table, with_conflicting_columns


def make_source_documents_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), source=pa.string(), text=pa.string())
    )


def test_removes_only_lines_above_per_site_frequency_threshold(spark):
    cases = [
        (1, "a", "menu\nhalf\n\none\nmenu", "half\n\none", 5, 2),
        (2, "a", " menu\t\r\nhalf\n\n", "half\n\n", 4, 1),
        (3, "a", "menu", "", 1, 1),
        (4, "a", "own\nown\nown\n", "own\nown\nown\n", 4, 0),
        (5, "b", "menu", "menu", 1, 0),
        (6, None, "foot\nx", "x", 2, 1),
        (6, None, "foot\nx", "x", 2, 1),
        (6, None, "y\nfoot", "y", 2, 1),
        (None, None, "foot\n" * 100_000 + "z", "z", 100_001, 100_000),
        (7, None, None, None, 0, 0),
        (8, None, "", "", 1, 0),
    ]
    docs_df = make_source_documents_df(spark, cases)
    cleaned_df = remove_boilerplate_lines(docs_df, max_ratio=0.5, min_pages=2)
    assert cleaned_df.columns == [*docs_df.columns, "n_lines", "n_lines_removed"]
    assert sort_rows(
        cleaned_df.select(
            "doc_id", "text", "n_lines", "n_lines_removed", "lines"
        ).collect()
    ) == sort_rows((case[0], *case[3:], "own lines") for case in cases)


def test_accepts_site_expression_and_uses_no_python_udfs(spark):
    docs_df = make_source_documents_df(
        spark, [(i, f"http://Site.example/{i}", f"menu\n{i}") for i in range(5)]
    )
    cleaned_df = remove_boilerplate_lines(docs_df, host_of("source"))
    assert sorted(row.text for row in cleaned_df.collect()) == list("01234")
    assert "Python" not in cleaned_df._jdf.queryExecution().toString()


def test_duplicate_pages_count_once_in_line_and_site_totals(spark):
    bodies = [("exact", generate_text(0, 40))] * 300 + [
        ("exact", generate_text(seed, 40)) for seed in range(1, 5)
    ]
    bodies += [
        ("near", f"{generate_text(seed, 40)}\nvisit {seed}.{visit}")
        for seed in range(5)
        for visit in range(60)
    ]
    docs_df = make_source_documents_df(
        spark,
        [(doc_id, site, f"menu\n{body}") for doc_id, (site, body) in enumerate(bodies)],
    )
    cleaned_rows = remove_boilerplate_lines(docs_df).collect()
    assert {row.doc_id: (row.source, row.text) for row in cleaned_rows} == dict(
        enumerate(bodies)
    )


def test_removes_long_boilerplate_from_pages_with_little_content(spark):
    bodies = [generate_text(seed, 100 if seed < 5 else 6) for seed in range(40)]
    docs_df = make_source_documents_df(
        spark,
        [
            (doc_id, "site", f"{generate_text(-100, 200)}\n{body}")
            for doc_id, body in enumerate(bodies)
        ],
    )
    assert {
        row.doc_id: row.text for row in remove_boilerplate_lines(docs_df).collect()
    } == dict(enumerate(bodies))


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate_lines(make_source_documents_df(spark, [])).count() == 0

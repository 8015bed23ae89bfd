import pyarrow as pa
import pytest

import corpus_pipeline
from feedwarden.llm.frames import settle
from feedwarden.llm.queries import read_table
from tests.llm.support import (
    make_near_duplicate,
    generate_text,
    table,
    with_conflicting_columns,
)

CLEAN, JUNK = range(60), range(100, 140)
COPY, NEAR_COPY, LEAKED, LONG, ONLY_FOOTER = range(200, 205)
QUESTION = generate_text(-1000, 25)
FOOTER = "\nAll rights reserved by " + generate_text(-2000, 60)


def write_tables(spark, folder, rows):
    schema = {
        "doc_id": pa.int64(),
        **dict.fromkeys(("text", "lang", "source"), pa.string()),
        "n_chars": pa.int64(),
    }
    documents = [
        (doc_id, text, None, source, text and len(text) or 0)
        for doc_id, text, source in rows
    ]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in (*CLEAN, *JUNK)]
    tables = {
        "documents": with_conflicting_columns(
            table(spark, documents, **schema)
        ).selectExpr("*", "'own' AS n_lines"),
        "labels": table(spark, labels, doc_id=pa.int64(), quality=pa.int32()),
        "benchmark": table(
            spark, [(1, QUESTION)], item_id=pa.int64(), text=pa.string()
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return each stage's output rows. Duplicates differ in boilerplate, so they only match after it is removed."""
    rows = [
        (doc_id, generate_text(doc_id, 120) + FOOTER * (doc_id % 2), "site")
        for doc_id in CLEAN
    ]
    # Synthetic low-quality documents.
    rows += [
        (doc_id, generate_text(doc_id, 120).replace(" ", "### "), "site")
        for doc_id in JUNK
    ]
    rows += [
        (COPY, generate_text(1, 120), None),
        (NEAR_COPY, generate_text(3, 118), "other"),
    ]
    rows += [(LEAKED, f"{generate_text(70, 90)} {QUESTION}", "site")]
    rows += [
        (LONG, generate_text(71, 30_000), "site"),
        rows[0],
        (300, None, None),
        (301, "", "site"),
        (None, None, None),
    ]
    rows += [(ONLY_FOOTER, FOOTER, "site")]
    folder = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows)
    docs_df = read_table(spark, folder, "documents")
    results = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = settle(stage(spark, docs_df, folder), name)
        results[name] = docs_df.collect()
    return results


def ids_with_text(rows):
    return sorted(row.doc_id for row in rows if row.text)


def test_each_stage_removes_only_expected_documents(stages):
    assert ids_with_text(stages["quality"]) == [
        0,
        *CLEAN,
        COPY,
        NEAR_COPY,
        LEAKED,
        LONG,
        ONLY_FOOTER,
    ]
    assert ids_with_text(stages["line_dedup"]) == ids_with_text(stages["quality"])[:-1]
    assert ids_with_text(stages["near_duplicates"]) == [*CLEAN, LEAKED, LONG]
    assert ids_with_text(stages["decontamination"]) == [*CLEAN, LONG]
    assert {row.doc_id for row in stages["packing"]} == {
        row.doc_id for row in stages["decontamination"]
    }


def test_pipeline_preserves_columns_and_updates_n_chars(stages):
    output_rows = stages["decontamination"]
    assert output_rows[0].asDict().keys() == stages["input"][0].asDict().keys()
    assert {(row.n_lines, row.overlap, row.row) for row in output_rows} == {
        ("own", "own overlap", "own row")
    }
    assert all(
        row.text == generate_text(row.doc_id, 120)
        for row in output_rows
        if row.doc_id in CLEAN
    )
    assert all(row.n_chars == len(row.text) for row in output_rows if row.text)


@pytest.mark.parametrize("edited, lines", [(False, 4), (True, 2), (True, 12)])
def test_keeps_one_intact_copy_when_a_third_of_rows_are_duplicates(
    spark, tmp_path, edited, lines
):
    original = "\n".join(
        generate_text(500 + line, 180 // lines) for line in range(lines)
    )
    unique_docs = {doc_id: generate_text(doc_id, 120) for doc_id in CLEAN} | {
        1000: original
    }
    duplicates = {
        1000 + i: make_near_duplicate(original, i) if edited else original
        for i in range(1, 30)
    }
    rows = [
        (doc_id, text + FOOTER, "site")
        for doc_id, text in (unique_docs | duplicates).items()
    ]
    folder = write_tables(spark, tmp_path, rows)
    docs_df = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs_df = settle(stage(spark, docs_df, folder), name)
    assert {row.doc_id: row.text for row in docs_df.collect()} == unique_docs


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0

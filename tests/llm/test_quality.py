import zlib

import numpy as np
import pyarrow as pa
import pytest

from feedwarden.llm import queries
from feedwarden.llm.batches import text_bytes
from feedwarden.llm.boosting import fit_forest
from feedwarden.llm.quality import fit_quality_model, keep_good_documents, quality_score
from feedwarden.llm.text_statistics import compute_statistics
from tests.llm.support import make_documents_df, generate_text, table


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_statistics_are_computed_independently_per_document():
    stats = compute_statistics(
        *text_bytes(pa.array(["Go go go #1\nGo go go #1\nEnd.", None, "go"]))
    )
    assert [stats[name][0] for name in ("bytes", "words")] == [28, 9]
    assert stats["stutters"].tolist() == pytest.approx([4 / 9, 0, 0])
    assert stats["repeated_words"].tolist() == pytest.approx([6 / 9, 0, 0])
    assert (
        stats["repeated_lines"][0] == stats["finished_lines"][0] == pytest.approx(1 / 3)
    )
    assert not any(values[1] for values in stats.values())


def test_forest_learns_feature_interaction_and_matches_reference_traversal():
    rows = np.random.default_rng(0).random((4000, 3))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)
    forest = fit_forest(rows[:3000], labels[:3000].astype(float))
    assert ((forest.probabilities(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97

    def predict_by_traversal(row):
        margin = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    assert forest.probabilities(rows[:20]) == pytest.approx(
        [predict_by_traversal(row) for row in rows[:20]]
    )


def test_scores_edge_case_rows_and_preserves_columns(spark):
    # The low-quality examples are synthetic.
    examples = [
        (i, generate_text(i, 60).replace(" ", " " if i % 2 else "$$$ "))
        for i in range(80)
    ]
    labels = [(i, i % 2) for i in range(80)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (999, 0),
        (3, 7),
    ]
    model = fit_quality_model(
        make_documents_df(spark, examples + examples[:3]),
        make_labels_df(spark, labels),
        max_examples=60,
    )
    edge_cases = [
        (1, None),
        (2, ""),
        *[(3, generate_text(0, 200_000))] * 2,
        (None, generate_text(1, 50)),
        (4, examples[0][1]),
    ]
    docs_df = make_documents_df(spark, edge_cases)
    scores = [row[0] for row in docs_df.select(quality_score(model)).collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    filtered_df = keep_good_documents(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.collect() if row.text] == [3, 3, None]


def test_score_defaults_to_one_half_without_training_data(spark):
    model = fit_quality_model(make_documents_df(spark, []), make_labels_df(spark, []))
    assert (
        make_documents_df(spark, [(1, "any")]).select(quality_score(model)).first()[0]
        == 0.5
    )
    assert keep_good_documents(make_documents_df(spark, []), model).count() == 0


def test_query_predicts_held_out_labels_without_leakage(spark, samples, tmp_path):
    folder = samples / "sf0.01"
    labels_df = queries.read_table(spark, folder, "labels")
    scored_rows = (
        queries.quality_scores(spark, folder)
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    assert (
        np.mean(
            [
                row.predicted == row.quality
                for row in scored_rows
                if row.held_out and row.quality is not None
            ]
        )
        > 0.95
    )

    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    flipped_label = (labels_df["quality"] + queries.is_held_out().cast("int")) % 2
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    rescored_rows = (
        queries.quality_scores(spark, tmp_path).select("doc_id", "score").collect()
    )
    assert dict(rescored_rows) == {row.doc_id: row.score for row in scored_rows}

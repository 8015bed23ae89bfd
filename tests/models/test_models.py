import random
from datetime import date

import pytest

from feedwarden.models import anomaly, classifier, features
from feedwarden.queries.threats import (
    malicious_package_classifier,
    package_anomaly_model,
)
from feedwarden.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    collect_by_key,
    jan,
    package,
    make_page,
    collect_multiset,
    write_tables,
)


def area_under_roc(scores, labels):
    positive_scores, negative_scores = (
        [scores[key] for key, label in labels.items() if label == target]
        for target in (1, 0)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 20
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    return u_statistic / (len(positive_scores) * len(negative_scores))


@pytest.fixture(scope="module")
def trained(spark, samples, tmp_path_factory):
    output = Warehouse(spark, str(tmp_path_factory.mktemp("models")))
    return output, malicious_package_classifier(
        spark, str(samples / "sf0.01"), output.root
    )


def test_classifier_meets_auc_threshold_on_test_split(trained):
    _, scored_df = trained
    probabilities = collect_by_key(scored_df, "package_id", "probability")
    assert all(0 <= probability <= 1 for probability in probabilities.values())
    assert (
        area_under_roc(
            probabilities,
            collect_by_key(
                scored_df.filter("data_split = 'test'"), "package_id", "label"
            ),
        )
        >= 0.75
    )


def test_reloaded_classifier_reproduces_scores(spark, samples, trained):
    output, scored_df = trained
    features_df = features.registry_features(
        Warehouse(spark, str(samples / "sf0.01")).read("packages_raw")
    )
    rescored_df = classifier.score(features_df, classifier.load_model(output))
    assert collect_by_key(rescored_df, "package_id", "probability") == pytest.approx(
        collect_by_key(scored_df, "package_id", "probability")
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, samples, trained, tmp_path):
    _, scored_df = trained
    holdout_labels = collect_by_key(
        scored_df.filter("data_split = 'test'"), "package_id", "label"
    )
    flipped_reviews = [
        (
            -i,
            key,
            "ana",
            "CLEARED" if label else "BLOCKED",
            None,
            jan(31).replace(year=2030),
        )
        for i, (key, label) in enumerate(holdout_labels.items(), start=1)
    ]
    flipped_df = malicious_package_classifier(
        spark,
        write_tables(tmp_path, samples / "sf0.01", package_reviews=flipped_reviews),
    )
    labels = collect_by_key(
        flipped_df.filter("data_split = 'test'"), "package_id", "label"
    )
    assert labels == {key: 1 - label for key, label in holdout_labels.items()}
    expected = pytest.approx(
        collect_by_key(scored_df, "package_id", "probability"), abs=1e-12
    )
    assert collect_by_key(flipped_df, "package_id", "probability") == expected


def test_classifier_learns_ownership_changes_despite_malformed_records(spark, tmp_path):
    rng = random.Random(14)
    owner_changed = {f"p{i}": int(rng.random() < 0.4) for i in range(200)}
    field_overrides = [
        {},
        {},
        {"downloads": -3},
        {"downloads": "n/a"},
        {"name": None},
        {"created_at": "2031-01-01"},
    ]
    pages = [
        make_page(
            [
                package(
                    key, publisher=f"{key}-{day * label}", **rng.choice(field_overrides)
                )
            ]
            * day,
            jan(day),
        )
        for key, label in owner_changed.items()
        for day in (1, 2)
    ]
    reviews = [
        (
            i,
            key,
            "ana",
            "BLOCKED" if label != (i % 25 == 0) else "CLEARED",
            None,
            jan(5 + i % 2 * 20),
        )
        for i, (key, label) in enumerate(owner_changed.items())
    ]
    scored_df = malicious_package_classifier(
        spark, write_tables(tmp_path, packages_raw=pages, package_reviews=reviews)
    )
    holdout_labels = collect_by_key(
        scored_df.filter("data_split = 'test'"), "package_id", "label"
    )
    assert (
        area_under_roc(
            collect_by_key(scored_df, "package_id", "probability"), holdout_labels
        )
        >= 0.9
    )


def test_single_class_training_set_yields_constant_probability(spark, tmp_path):
    page = make_page(
        [package("a"), package("b", downloads=-1), {"id": "bare"}, package(None)],
        jan(1),
    )
    reviews = [
        (1, "a", "ana", "cleared ", None, jan(2)),
        (2, "b", "ana", "BLOCKED", None, jan(20, 0)),
    ]
    reviews.append((3, "bare", "ana", "BLOCKED", None, None))
    input_dir = write_tables(tmp_path, packages_raw=[page], package_reviews=reviews)
    assert collect_multiset(
        malicious_package_classifier(spark, input_dir)
    ) == to_multiset(
        [
            ("a", "train", 0, 0.5),
            ("b", "test", 1, 0.5),
            ("bare", "unlabelled", None, 0.5),
        ]
    )


def test_injected_anomalies_rank_first_with_expected_top_feature(
    spark, tmp_path, warehouse
):
    rng = random.Random(6)
    stars = {f"p{i}": rng.randint(5, 200) for i in range(150)} | {
        "resold": 50,
        "spiked": 50,
    }
    snapshots = [
        make_page(
            [
                package(
                    key,
                    stars=count,
                    downloads=count * 100,
                    publisher=f"{key}{day * (key == 'resold')}",
                )
                for key, count in stars.items()
            ]
            + [package("inflated", stars=0, downloads=10**9, publisher="inflated")],
            jan(day),
        )
        for day in (1, 2, 3)
    ]
    download_counts = [
        (key, date(2024, 1, day), day * count + 10**6 * (key == "spiked" and day > 5))
        for key, count in stars.items()
        for day in range(1, 10)
    ]
    input_dir = write_tables(
        tmp_path / "in", packages_raw=snapshots, package_downloads=download_counts
    )

    ranked_df = package_anomaly_model(spark, input_dir, warehouse.root)
    assert sorted(collect_by_key(ranked_df, "anomaly_rank")) == list(range(1, 154))
    top_anomalies = collect_by_key(
        ranked_df.filter("anomaly_rank <= 3"), "package_id", "unusual_features"
    )
    assert {key: feature_names[0] for key, feature_names in top_anomalies.items()} == {
        "inflated": "download_count",
        "resold": "owner_changes",
        "spiked": "download_spike",
    }
    assert len(anomaly.load_model(warehouse).stages) == 3


def test_blocked_packages_have_higher_anomaly_scores_than_cleared(
    spark, samples, trained
):
    _, scored_df = trained
    scores = collect_by_key(
        package_anomaly_model(spark, str(samples / "sf0.01")),
        "package_id",
        "anomaly_score",
    )
    assert (
        area_under_roc(scores, collect_by_key(scored_df, "package_id", "label")) >= 0.7
    )


@pytest.mark.parametrize("count", [1, 3])
def test_identical_packages_have_zero_anomaly_score(spark, tmp_path, count):
    page = make_page([package(f"p{i}") for i in range(count)], jan(1))
    ranked_df = package_anomaly_model(
        spark, write_tables(tmp_path, packages_raw=[page])
    )
    assert [
        (row.anomaly_score, row.unusual_features) for row in ranked_df.collect()
    ] == [(0.0, [])] * count

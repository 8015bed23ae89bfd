import itertools

from feedwarden.functions import cvss, health
from tests.support import evaluate_column_function, make_df


def test_severity_uses_label_and_falls_back_to_score_band(spark):
    bands = {
        "UNKNOWN": [None, -1.0, 0.0],
        "LOW": [0.1, 3.9],
        "MEDIUM": [4.0, 6.9],
        "HIGH": [7.0, 8.9],
        "CRITICAL": [9.0],
    }
    cases = [
        (None, score, band) for band, scores in bands.items() for score in scores
    ] + [("low", 9.8, "low")]
    df = make_df(spark, "label string, score double, expected string", cases)
    assert (
        df.select(cvss.severity(df.label, df.score)).collect()
        == df.select("expected").collect()
    )


def test_localized_text_returns_first_english_entry(spark):
    entries = [[("es", "uno"), ("en", "one"), ("en", "two")], [("EN", "one")], [], None]
    data_type = "array<struct<lang string, value string>>"
    assert evaluate_column_function(spark, cvss.localized_text, entries, data_type) == [
        "one",
        None,
        None,
        None,
    ]


def test_mentioned_cves_matches_only_complete_ids(spark):
    notes = ["Fixes cve-2024-12345, CVE-2024-12345 and CVE-2024-123", None]
    assert evaluate_column_function(spark, cvss.mentioned_cves, notes) == [
        ["CVE-2024-12345"],
        None,
    ]


def test_health_scores_match_integer_arithmetic(spark):
    counts = list(itertools.product([0, 1, 11], [0, 1, 31], range(0, 41), [0, 1, 99]))
    df = make_df(
        spark,
        ", ".join(f"{name} bigint" for name in health.FINDINGS),
        [*counts, (None,) * 4],
    )
    expected = [
        (
            (
                200
                - min(40, 4 * critical)
                - min(30, high)
                - min(20, 2 * suspicious)
                - min(10, issues)
            )
            // 2,
            max(
                0,
                (1000 - 30 * critical - 15 * high - 3 * suspicious - 10 * issues) // 10,
            ),
        )
        for critical, high, suspicious, issues in counts
    ]
    assert df.select(health.capped_score(), health.linear_score()).collect() == [
        *expected,
        (100, 100),
    ]


def test_health_status_thresholds(spark):
    statuses = evaluate_column_function(
        spark, health.health_status, [80, 79, 60, 59, 40, 39], "int"
    )
    assert statuses == [
        "Good",
        "Moderate",
        "Moderate",
        "Elevated Risk",
        "Elevated Risk",
        "Critical",
    ]

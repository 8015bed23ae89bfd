import json
from datetime import date, timezone

import pytest

from feedwarden.quality import checks
from tests.support import (
    AS_OF,
    to_multiset,
    make_df,
    jan,
    get_physical_plan,
    collect_multiset,
)

SCHEMA = "id int, state string"
ROWS = [(i, "open") for i in range(7)] + [(1, "Open"), (None, None), (None, "closed")]


def make_check_cases():
    """Return each check with its expected ``passed`` and ``observed`` values for ``ROWS``."""
    return [
        (checks.row_count_range(10, 10), True, 10),
        (checks.row_count_range(0, 9), False, 10),
        (checks.not_null("state", threshold=0.1), True, 1),
        (checks.not_null("id", "state", threshold=0.1), False, 3),
        (checks.unique("id"), False, 2),
        (checks.unique("id", "state"), True, 0),
        (checks.unique("id", "state", allow_null=False), False, 2),
        (checks.values_in_set("state", {"open", "closed"}), False, 2),
        (checks.values_in_set("state", {"open", "Open", "closed", None}), True, 0),
        (checks.in_range("id", 0, 6), True, 0),
        (checks.in_range("id", low=2), False, 3),
        (checks.has_columns(["id", "state"], ["id"]), True, 0),
    ]


def test_all_checks_share_one_scan(spark):
    report_df = checks.run_checks(
        make_df(spark, SCHEMA, ROWS), [check for check, _, _ in make_check_cases()]
    )
    assert get_physical_plan(report_df).count("Scan") == 1
    assert [(row.passed, row.observed) for row in report_df.collect()] == [
        case[1:] for case in make_check_cases()
    ]
    assert json.loads(report_df.first().details) == {"row_count": 10}
    assert json.loads(report_df.collect()[3].details)["nulls_per_column"] == {
        "id": 2,
        "state": 1,
    }


def test_empty_table_fails_only_row_count_check(spark):
    report_df = checks.with_summary(
        checks.run_checks(
            make_df(spark, SCHEMA, []), [check for check, _, _ in make_check_cases()]
        )
    )
    [failure] = report_df.filter("NOT passed").collect()
    assert (
        failure.check_no,
        failure.total_checks,
        failure.failed_checks,
        failure.pass_rate,
    ) == (1, 12, 1, 11 / 12)


def test_column_name_check_is_case_sensitive(spark):
    df = make_df(spark, SCHEMA, ROWS)
    strict_check = checks.has_columns(df.columns, ["id"], allow_extra=False)
    metrics_df = checks.compute_metrics_per_check(
        df, [checks.has_columns(df.columns, ["ID", "state"]), strict_check]
    )
    assert metrics_df.collect() == [(["ID"], ["id"], False), ([], ["state"], False)]


@pytest.mark.parametrize(
    ("kind", "values", "age_hours"),
    [
        ("timestamp", [jan(30, 6), None], 24.0),
        ("timestamp", [jan(31, 7)], -1.0),
        ("timestamp", [None], None),
        ("timestamp_ntz", [jan(30, 6)], 24.0),
        ("date", [date(2024, 1, 30)], 30.0),
        (
            "string",
            ["2024-01-31T05:00:00+09:00", "2024-01-30T23:00:00Z", "unknown"],
            7.0,
        ),
        ("bigint", [int(jan(31, 4).replace(tzinfo=timezone.utc).timestamp())], 2.0),
        ("double", [jan(31, 4, 30).replace(tzinfo=timezone.utc).timestamp()], 1.5),
    ],
)
def test_freshness_supports_timestamp_date_string_and_epoch_columns(
    spark, kind, values, age_hours
):
    df = make_df(spark, f"at {kind}", [(value,) for value in values])
    result = checks.compute_combined_metrics(
        df, [checks.freshness("at", AS_OF)]
    ).first()
    assert (result.age_hours, result.passed) == (
        age_hours,
        age_hours is not None and age_hours <= 24,
    )


def test_invalid_values_include_null(spark):
    assert collect_multiset(
        checks.count_invalid_values(make_df(spark, SCHEMA, ROWS), "state", ["open"])
    ) == to_multiset([("Open", 1), ("closed", 1), (None, 1)])


def test_period_change_equal_to_threshold_passes(spark):
    series_df = make_df(
        spark, "day int, count bigint", list(enumerate([15, 18, 22, 0, 0, 1]))
    )
    changes = (
        checks.check_period_changes(series_df, "day", ["count"])
        .orderBy("day")
        .collect()
    )
    assert [row.step_change for row in changes] == [3, 4, -22, 0, 1]
    assert [row.passed for row in changes] == [True, False, False, True, False]

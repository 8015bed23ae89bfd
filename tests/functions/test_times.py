from datetime import date, datetime, timedelta, timezone

from feedwarden.functions.times import days_between, parse_time, utc_date
from tests.support import AS_OF, evaluate_column_function, jan


def test_parse_time_applies_offset_or_defaults_to_utc(spark):
    expected = {
        "2024-01-05T08:00:00Z": jan(5),
        "2024-01-05T08:00:00.000": jan(5),
        "2024-01-05T13:30:00+05:30": jan(5),
        "2024-01-05T00:00:00.000001-08:00": jan(5) + timedelta(microseconds=1),
        "2024-01-05T09:00:00+0100": jan(5),
        "2024-01-05T09:00+01": jan(5),
        "2024-01-05T08:00": jan(5),
        "2024-01-05": jan(5, 0),
    }
    assert evaluate_column_function(spark, parse_time, expected) == list(
        expected.values()
    )


def test_parse_time_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "unknown",
        "now",
        "2024",
        "10:30",
        "2024-1-5",
        "2023-13-45T00:00:00Z",
        "2024-01-05T08:00:00Z\n",
    ]
    assert evaluate_column_function(spark, parse_time, texts) == [None] * len(texts)


def test_dates_and_day_differences_use_utc(spark):
    timestamps = [
        jan(30, 23, 59),
        jan(31, 0),
        datetime(2024, 2, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5),
        None,
    ]
    expected_dates = [
        date(2024, 1, 30),
        date(2024, 1, 31),
        date(2024, 2, 1),
        date(1969, 12, 31),
        None,
    ]
    assert (
        evaluate_column_function(spark, utc_date, timestamps, "timestamp")
        == expected_dates
    )
    as_of_with_offset = AS_OF.replace(tzinfo=timezone.utc).astimezone(
        timezone(timedelta(hours=-11))
    )
    for as_of in (AS_OF, as_of_with_offset):
        assert evaluate_column_function(
            spark, lambda ts: days_between(ts, as_of), timestamps[:3], "timestamp"
        ) == [1, 0, -1]

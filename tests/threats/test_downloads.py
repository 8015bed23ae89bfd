import itertools
from datetime import date

import pytest

from feedwarden.threats import downloads
from tests.support import make_df


def make_install_counts_df(spark, **totals_by_item):
    rows = [
        (item, date(2024, 1, day), total)
        for item, totals in totals_by_item.items()
        for day, total in enumerate(totals, 1)
    ]
    return make_df(spark, "item string, day date, installs bigint", rows)


def test_deltas_use_daily_max_count_and_propagate_nulls(spark):
    counts_df = make_install_counts_df(spark, a=[10, 15, 12, None, 20]).union(
        make_install_counts_df(spark, a=[3, None])
    )
    deltas_df = downloads.compute_download_deltas(
        counts_df, "item", "installs", "day"
    ).orderBy("day")
    assert [row.download_delta for row in deltas_df.collect()] == [
        None,
        5,
        -3,
        None,
        None,
    ]


def test_single_spike_requires_eleven_deltas_to_be_flagged_as_anomaly(spark):
    deltas_by_item = {
        "steady": [7] * 11,
        "ten": [1] * 9 + [500],
        "eleven": [1] * 10 + [500],
    }
    counts_df = make_install_counts_df(
        spark,
        **{
            item: itertools.accumulate(deltas, initial=0)
            for item, deltas in deltas_by_item.items()
        }
    )
    scored_df = downloads.detect_velocity_anomalies(
        counts_df, "item", "installs", "day"
    )
    latest_by_item = {row.item: row for row in scored_df.orderBy("day").collect()}
    zscores = {item: row.download_zscore for item, row in latest_by_item.items()}
    assert zscores == pytest.approx(
        {"steady": 0, "ten": 9 / 10**0.5, "eleven": 10 / 11**0.5}
    )
    assert [
        item for item, row in latest_by_item.items() if row.is_download_anomaly
    ] == ["eleven"]

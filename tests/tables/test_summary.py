from datetime import date

from feedwarden.queries import summary
from tests.support import (
    to_multiset,
    collect_by_key,
    make_cve,
    make_cve_page,
    jan,
    package,
    make_page,
    collect_multiset,
    write_tables,
)

SECURITY_ISSUE = {"state": "open", "labels": [{"name": "security"}]}


def write_feed_tables(directory):
    """Write feed tables whose findings change over four days, with counts low enough to stay below the score caps."""
    flagged_packages = [package(name, _is_suspicious=True) for name in "ab"]
    return write_tables(
        directory,
        packages_raw=[
            make_page(flagged_packages, jan(1)),
            make_page(flagged_packages, jan(3)),
            make_page(flagged_packages[:1], jan(3, 20)),
            make_page({}, jan(4)),
        ],
        cve_raw=[
            make_cve_page(
                [
                    make_cve("x", score=9.8),
                    make_cve("y", score=7.5),
                    make_cve(None, score=9.1),
                    make_cve(None, score=9.2),
                ],
                jan(2),
            ),
            make_cve_page([make_cve("x", score=2.0)], jan(4, 23)),
            make_cve_page([make_cve("z", score=9.9)], jan(5, 0)),
        ],
        issues_raw=[
            make_page([SECURITY_ISSUE] * 3, jan(2)),
            make_page([SECURITY_ISSUE] * 3, jan(2)),
            make_page([], jan(4)),
        ],
    )


def test_backfill_uses_point_in_time_data(spark, tmp_path):
    for _ in range(2):
        trend_df = summary.score_trend_backfill(
            spark, write_feed_tables(tmp_path / "in"), str(tmp_path / "out")
        )
    assert collect_multiset(trend_df) == to_multiset(
        [
            (date(2024, 1, 1), 98, 2, 0, 0),
            (date(2024, 1, 3), 93, 1, 2, 3),
            (date(2024, 1, 4), 97, 0, 1, 0),
        ]
    )


def test_rerun_overwrites_only_matching_summary_date(spark, tmp_path, warehouse):
    empty_input_dir = write_tables(tmp_path / "empty")
    for input_dir, day in (
        (empty_input_dir, 30),
        (empty_input_dir, 31),
        (write_feed_tables(tmp_path / "in"), 31),
    ):
        assert (
            summary.gold_daily_summary(
                spark, input_dir, warehouse.root, jan(day)
            ).count()
            == 1
        )
    summaries_by_date = collect_by_key(
        warehouse.read("daily_security_summary"), "summary_date"
    )
    empty_summary = summaries_by_date[date(2024, 1, 30)]
    assert (
        empty_summary.security_score,
        empty_summary.repo_stars,
        empty_summary.total_cves,
        empty_summary.avg_risk_score,
    ) == (100, None, 0, 0.0)
    assert len(summaries_by_date) == 2
    assert summary.dash_security_score(spark, warehouse.root).collect() == [
        ("95/100", "Good")
    ]

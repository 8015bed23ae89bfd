from feedwarden.queries.packages import carry_reviews
from tests.support import (
    to_multiset,
    jan,
    package,
    make_page,
    collect_multiset,
    write_tables,
)


def test_review_decisions_and_flagged_at_persist_after_source_data_expires(
    spark, tmp_path, warehouse
):
    flagged_packages = [
        package(name, _is_suspicious=True) for name in ("decided", "waiting")
    ]
    latest_page = make_page([*flagged_packages, package("reformed")], jan(9))
    reviews = [
        (1, "decided", "ana", "CLEARED", "looks fine", jan(2)),
        (2, "decided", "ana", "REVIEWED", "same time, lower id", jan(3)),
        (3, "decided", "ana", " blocked ", "steals keys", jan(3)),
        (4, "decided", "ana", "ESCALATED", "not a status", jan(4)),
        (5, "decided", "ana", "CLEARED", "undated", None),
        (6, "reformed", "ana", "BLOCKED", None, jan(2)),
    ]
    earliest_page = make_page(
        [flagged_packages[0], package("reformed", _is_suspicious=True)], jan(1)
    )
    complete_dir = write_tables(
        tmp_path / "complete",
        packages_raw=[earliest_page, latest_page],
        package_reviews=reviews,
    )
    expired_dir = write_tables(tmp_path / "expired", packages_raw=[latest_page])

    for input_dir in (complete_dir, expired_dir):
        queue_df = carry_reviews(spark, input_dir, warehouse.root)
        assert collect_multiset(
            queue_df, "package_id", "review_status", "reviewer_notes", "flagged_at"
        ) == to_multiset(
            [
                ("decided", "BLOCKED", "steals keys", jan(1)),
                ("waiting", "PENDING", None, jan(9)),
            ]
        )

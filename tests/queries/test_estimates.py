"""Check that approximate queries, which have no exact SQL equivalent, stay within their error bounds."""

import bisect
import random
from collections import defaultdict
from datetime import date

from feedwarden.queries.packages import approx_download_percentiles
from feedwarden.queries.repositories import approx_active_actors
from tests.support import jan, make_page, write_tables


def test_approx_percentiles_are_within_rank_error_bound(spark, tmp_path):
    rng = random.Random(12)
    downloads = {
        jan(1): sorted(int(rng.lognormvariate(8, 3)) - 50 for _ in range(60_000)),
        jan(2): [-7],
    }
    pages = [
        make_page([{"downloads": value} for value in values[start::10]], fetched_at)
        for fetched_at, values in downloads.items()
        for start in range(10)
    ]
    invalid_pages = [make_page([{"downloads": "n/a"}, {}], jan(day)) for day in (2, 3)]
    input_dir = write_tables(tmp_path, packages_raw=[*pages, pages[0], *invalid_pages])
    rows = approx_download_percentiles(spark, input_dir).collect()

    assert sorted(row[:3] for row in rows) == [
        (fetched_at, percentile, len(downloads[fetched_at]))
        for fetched_at in downloads
        for percentile in (50, 90, 99)
    ]
    for fetched_at, percentile, count, estimate in rows:
        min_rank = bisect.bisect_left(downloads[fetched_at], estimate) + 1
        max_rank = bisect.bisect_right(downloads[fetched_at], estimate)
        tolerance = count / 1000 + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_approx_actor_counts_are_within_five_percent(spark, tmp_path):
    rng = random.Random(13)
    pages = []
    actors = defaultdict(set)
    for repo, size in {
        "o/huge": 30_000,
        "o/large": 2000,
        "o/small": 20,
        "o/tiny": 1,
    }.items():
        for month in (1, 2):
            logins = ["", *(f"user{rng.randrange(2 * size)}" for _ in range(size))]
            events = [
                {"actor": {"login": login}, "created_at": f"2024-0{month}-01T00:10:00Z"}
                for login in logins
            ]
            incomplete_events = [
                {"actor": {"login": "timeless"}},
                {"created_at": "2020-01-01"},
            ]
            pages += [
                make_page(events + incomplete_events, jan(day), repo_name=repo)
                for day in (1, 2)
            ]
            for key in (
                (repo, date(2024, month, 1)),
                (repo, None),
                (None, date(2024, month, 1)),
                (None, None),
            ):
                actors[key].update(logins)

    rows = approx_active_actors(
        spark, write_tables(tmp_path, repo_events_raw=pages)
    ).collect()
    assert len(rows) == len(actors)
    for repo, month, estimate in rows:
        assert abs(estimate - len(actors[repo, month])) <= 0.05 * len(
            actors[repo, month]
        )

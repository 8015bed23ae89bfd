import os
import random
import time
from datetime import datetime

from feedwarden.streaming import jobs
from feedwarden.streaming.source import read_page_stream
from feedwarden.tables.history import package_history
from tests.support import (
    to_multiset,
    make_cve,
    make_cve_page,
    jan,
    package,
    make_page,
    collect_multiset,
    table,
)


class StreamingJobHarness:
    """Writes pages as input files and runs a new job instance after each delivery to simulate a restart."""

    def __init__(self, spark, folder, job_cls):
        self.spark, self.folder = spark, folder
        self.new_job = lambda: job_cls(spark, folder / "job")

    def land(self, **pages):
        for name in self.new_job().tables:
            table(self.spark, name, pages.get(name, [])).coalesce(1).write.parquet(
                str(self.folder / name), "append"
            )

    def run(self, files_per_batch=10):
        job = self.new_job()
        streams = [
            read_page_stream(self.spark, str(self.folder / name), name, files_per_batch)
            for name in job.tables
        ]
        job.catch_up(*streams)
        return job.read()

    def deliver(self, **pages):
        self.land(**pages)
        return self.run()

    def replay_last_batch(self):
        """Rerun the job, simulating a crash between the last batch's sink write and its checkpoint commit."""
        commits_dir = self.folder / "job" / "progress" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)
        return self.run()


def make_event(event_id, created_at="2024-01-10T08:30:00Z", event_type="Push"):
    return {
        "id": event_id,
        "type": event_type,
        "actor": {"login": "kim"},
        "created_at": created_at,
    }


FIRST_EVENTS = [
    make_page(
        [
            make_event("1"),
            make_event("1"),
            make_event(None),
            make_event("2", "unknown"),
        ],
        jan(30),
    ),
    make_page("[", jan(30)),
]
LATE_EVENTS = [
    make_page(
        [
            make_event("1"),
            make_event("3"),
            make_event("4", "2020-01-01T05:30:00+05:30", None),
        ],
        datetime(2020, 1, 2),
    ),
    make_page([make_event("1")], jan(19), repo_name="other/kit"),
]


def test_deduplicates_events_across_restarts(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.RepoEvents)
    assert harness.deliver().count() == 0
    for pages in (
        FIRST_EVENTS,
        [make_page([make_event("5")], jan(31))],
        [],
        LATE_EVENTS,
        FIRST_EVENTS * 50,
    ):
        harness.deliver(repo_events_raw=pages)
    expected = to_multiset(
        [*(("octo/kit", event_id) for event_id in "12345"), ("other/kit", "1")]
    )
    assert (
        collect_multiset(harness.replay_last_batch(), "repo_name", "event_id")
        == expected
    )


def test_ingests_new_file_with_old_modification_time(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.RepoEvents)
    harness.deliver(repo_events_raw=FIRST_EVENTS)
    harness.deliver(repo_events_raw=FIRST_EVENTS)
    processed_files = set(tmp_path.glob("repo_events_raw/*.parquet"))
    harness.land(repo_events_raw=LATE_EVENTS)
    old_mtime = time.time() - 400 * 86_400
    for path in set(tmp_path.glob("repo_events_raw/*.parquet")) - processed_files:
        os.utime(path, (old_mtime, old_mtime))
    assert harness.run().count() == 5


def test_late_events_are_counted_in_their_event_time_hour(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.RepoActivity)
    harness.deliver(repo_events_raw=FIRST_EVENTS)
    harness.deliver(repo_events_raw=LATE_EVENTS)
    harness.deliver(repo_events_raw=LATE_EVENTS)
    assert collect_multiset(harness.replay_last_batch()) == to_multiset(
        [
            ("octo/kit", "Push", jan(10), 2),
            ("octo/kit", None, datetime(2020, 1, 1), 1),
            ("other/kit", "Push", jan(10), 1),
        ]
    )


def test_older_fetch_does_not_overwrite_newer_record(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, jobs.CveDetails)
    harness.deliver(
        cve_raw=[
            make_cve_page(
                [make_cve("a", score=5.0), make_cve("b", score=5.0), make_cve(None)],
                jan(5),
            )
        ]
    )
    harness.deliver(
        cve_raw=[
            make_cve_page([make_cve("a", score=1.0)], jan(4)),
            make_cve_page([make_cve("b")], jan(6)),
        ]
    )
    actual = collect_multiset(
        harness.replay_last_batch(), "cve_id", "cvss_score", "_ingested_at"
    )
    assert actual == to_multiset([("a", 5.0, jan(5)), ("b", None, jan(6))])


def test_alerts_are_deduplicated_and_keep_earliest_timestamp(spark, tmp_path):
    high_risk_package = package("bad", description="wallet", _is_suspicious=True)
    harness = StreamingJobHarness(spark, tmp_path, jobs.CriticalAlerts)
    harness.deliver(
        cve_raw=[
            make_cve_page(
                [make_cve("a", score=9.0), make_cve("b", score=9.9, label="HIGH")],
                jan(5),
            )
        ]
    )
    harness.deliver(
        cve_raw=[
            make_cve_page(
                [make_cve("a", score=9.5), make_cve(None, score=9.5)], jan(2)
            ),
            make_cve_page([make_cve("a", score=1.0)], jan(9)),
        ],
        packages_raw=[
            make_page(
                [high_risk_package, package("mild", description="wallet")], jan(3)
            ),
            make_page([package("bad")], jan(4)),
        ],
    )
    alerts = collect_multiset(harness.replay_last_batch())
    assert alerts == to_multiset(
        [("CRITICAL_CVE", "a", jan(2)), ("HIGH_RISK_PACKAGE", "bad", jan(3))]
    )


def test_streaming_history_matches_batch_for_out_of_order_pages(spark, tmp_path):
    rng = random.Random(8)
    pages = [
        make_page(
            [package(package_id, version=rng.choice("12"), downloads=rng.randrange(3))],
            jan(day),
        )
        for day in range(1, 8)
        for package_id in rng.choices([*"abcdef", None], k=8)
    ]
    shuffled_pages = rng.sample(pages, len(pages)) + pages[-5:]
    harness = StreamingJobHarness(spark, tmp_path, jobs.PackageHistory)
    harness.deliver(packages_raw=shuffled_pages[:25])
    for batch in (
        shuffled_pages[25:50],
        [make_page("[", jan(1))],
        shuffled_pages[50:53],
        shuffled_pages[53:],
    ):
        harness.land(packages_raw=batch)
    expected = collect_multiset(package_history(table(spark, "packages_raw", pages)))
    assert collect_multiset(harness.run(files_per_batch=1)) == expected
    assert collect_multiset(harness.replay_last_batch()) == expected

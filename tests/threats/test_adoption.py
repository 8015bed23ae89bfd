import random
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from feedwarden.queries.threats import patch_adoption_rates
from tests.support import (
    to_multiset,
    make_cve,
    make_cve_page,
    jan,
    package,
    make_page,
    collect_multiset,
    write_tables,
)

LAST_DAY = 60


def day_to_timestamp(day):
    return datetime(2023, 12, 1, 8) + timedelta(days=day)


@dataclass
class SimulatedPackage:
    """Ground-truth package history used to generate snapshots and download counts."""

    name: str
    repo: str
    created: int
    releases: list[int]
    users: int

    def record(self, day):
        version_days = [
            self.created,
            *(release for release in self.releases if release <= day),
        ]
        return package(
            self.name,
            version=str(len(version_days)),
            repository=f"https://code.example/{self.repo}.git",
            created_at=day_to_timestamp(self.created).isoformat(),
            updated_at=day_to_timestamp(version_days[-1]).isoformat(),
        )


def expected_row(cve_id, repo, fix_day, packages):
    affected_packages = [
        pkg for pkg in packages if pkg.repo == repo and pkg.created < fix_day
    ]
    total_users = sum(pkg.users for pkg in affected_packages)
    rates = [
        (
            sum(
                pkg.users
                for pkg in affected_packages
                if any(fix_day <= day <= fix_day + window_days for day in pkg.releases)
            )
            / total_users
            if total_users and fix_day + window_days <= LAST_DAY
            else None
        )
        for window_days in (7, 30)
    ]
    status = (
        "MITIGATED"
        if any(rate is not None and rate >= 0.8 for rate in rates)
        else "PATCHED"
    )
    return (
        cve_id,
        "UNKNOWN",
        day_to_timestamp(fix_day).date(),
        len(affected_packages),
        *rates,
        status,
    )


def test_adoption_rates_match_brute_force(spark, tmp_path):
    rng = random.Random(2)
    repos = ["o/a", "o/a", "o/b", "o/c"]
    packages = []
    for i in range(16):
        created_day = rng.randrange(20)
        release_days = sorted(
            rng.sample(range(created_day + 1, LAST_DAY), rng.randrange(4))
        )
        packages.append(
            SimulatedPackage(
                f"p{i}", rng.choice(repos), created_day, release_days, rng.randrange(50)
            )
        )
    fixes = {
        f"CVE-2024-{n:04d}": (rng.choice([*repos, "o/unused"]), rng.randrange(LAST_DAY))
        for n in range(60)
    }
    release_pages = [
        make_page(
            [
                {
                    "body": f"Fixes {cve_id}",
                    "published_at": day_to_timestamp(day).isoformat(),
                }
            ],
            jan(30),
            repo_name=repo.upper(),
        )
        for cve_id, (repo, day) in fixes.items()
    ]
    draft_page = make_page(
        [{"body": "Fixes CVE-2024-9999", "published_at": "2024-01-01", "draft": True}],
        jan(30),
    )
    input_dir = write_tables(
        tmp_path,
        packages_raw=[
            make_page(
                [pkg.record(day) for pkg in packages if pkg.created <= day],
                day_to_timestamp(day),
            )
            for day in range(LAST_DAY + 1)
        ],
        package_downloads=[
            (pkg.name, date(2024, 1, day), pkg.users * day)
            for pkg in packages
            for day in (1, 2, 3, 3)
        ],
        cve_raw=[
            make_cve_page(
                [make_cve(cve_id) for cve_id in [*fixes, "CVE-2024-9999", None]], jan(1)
            )
        ],
        releases_raw=[*release_pages, *release_pages, draft_page],
    )

    expected = [expected_row(cve_id, *fix, packages) for cve_id, fix in fixes.items()]
    expected.append(("CVE-2024-9999", "UNKNOWN", None, None, None, None, "OPEN"))
    assert {row[-1] for row in expected} == {"OPEN", "PATCHED", "MITIGATED"}
    assert collect_multiset(
        patch_adoption_rates(spark, input_dir, day_to_timestamp(LAST_DAY + 1))
    ) == to_multiset(expected)

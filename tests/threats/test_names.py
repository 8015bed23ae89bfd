import itertools
import random
from collections import Counter

from feedwarden.queries import threats
from feedwarden.tables.lake import Lake
from feedwarden.threats import names
from tests import brute_force
from tests.support import (
    to_multiset,
    jan,
    package,
    make_page,
    collect_multiset,
    write_tables,
)


def write_registry_tables(directory):
    """Write packages with similar mixed-case names (some null or duplicated) and tied, null and negative downloads."""
    rng = random.Random(9)
    records = [
        package(
            f"p{i:03d}",
            name=(
                None
                if i % 41 == 0
                else "".join(rng.choices("abAé 😀", k=rng.randint(1, 7)))
            ),
            downloads=rng.choice([None, -5, 0, *range(1, 20)]),
        )
        for i in range(200)
    ]
    snapshot = make_page(records, jan(2))
    return records, write_tables(
        directory,
        packages_raw=[
            make_page([package("gone", name="ab")], jan(1)),
            snapshot,
            snapshot,
        ],
    )


def test_typosquat_candidates_match_brute_force(spark, tmp_path):
    records, input_dir = write_registry_tables(tmp_path)
    named_packages = [
        (record["id"], record["name"], record["downloads"])
        for record in records
        if record["name"] is not None
    ]
    ranked_by_downloads = sorted(
        (row for row in named_packages if row[2] is not None),
        key=lambda row: (-row[2], row[0]),
    )

    def compute_expected(targets):
        pairs = (
            (candidate, target)
            for candidate in named_packages
            for target in targets
            if target[2] > (candidate[2] or 0)
        )
        pairs_with_distance = (
            (
                *candidate,
                *target,
                brute_force.edit_distance(candidate[1].lower(), target[1].lower()),
            )
            for candidate, target in pairs
        )
        return to_multiset(pair for pair in pairs_with_distance if pair[-1] in (1, 2))

    assert collect_multiset(
        threats.typosquat_candidates(spark, input_dir)
    ) == compute_expected(ranked_by_downloads)
    assert collect_multiset(
        names.find_typosquat_candidates(Lake(spark, input_dir).best_packages(), 25)
    ) == compute_expected(ranked_by_downloads[:25])


def test_lookalike_name_clusters_match_brute_force(spark, tmp_path):
    records, input_dir = write_registry_tables(tmp_path)
    lowercase_names = {
        record["name"].lower() for record in records if record["name"] is not None
    }
    component_by_name = brute_force.connected_components(
        pair
        for pair in itertools.combinations(lowercase_names, 2)
        if brute_force.edit_distance(*pair) == 1
    )
    component_sizes = Counter(component_by_name.values())
    assert len(component_sizes) > 1
    expected = to_multiset(
        (name, component_id, component_sizes[component_id])
        for name, component_id in component_by_name.items()
    )
    assert (
        collect_multiset(threats.lookalike_name_families(spark, input_dir)) == expected
    )


def test_detects_name_reuse_by_different_publisher(spark, tmp_path):
    previous_records = [
        package(package_id, name=package_id)
        for package_id in ("kept", "renamed", "vanished", "moved")
    ]
    current_records = [
        package("kept", name="kept"),
        package("renamed", name="fresh"),
        package("successor", name="moved"),
        *(
            package(f"new-{name}", name=name.upper(), publisher="squatter")
            for name in ("kept", "renamed", "vanished")
        ),
    ]
    input_dir = write_tables(
        tmp_path,
        packages_raw=[
            make_page(previous_records, jan(1)),
            make_page(current_records, jan(2)),
        ],
    )
    assert collect_multiset(
        threats.reused_package_names(spark, input_dir),
        "package_id",
        "original_id",
        "was_given_up",
    ) == to_multiset(
        [
            ("new-kept", "kept", False),
            ("new-renamed", "renamed", True),
            ("new-vanished", "vanished", True),
        ]
    )

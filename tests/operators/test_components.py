import itertools
import random
from unittest import mock

from feedwarden.operators import components
from feedwarden.session import get_shared_dir
from feedwarden.sources.folders import folder_names
from tests import brute_force
from tests.support import collect_by_key, make_df


def collect_components(spark, edges):
    return collect_by_key(
        components.connected_components(
            make_df(spark, "a int, b int", edges), "a", "b"
        ),
        "node",
        "component",
    )


def test_converges_in_few_iterations_on_long_chains_hubs_and_cycles(spark):
    rng = random.Random(11)
    edges = [
        *itertools.pairwise(range(200)),
        *itertools.pairwise(rng.sample(range(1000, 1300), 300)),
        *((2999, leaf) for leaf in range(2000, 2400)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(300)),
    ]
    dirs_before = folder_names(spark, get_shared_dir(spark))
    with mock.patch.object(
        components, "_are_stars", wraps=components._are_stars
    ) as convergence_check:
        assert collect_components(spark, edges * 2) == brute_force.connected_components(
            edges
        )
    assert convergence_check.call_count <= 10
    assert len(set(folder_names(spark, get_shared_dir(spark))) - set(dirs_before)) == 1


def test_ignores_self_loops_and_null_endpoints(spark):
    assert collect_components(spark, [(1, 1), (2, None), (None, None)]) == {}

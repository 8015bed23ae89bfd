import itertools
import random

import pytest

from feedwarden.operators.edit_distance import edit_distance_join, one_edit_links
from tests import brute_force
from tests.support import to_multiset, make_df, collect_multiset


def generate_similar_strings(seed, count, max_length):
    """Return distinct random strings from a small alphabet of 1- to 4-byte characters, so many are near matches."""
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices("abé😀", k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


def make_string_df(spark, column, values):
    return make_df(spark, f"{column} string", [(value,) for value in values])


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, limit):
    texts = generate_similar_strings(1, 500, 9)
    targets = generate_similar_strings(2, 80, 9)
    pairs = (
        (text, target, brute_force.edit_distance(text, target))
        for text in texts
        for target in targets
    )
    matches_df = edit_distance_join(
        make_string_df(spark, "a", [*texts, None]),
        "a",
        make_string_df(spark, "b", targets),
        "b",
        limit,
    )
    assert collect_multiset(matches_df) == to_multiset(
        pair for pair in pairs if pair[2] <= limit
    )


def test_one_edit_links_yield_same_components_as_brute_force(spark):
    base = "".join(random.Random(4).choices("abc", k=400))
    long_texts = [
        base,
        base[1:],
        base + "x",
        base[:200] + "y" + base[201:],
        base[:200] + "yy" + base[202:],
        base[::-1],
    ]
    texts = [*generate_similar_strings(3, 250, 8), *long_texts]
    pairs = itertools.combinations(texts, 2)
    one_edit_pairs = [
        (a, b)
        for a, b in pairs
        if abs(len(a) - len(b)) <= 1 and brute_force.edit_distance(a, b) == 1
    ]
    edges = one_edit_links(make_string_df(spark, "name", texts), "name").collect()
    assert brute_force.connected_components(edges) == brute_force.connected_components(
        one_edit_pairs
    )


def test_edge_count_is_linear_in_number_of_name_variants(spark):
    variants = [f"kit-{chr(code_point)}" for code_point in range(0x4E00, 0x4E00 + 2000)]
    assert (
        one_edit_links(make_string_df(spark, "name", variants), "name").count()
        == len(variants) - 1
    )


def test_very_long_names_are_compared_without_truncation(spark):
    base = "".join(random.Random(5).choices("abc", k=30_000))
    texts = [base, base[:29_000] + "x" + base[29_000:], base[:-1] + "yy"]
    assert one_edit_links(make_string_df(spark, "name", texts), "name").collect() == [
        (texts[1], base)
    ]

import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from feedwarden.functions import payloads
from tests.support import evaluate_column_function

RECORD = {
    "id": "a\\b",
    "n": 1,
    "extra": {"x": [1]},
    "owner": {"ok": True, "name": "k\n"},
    "tags": [{"name": "x"}],
}
RECORD_TYPE = "struct<id string, n int, owner struct<ok boolean, name string>, tags array<struct<name string>>>"


def generate_corrupted_json(text, count):
    """Generate synthetic corrupted JSON: every prefix of ``text``, plus ``count`` randomly mutated copies."""
    rng = random.Random(5)
    variants = [text[:end] for end in range(len(text) + 1)]
    for _ in range(count):
        characters = list(text)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(characters))
            characters[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *'{}[]",:\\ x1\n']
            )
        variants.append("".join(characters))
    return variants


def with_trailing_text(values):
    """Generate synthetic injection payloads by appending text that continues an enclosing JSON object or array."""
    suffixes = [
        ',"x":1',
        ',"_end":true}',
        ',"payload":[{"id":"evil"}]',
        ",0]",
        ",1",
        "]",
        "}",
        " junk",
        " ",
    ]
    return [
        value + "".join(parts)
        for value in values
        for n in (1, 2, 3)
        for parts in itertools.product(suffixes, repeat=n)
    ]


def parses_as(text, expected_type):
    try:
        return isinstance(json.loads(text), expected_type)
    except ValueError:
        return False


@pytest.mark.parametrize(
    ("accepts", "kind"),
    [
        (payloads.is_json, object),
        (payloads.is_json_array, list),
        (payloads.is_json_object, dict),
        (lambda text: F.isnotnull(payloads.json_objects(text, RECORD_TYPE)), list),
        (lambda text: F.isnotnull(payloads.parse_payload(text, RECORD_TYPE)), dict),
    ],
)
def test_accepts_valid_payloads_and_rejects_invalid_ones(spark, accepts, kind):
    texts = [
        *generate_corrupted_json(json.dumps([RECORD, RECORD]), 3000),
        *generate_corrupted_json(json.dumps(RECORD), 3000),
    ]
    texts += [
        "null",
        "7",
        "[] []",
        "[{}] junk",
        "{}}",
        "[{'id': 'a'}]",
        '{"id": "a", "id": "b"}',
        " \n[] \n",
        "<html>",
    ]
    texts += with_trailing_text(["[]", json.dumps([RECORD]), json.dumps(RECORD), "7"])
    results = evaluate_column_function(spark, accepts, texts)
    assert [
        text
        for text, is_accepted in zip(texts, results)
        if is_accepted != parses_as(text, kind)
    ] == []


def test_type_mismatch_nulls_only_the_affected_field(spark):
    mistyped_record = {
        "n": "3",
        "owner": {"ok": "yes", "name": "k"},
        "tags": ["x"],
        "id": "a",
    }
    text = json.dumps([mistyped_record, {"n": 2**40, "ID": "b"}])
    [(first, second)] = evaluate_column_function(
        spark, lambda value: payloads.json_objects(value, RECORD_TYPE), [text]
    )
    assert first == ("a", None, (None, "k"), None)
    assert second == (None, None, None, None)


def test_json_objects_skips_non_object_elements(spark):
    elements = [{"id": "a"}, 5, None, "text", [{"id": "inner"}], {"id": "b"}]
    top_level_ids = evaluate_column_function(
        spark,
        lambda text: payloads.json_objects(text, RECORD_TYPE)["id"],
        [json.dumps(elements)],
    )
    nested_ids = evaluate_column_function(
        spark,
        lambda text: payloads.json_objects(text, RECORD_TYPE, "items")["id"],
        [json.dumps({"items": elements})],
    )
    assert top_level_ids == nested_ids == [["a", "b"]]


def test_record_count(spark):
    texts = [
        "[]",
        "[1, 2]",
        "{}",
        "7",
        '{"items": [1, {}, null]}',
        '{"items": 4}',
        '[{"items": [1, 2, 3]}]',
    ]
    assert evaluate_column_function(
        spark, lambda text: payloads.record_count(text, "items"), texts
    ) == [0, 2, 1, 1, 3, 1, 1]

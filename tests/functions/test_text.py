from feedwarden.functions import text
from tests.support import evaluate_column_function


def test_terms_match_as_case_insensitive_literal_substrings(spark):
    texts = ["EMAIL spoofing", "uses C++", "uses cc", "", None]
    actual = evaluate_column_function(
        spark, lambda value: text.contains_any_term(value, ["ai", "c++"]), texts
    )
    assert actual == [True, True, False, False, None]
    assert evaluate_column_function(
        spark, lambda value: text.contains_any_term(value, []), ["anything"]
    ) == [False]


def test_array_contains_matches_exactly_and_handles_nulls(spark):
    arrays = [["a", "b"], ["A"], ["a", None], ["c", None], [], None]
    contains_any = evaluate_column_function(
        spark,
        lambda items: text.array_contains_any(items, "ab"),
        arrays,
        "array<string>",
    )
    contains_all = evaluate_column_function(
        spark,
        lambda items: text.array_contains_all(items, "ab"),
        arrays,
        "array<string>",
    )
    assert contains_any == [True, False, True, None, False, None]
    assert contains_all == [True, False, False, False, False, None]


def test_whole_number(spark):
    texts = ["12", "-3", "1.5", " 7", "n/a", "", "99999999999", None]
    assert (
        evaluate_column_function(spark, text.whole_number, texts)
        == [12, -3] + [None] * 6
    )


def test_extract_repository(spark):
    expected = {
        "https://code.example/octo/kit": "octo/kit",
        "HTTPS://CODE.EXAMPLE/Octo/Kit.git": "octo/kit",
        "https://code.example/octo/kit.git/issues/7": "octo/kit",
        "https://code.example/octo/kit.js#readme": "octo/kit.js",
        "https://code.example/octo/kit.github?tab=1": "octo/kit.github",
        "https://code.example/octo": None,
        "https://code.example/octo/": None,
        "https://codexexample/octo/kit": None,
        "see https://code.example/octo/kit": None,
        None: None,
    }
    assert evaluate_column_function(
        spark, lambda url: text.extract_repository(url, "code.example"), expected
    ) == list(expected.values())

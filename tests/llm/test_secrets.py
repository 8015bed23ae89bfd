"""All credentials in this module are synthetic test data."""

import hashlib
import math
import random
import re
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedwarden.llm import queries
from feedwarden.llm.randomness import (
    ENCODINGS,
    normal_tail,
    rejection_cutoffs,
    with_randomness,
)
from feedwarden.llm.secrets import find_secrets
from tests.llm.support import make_documents_df, sort_rows, generate_text, table

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def brute_force_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def key(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_known_patterns_match_brute_force_on_edge_cases(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["token", "API_KEY", "paſſword", "=", ": ", "'", " ", "😀", "\n"]
    fragments += ["AKIA", "Q7" * 4, "0a1b2c3d4e5f", "x"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(200)]
    rows += [
        (200, None),
        (201, ""),
        (202, "token=token=abcdef"),
        (203, "token=token = abcdef"),
        (204, "a" * 23),
    ]
    rows += [(None, "secret:abcdef"), (205, "é passwd='abcdef' " * 20_000), rows[0]]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_row(doc_id, text):
        spans = brute_force_secret_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == pattern[0] for span in spans) for pattern in SECRET_PATTERNS
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    secrets_df = queries.document_secrets(spark, tmp_path)
    actual = [
        (*row[:5], ",".join(s for s in row.spans.split(",") if "random" not in s))
        for row in secrets_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(build_expected_row(*row) for row in rows)
    assert "Python" not in secrets_df._jdf.queryExecution().toString()


def test_span_covers_full_assignment_and_records_value_offset(spark):
    text = "😀 Token = 'abcdef' and AKIA" + "Q7" * 8
    spans = find_secrets(make_documents_df(spark, [(1, text)])).first().spans
    assert [
        (span.kind, text[span.start : span.end], text[span.value_start : span.end])
        for span in spans
    ] == [
        ("assign", "Token = 'abcdef", "abcdef"),
        ("access", text[-20:], text[-20:]),
    ]


def test_detects_random_keys_and_ignores_long_words(spark):
    keys = [
        key(seed, alphabet, 32 + seed)
        for _, alphabet in ENCODINGS
        for seed in range(25)
    ]
    words = [generate_text(seed, 12).replace(" ", "") for seed in range(200)]
    words += ["AbstractSingletonProxyFactoryBean", "usr/local/share/documentation"]
    words += ["0" * 40, "0123456789" * 8, "ab12" * 10]
    docs_df = make_documents_df(
        spark, [(doc_id, f"é {token}.") for doc_id, token in enumerate(keys + words)]
    )
    detected = {
        row.doc_id: span
        for row in find_secrets(docs_df).collect()
        for span in row.spans
        if span.kind == "random"
    }
    assert max(detected) < len(keys) and len(detected) >= 0.97 * len(keys)
    assert all(
        (span.start, span.end) == (2, 2 + len(keys[doc_id]))
        for doc_id, span in detected.items()
    )


def test_detects_keys_in_tokens_with_mixed_encoding_alphabets(spark):
    # These keys are synthetic test data.
    key_parts = [
        key(seed, string.ascii_letters + string.digits, length)
        for seed, length in enumerate((8, 30, 30, 8))
    ]
    base64url_key = "-".join(key_parts[:2])
    base64_key = "/".join(key_parts[2:])
    cases = [
        (
            f"😀 https://files.example/v1/{base64url_key}/raw",
            [(base64url_key, "base64url"), (f"{key_parts[1]}/raw", "base64")],
        ),
        (
            f"key_{key_parts[3]}/{key_parts[2]}",
            [(f"{key_parts[3]}/{key_parts[2]}", "base64")],
        ),
        (
            f"a/b-c/d-e/f-g/h-i/j-k/l v1/{base64url_key} {base64_key}",
            [(base64url_key, "base64url"), (base64_key, "base64")],
        ),
        ("usr/local/share/documentation/getting-started-with-the-installation", []),
    ]
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    spans_by_doc = dict(find_secrets(docs_df).collect())
    for doc_id, (text, expected_keys) in enumerate(cases):
        assert [
            (text[span.start : span.end], span.encoding)
            for span in spans_by_doc[doc_id]
        ] == expected_keys


def test_each_randomness_statistic_detects_its_target_pattern(spark):
    tokens = [
        "a1a1a1a1a1a1a1a1a1a1",
        "0123456789abcdef" * 4,
        "0f1e2d3c4b5a6978" * 4,
        "a+b-c",
        None,
    ]
    rows = with_randomness(
        table(spark, [(token,) for token in tokens], token=pa.string())
    ).collect()
    low_cardinality, ascending, alternating, mixed_encoding, null_token = rows
    assert low_cardinality.encoding == "hex" and low_cardinality.z_symbols > 5
    assert ascending.z_symbols == 0 and ascending.z_serial > 5 and ascending.z_runs < -5
    assert alternating.z_symbols == 0 and alternating.z_runs == pytest.approx(
        math.sqrt(63)
    )
    assert (mixed_encoding.encoding, mixed_encoding.p_value, null_token.p_value) == (
        None,
        None,
        None,
    )


def test_random_tokens_rarely_have_significant_p_values(spark):
    tokens = [
        (key(seed, string.ascii_letters + string.digits, 24),) for seed in range(2000)
    ]
    assert (
        with_randomness(table(spark, tokens, token=pa.string()))
        .filter("p_value < 0.01")
        .count()
        <= 30
    )


def test_normal_tail_approximates_exact_survival_function(spark):
    actual = spark.range(8).select(normal_tail(F.col("id").cast("double"))).collect()
    assert [row[0] for row in actual] == pytest.approx(
        [math.erfc(z / math.sqrt(2)) / 2 for z in range(8)], rel=0.003
    )


def test_step_up_cutoff_is_computed_per_length_bucket(spark):
    short_rows = [(20, p) for p in (0.004, 0.5, 0.6, 0.9)]
    long_rows = [(64, p) for p in (1e-9, 1e-9, 0.004, 0.9)]
    cutoffs_df = rejection_cutoffs(
        table(spark, short_rows + long_rows, length=pa.int32(), p_value=pa.float64()),
        0.01,
    )
    assert cutoffs_df.collect() == [(12, math.floor(-20 * math.log10(0.004)))]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).count() == 0

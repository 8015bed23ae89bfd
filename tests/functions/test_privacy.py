import hmac
import random
import re

import pytest

from feedwarden.functions.privacy import pseudonymize, redact_emails
from tests.support import evaluate_column_function

# All email addresses and secrets in this module are synthetic test data.
REFERENCE_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")


def test_redaction_matches_reference_regex(spark):
    rng = random.Random(1)
    fragments = ["a", "bc", "@", ".", "-", "_", "1", " ", "é", "x@y.zz"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(3000)] + [
        "@name",
        "lexer@2.1.0",
        "",
    ]
    assert evaluate_column_function(spark, redact_emails, [*texts, None]) == [
        *(REFERENCE_EMAIL_PATTERN.sub("[EMAIL]", t) for t in texts),
        None,
    ]


def test_redacts_email_at_end_of_long_text(spark):
    long_prefix = "x" * 1_000_000
    assert evaluate_column_function(
        spark, redact_emails, [f"{long_prefix} kim@mail.example"]
    ) == [f"{long_prefix} [EMAIL]"]


@pytest.mark.parametrize("secret", ["short", "lông" * 40])
def test_pseudonymize_matches_hmac_sha256(spark, secret):
    names = ["kim", "Kim", "", "名前"]
    expected = [
        hmac.new(secret.encode(), name.encode(), "sha256").hexdigest() for name in names
    ]
    assert evaluate_column_function(
        spark, lambda name: pseudonymize(name, secret), [*names, None]
    ) == [*expected, None]


def test_pseudonymize_rejects_empty_secret(spark):
    with pytest.raises(ValueError, match="secret"):
        evaluate_column_function(spark, lambda name: pseudonymize(name, ""), ["kim"])

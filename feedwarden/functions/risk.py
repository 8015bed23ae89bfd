"""Risk rules for packages.

A rule set maps flag names to boolean columns, in output order. A null condition does not trigger its
rule. To add a rule, extend a set: ``daily_rules(as_of) | {"NO_LICENSE": F.col("license").isNull()}``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwarden.functions.text import contains_any_term
from feedwarden.functions.times import TimestampLike, days_between

Rules = dict[str, Column]

# Registry record columns used by the daily and refresh rules.
RULE_INPUTS = (
    "name",
    "description",
    "is_verified",
    "downloads",
    "created_at",
    "source_flagged",
)

# Keywords typical of packages that steal keys and wallets, and of placeholder descriptions.
CRYPTO_TERMS = ("crypto", "wallet", "bitcoin", "ethereum", "seed", "mnemonic")
PLACEHOLDER_TERMS = ("test", "example", "placeholder", "todo", "lorem ipsum")


def mentions_crypto(text: Column) -> Column:
    """Check for a crypto term or any occurrence of ``private`` (broad match)."""
    return contains_any_term(text, (*CRYPTO_TERMS, "private"))


def mentions_crypto_or_private_key(text: Column) -> Column:
    """Check for a crypto term or ``private`` followed by ``key`` (narrow match)."""
    return contains_any_term(text, CRYPTO_TERMS) | F.lower(text).rlike("private.?key")


def is_short(description: Column, min_length: int = 30) -> Column:
    """Check whether the description is null or shorter than ``min_length``."""
    return description.isNull() | (F.length(description) < min_length)


def is_placeholder(description: Column, min_length: int = 20) -> Column:
    """Check whether the description has placeholder text or is shorter than ``min_length``. Return null for null."""
    return contains_any_term(description, PLACEHOLDER_TERMS) | (
        F.length(description) < min_length
    )


def is_unverified_and_popular(
    is_verified: Column, downloads: Column, above: int = 3000
) -> Column:
    """Check whether the publisher is explicitly unverified and downloads exceed ``above``."""
    return ~is_verified & (downloads > above)


def is_new_and_popular(
    age_days: Column, downloads: Column, *, younger_than: int, above: int
) -> Column:
    """Check whether a new package has suspiciously high downloads. Future creation dates count as new."""
    return (age_days < younger_than) & (downloads > above)


def download_rate(downloads: Column, age_days: Column) -> Column:
    """Compute average downloads per day, using a minimum package age of one day."""
    return downloads / F.greatest(age_days, F.lit(1))


def daily_rules(as_of: TimestampLike) -> Rules:
    """Return the daily job's five rules for parsed registry records."""
    name = F.col("name")
    description = F.col("description")
    downloads = F.col("downloads")
    age_days = days_between(F.col("created_at"), as_of)
    return {
        "CRYPTO_KEYWORDS": mentions_crypto(name)
        | mentions_crypto(description)
        | contains_any_term(name, ["eth"]),
        "SHORT_DESCRIPTION": is_short(description),
        "UNVERIFIED_HIGH_DOWNLOADS": is_unverified_and_popular(
            F.col("is_verified"), downloads
        ),
        "NEW_WITH_HIGH_DOWNLOADS": is_new_and_popular(
            age_days, downloads, younger_than=14, above=500
        ),
        "SOURCE_FLAGGED": F.col("source_flagged"),
    }


def refresh_rules() -> Rules:
    """Return the refresh job's four rules. None of them depends on the date."""
    name = F.col("name")
    description = F.col("description")
    return {
        "CRYPTO_KEYWORDS": mentions_crypto(name) | mentions_crypto(description),
        "SHORT_DESCRIPTION": is_short(description),
        "UNVERIFIED_HIGH_DOWNLOADS": is_unverified_and_popular(
            F.col("is_verified"), F.col("downloads")
        ),
        "SOURCE_FLAGGED": F.col("source_flagged"),
    }


def pattern_rules(
    as_of: TimestampLike,
    name: Column,
    description: Column,
    downloads: Column,
    created_at: Column,
) -> Rules:
    """Return three rules that work on any package table, as they need no publisher data or registry flag."""
    age_days = days_between(created_at, as_of)
    return {
        "CRYPTO_KEYWORDS": mentions_crypto_or_private_key(name)
        | mentions_crypto_or_private_key(description),
        "SUSPICIOUS_DESCRIPTION": is_placeholder(description),
        "RAPID_DOWNLOADS": is_new_and_popular(
            age_days, downloads, younger_than=7, above=1000
        ),
    }


def triggered_rule_names(rules: Rules) -> Column:
    """Return the names of the triggered rules, in rule order."""
    # Use array_remove with empty strings because it supports codegen, unlike array_compact.
    return F.array_remove(
        F.array(
            *(
                F.when(condition, flag).otherwise("")
                for flag, condition in rules.items()
            )
        ),
        "",
    )

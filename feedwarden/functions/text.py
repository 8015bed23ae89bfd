"""Helpers for string and array columns."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any_term(text: Column, terms: Iterable[str]) -> Column:
    """Check whether the text contains any term as a case-insensitive substring. Return null for null text."""
    pattern = "|".join(re.escape(term.lower()) for term in terms)
    return F.lower(text).rlike(pattern) if pattern else F.lit(False)


def array_contains_any(items: Column, values: Iterable[str]) -> Column:
    """Check whether the array contains any of ``values``. Return null if it is null, or has a null and no match."""
    return F.arrays_overlap(items, F.lit(list(values)))


def array_contains_all(items: Column, values: Iterable[str]) -> Column:
    """Check whether the array contains all of ``values``. Return null for a null array."""
    return F.array_size(F.array_except(F.lit(list(values)), items)) == 0


def whole_number(text: Column) -> Column:
    """Cast an integer string to int. Return null for any other text."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text).try_cast("int")


def preview(text: Column | str, length: int) -> Column:
    """Truncate a description to ``length`` characters for display in a report."""
    return F.substring(text, 1, length).alias("description_preview")


def extract_repository(url: Column, host: str) -> Column:
    """Extract the lowercase ``owner/name`` from a repository URL on ``host``. Return null for other URLs."""
    pattern = rf"^https://{re.escape(host)}/([^/#?]+/[^/#?]+?)(?:\.git)?(?:[/#?]|\z)"
    return F.nullif(F.regexp_extract(F.lower(url), pattern, 1), F.lit(""))

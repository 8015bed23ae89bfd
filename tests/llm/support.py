"""Synthetic data helpers for the corpus operator tests."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

# Column names used internally by the operators that could collide with input columns.
CONFLICTING_COLUMNS = (
    "row",
    "bytes",
    "start",
    "lines",
    "site",
    "digest",
    "node",
    "overlap",
    "host",
    "vector",
    "leaf",
    "token",
)


def generate_text(
    seed,
    num_words,
    syllables=("ta", "ne", "ri", "so", "mu", "lak", "ven", "dor", "pi", "esh"),
):
    """Generate text from synthetic words. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_near_duplicate(text, variant_id):
    """Return ``text`` with one word modified. Each ``variant_id`` produces a different edit."""
    words = text.split(" ")
    words[7 * variant_id % len(words)] += f"x{variant_id}"
    return " ".join(words)


def table(spark, rows, **column_types):
    """Create a DataFrame from tuples, coalesced to two partitions."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark, rows):
    """Create a DataFrame with ``doc_id``, ``text`` and the columns in ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    )


def sort_rows(rows):
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)

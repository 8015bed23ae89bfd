"""DataFrame and column helpers shared by the corpus operators."""

import string
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwarden.session import materialize

BATCH_BYTES = 4 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per session: the number of active writes and the config value to restore when the last one finishes.
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = threading.Lock()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    with _active_writes_lock:
        write_count, original_value = _active_writes.get(
            spark, (0, spark.conf.get(_SHUFFLE_CLEANUP))
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        _active_writes[spark] = write_count + 1, original_value
    try:
        yield
    finally:
        with _active_writes_lock:
            write_count, original_value = _active_writes.pop(spark)
            if write_count > 1:
                _active_writes[spark] = write_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, original_value)


def settle(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to shared storage and let Spark delete the upstream shuffle files immediately.

    Spark otherwise keeps shuffle files until garbage collection, so they accumulate on disk across a job's steps.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, purpose)


def limit_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about ``BATCH_BYTES``, unless a limit is already configured.

    Spark defaults to 64 MB, and each task holds several off-heap copies of its batch. Rows are never split.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, BATCH_BYTES)


def utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def array_sum(numbers: Column | str) -> Column:
    """Return the sum of an array's elements as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)

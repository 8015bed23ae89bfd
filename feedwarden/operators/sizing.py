"""Broadcast hints based on measured DataFrame size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.session import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024**2


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for the query plan, derived from file sizes without running a job."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def broadcast_if_small(
    summary: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Mark an aggregate for broadcast if its measured size is within the limit; otherwise leave it to be shuffled.

    Spark estimates an aggregate's size from its input, so it would only discover that a huge table's summary is small
    after starting to shuffle the other side of the join. If the estimate is already within the limit, Spark picks the
    join strategy. Otherwise the aggregate is materialized once and reused for both the size check and the join.
    """
    if _estimate_size_bytes(summary) <= limit_bytes:
        return summary
    materialized = materialize(summary, "summary")
    size_bytes = (
        materialized.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    return F.broadcast(materialized) if size_bytes <= limit_bytes else materialized

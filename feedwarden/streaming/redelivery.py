"""Deduplicate redelivered stream events with no time limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.joins import skew_safe_join, bloom_prefilter
from feedwarden.session import checkpoint
from feedwarden.streaming.sink import MergeSink


def deduplicate_events(
    batch_df: DataFrame, batch_id: int, state_sink: MergeSink, rising: str
) -> DataFrame:
    """Deduplicate events within a batch and against earlier batches in ``state_sink``, keyed on its ``bucket_by``.

    State never expires and the result does not depend on the clock. In-batch duplicates are first reduced per task.
    Stored keys are read only from the batch's buckets and within its range of ``rising``, a non-null key column that
    tends to increase over time, so Parquet statistics skip most old parts. A Bloom filter limits the shuffle to
    likely matches.
    """
    keys = list(state_sink.bucket_by)
    events = checkpoint(batch_df.dropDuplicates(keys))
    existing = state_sink.stored_rows(before=batch_id, near=events)
    if existing is None:
        return events
    min_value, max_value = (
        events.agg(agg_fn(rising)).scalar() for agg_fn in (F.min, F.max)
    )
    seen_keys = bloom_prefilter(
        existing.filter(F.col(rising).between(min_value, max_value)).select(*keys),
        events,
        keys,
    )
    return skew_safe_join(events, seen_keys, keys, "left_anti", match_nulls=True)

import pyarrow as pa
from pyspark.sql import functions as F

from feedwarden.llm.frames import BATCH_BYTES, limit_batches, settle
from feedwarden.session import run_concurrently

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_concurrent_writes_preserve_session_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    counts = run_concurrently(
        spark,
        lambda num_rows: settle(spark.range(num_rows).distinct(), "numbers").count(),
        range(6),
    )
    assert counts == list(range(6))
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_value


def test_limit_batches_caps_arrow_batch_size_without_dropping_rows(spark):
    def get_batch_size(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    def iter_batch_sizes(batches):
        return (
            pa.record_batch({"size": get_batch_size(batch["text"])})
            for batch in batches
        )

    session = spark.newSession()
    limit_batches(session)
    df = session.range(100, 200, numPartitions=1).selectExpr(
        "repeat(string(id), 50000) AS text"
    )
    for sizes_df in (
        df.mapInArrow(iter_batch_sizes, "size long"),
        df.select(F.arrow_udf(get_batch_size, "long")("text")),
    ):
        batch_sizes = [size for (size,) in sizes_df.collect()]
        assert len(batch_sizes) == 100 and max(batch_sizes) < BATCH_BYTES + 200_000


def test_limit_batches_preserves_user_configured_limit(spark):
    session = spark.newSession()
    session.conf.set(ARROW_MAX_BATCH_BYTES_KEY, "9m")
    limit_batches(session)
    assert session.conf.get(ARROW_MAX_BATCH_BYTES_KEY) == "9m"

from unittest import mock

from pyspark.sql import functions as F

from feedwarden.sources.folders import folder_names
from feedwarden.streaming.sink import NUM_BUCKETS, MergeSink
from tests.support import collect_by_key, make_df


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def make_batch_df(spark, batch_id):
    return make_df(spark, "key string, n bigint", [("all", 1), (f"only{batch_id}", 1)])


def expected_totals(num_batches):
    return {"all": num_batches} | {
        f"only{batch_id}": 1 for batch_id in range(num_batches)
    }


def test_merge_is_idempotent_and_compacts_parts(spark, tmp_path):
    sink = MergeSink(spark, str(tmp_path), add_up, fan_in=2)
    assert sink.read() is None
    for batch_id, expected_part_count in enumerate([1, 1, 2, 1, 2, 2]):
        for _ in range(2):
            sink.merge(make_batch_df(spark, batch_id), batch_id)
        result_df = sink.read()
        assert collect_by_key(result_df, "key", "n") == expected_totals(batch_id + 1)
        assert (
            len({path.rpartition("/")[0] for path in result_df.inputFiles()})
            == expected_part_count
        )


def test_fan_in_can_change_between_runs(spark, tmp_path):
    for batch_id, fan_in in enumerate([2, 2, 2, 2, 3, 3]):
        sink = MergeSink(spark, str(tmp_path), add_up, fan_in)
        sink.merge(make_batch_df(spark, batch_id), batch_id)
    assert collect_by_key(sink.read(), "key", "n") == expected_totals(6)


def test_ignores_uncommitted_parts_and_unrelated_files(spark, tmp_path):
    sink = MergeSink(spark, str(tmp_path), add_up)
    sink.merge(make_batch_df(spark, 0), 0)
    make_batch_df(spark, 1).write.parquet(
        str(tmp_path / "0000000" / "0000000001-from-1-stopped")
    )
    (tmp_path / "notes.txt").touch()
    assert collect_by_key(sink.read(), "key", "n") == expected_totals(1)


def test_small_batch_reads_only_matching_buckets(spark, tmp_path):
    sink = MergeSink(spark, str(tmp_path), add_up, fan_in=2, bucket_by=["key"])
    batch_df = make_df(spark, "key string, n bigint", [(str(i), 1) for i in range(300)])
    for batch_id in range(3):
        sink.merge(batch_df, batch_id)
    pruned_df = sink.stored_rows(near=batch_df.filter("key = '7'"))
    assert collect_by_key(add_up(pruned_df), "key", "n")["7"] == 3
    assert len(pruned_df.inputFiles()) * NUM_BUCKETS == len(
        sink.stored_rows().inputFiles()
    )


def test_read_skips_listing_directories_superseded_by_compaction(spark, tmp_path):
    sink = MergeSink(spark, str(tmp_path), add_up)
    for batch_id in (0, 1500, 2500, 4095):
        sink.merge(make_batch_df(spark, batch_id), batch_id)
    with mock.patch(
        "feedwarden.streaming.sink.folder_names", wraps=folder_names
    ) as folder_names_spy:
        assert collect_by_key(sink.read(), "key", "n")["all"] == 4
    assert folder_names_spy.call_count == 2

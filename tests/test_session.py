from unittest import mock

import pytest

from feedwarden import session


def make_stub_session(master, configured_dir):
    """Create a mock session whose SparkContext has no checkpoint directory set."""
    spark = mock.Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = configured_dir
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_stub_session("yarn", "hdfs:///shared")
    session.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_stub_session(master, None))


def test_all_concurrent_jobs_finish_before_an_error_is_raised(spark):
    row_counts = []

    def job(divisor):
        row_counts.append(spark.range(10 // divisor).count())

    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, job, [0, 1, 2])
    assert sorted(row_counts) == [5, 10]

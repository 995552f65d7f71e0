import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from quotelake import session
from quotelake.functions.retries import RetryPolicy
from quotelake.sources.rows import from_records
from quotelake.streaming import outlets, queues
from quotelake.streaming.row_source import BoundedParquetDataSource
from tests.support import START, values


def make_fake_session(master, checkpoint_dir=None):
    """Build a SparkSession stub, since tests cannot start a real cluster."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=len
    )
    conf = {"spark.checkpoint.dir": checkpoint_dir}
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_is_under_configured_checkpoint_dir():
    scratch_path = session.new_scratch_path(
        make_fake_session("yarn", "hdfs:///shared/")
    )
    assert scratch_path.startswith("hdfs:///shared/quotelake-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_on_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_path(make_fake_session(master))


def test_configure_session_preserves_user_tuning(spark):
    user_session = spark.newSession()
    user_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    user_session.conf.set("spark.sql.inMemoryColumnarStorage.compressed", "true")
    session.configure_session(user_session)
    assert user_session.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"
    assert (
        user_session.conf.get("spark.sql.inMemoryColumnarStorage.compressed") == "true"
    )


def test_executor_code_unpickles_without_package_installed(store, tmp_path):
    outlet = outlets.ParquetOutlet(store.topic("out"))
    queue = queues._QueueSimulator(1, 1, 1, True)
    pickled = cloudpickle.dumps(
        [
            BoundedParquetDataSource,
            outlets.TwoPhaseCommitDataSource,
            outlet,
            RetryPolicy(),
            queue,
        ]
    )
    script = "import pickle, sys; sys.modules['quotelake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


def test_from_records_accepts_dicts_and_objects(spark):
    records = [{"ts": "2025-01-02", "price": 0.125}, None, SimpleNamespace(ts=START)]
    df = from_records(spark, records, "ts timestamp, price decimal(4,2)", first_seq=5)
    assert values(
        df.selectExpr("seq", "ts", "string(price)"), "seq", "ts", "price"
    ) == [
        (5, START, "0.13"),
        (6, START, None),
    ]

"""Session helpers: a configured SparkSession for command-line use and the
shared output / checkpoint locations jobs write to."""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "feedlens", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the UI off. Cluster settings
    (shuffle partitions, checkpoint dir, memory) come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare_session(spark: SparkSession) -> None:
    """Settings every job relies on. Reported hours, days and dates are UTC,
    so the session zone is UTC. A local session without a checkpoint folder
    gets a scratch one of its own; on a cluster the folder must come from
    spark.checkpoint.dir (shared storage), and jobs that need it say so."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Streaming state grows with the number of posts; RocksDB keeps it off the heap.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    sc = spark.sparkContext
    if sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        return
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedlens-ckpt-", dir=os.environ.get("TMPDIR")))


def job(fn: Callable) -> Callable:
    """Mark a function of (spark, tables_dir, ...) as a job: the session is
    prepared before the job plans its DataFrame."""

    @functools.wraps(fn)
    def run(spark: SparkSession, tables_dir: str, *args, **kwargs):
        prepare_session(spark)
        return fn(spark, tables_dir, *args, **kwargs)

    return run


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (or set on the context).
    Jobs that cut lineage or write intermediate tables use it."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage the executors can reach")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Validate the checkpoint folder before a job that checkpoints runs."""
    return checkpoint_dir(spark)


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/feedlens-output/{name}-{uuid.uuid4().hex[:12]}"

"""Spark session defaults and the shared folder for checkpoints and staged tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tidepool",
                  shuffle_partitions: int | None = None, rocksdb_state: bool = False,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time, adaptive execution with partition coalescing and skew
    splitting, and Arrow for the few pandas-backed operators.  On a cluster
    leave ``master`` unset and let the launcher decide; size
    ``shuffle_partitions`` to the input (about 200 MB of shuffle data per
    partition), adaptive execution then coalesces small ones.
    ``rocksdb_state`` keeps streaming state (sessions, de-duplication keys,
    pending count-window values) in RocksDB instead of executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Spark removes reliable-checkpoint files once nothing references them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = \
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, staged replays and lineage cuts all go below it, so
    they survive the loss of any executor.  Raises when the setting is absent:
    a machine-local fallback would not survive on a cluster.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession, partitions: int = 200) -> Iterator[None]:
    """Within the block, queries that start and end there read files in small parts and shuffle into small partitions.

    Adaptive execution joins partitions by their compressed size.  Rows of numbers and
    repeated names compress well, so the usual size holds millions of them, which a task
    that sorts them has to keep in memory.

    A task that shuffles into more than 200 partitions (``spark.shuffle.sort.bypassMergeThreshold``)
    also keeps all rows that it writes in memory; up to 200, it writes them out at once.  Input that
    needs more has ``spark.sql.shuffle.partitions`` set higher, and then small parts of files
    limit what a task keeps.
    """
    first = max(partitions, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    with _settings(spark, {FIRST_PARTITIONS: str(first), PARTITION_BYTES: "8m", SPLIT_BYTES: "16m"}):
        yield


@contextmanager
def adaptive(spark: SparkSession) -> Iterator[None]:
    """Within the block, queries run adaptively.

    Spark turns this off for a stream with state, and so for all that is done with its
    batches, which are plain tables.
    """
    with _settings(spark, {"spark.sql.adaptive.enabled": "true"}):
        yield


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within the block, shuffle files go as soon as the query that wrote them has ended.

    Spark otherwise keeps them for as long as its driver remembers the query.  Use it for
    large queries whose result is written or checkpointed; a DataFrame of the block that
    runs a second time shuffles again.
    """
    with _settings(spark, {FREE_SHUFFLES: "true"}):
        yield


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tidepool/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


_SHIPPED: set[str] = set()


def ensure_on_executors(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Operators that run pandas code in tasks pickle functions of this package.
    On a cluster, install the package on the executors or pass it with
    ``--py-files``; when a probe task finds it missing, the package is zipped
    on the driver and added with ``addPyFile``, once per application.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    # The probe uses builtins only, so it unpickles even where the package is missing.
    probe = sc.parallelize([0], 1).map(
        lambda _: __import__("importlib.util").util.find_spec("tidepool") is not None)
    if not all(probe.collect()):
        import os
        import shutil
        import tempfile
        package_dir = os.path.dirname(os.path.abspath(__file__))
        base = os.path.join(tempfile.mkdtemp(prefix="tidepool-pkg-"), "tidepool")
        archive = shutil.make_archive(base, "zip", os.path.dirname(package_dir), "tidepool")
        sc.addPyFile(archive)
    _SHIPPED.add(app)

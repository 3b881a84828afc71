"""Session helpers: UTC clock, checkpoint folder and sensible shuffle settings."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "sensorium", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured for this library.

    On a cluster the master and most settings come from the submit command;
    ``master`` is only for local runs and tests.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC.

    All stored instants are UTC; bucket boundaries such as days and months are
    UTC boundaries, so the session zone must not follow the machine's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The folder named by ``spark.checkpoint.dir`` is used when it is set. When it is unset,
    a fresh folder on Hadoop's default file system is registered, which all executors of a
    cluster see; on a single machine that is a local folder.
    """
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or spark.sparkContext.getConf().get("spark.checkpoint.dir", None))
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    context = spark.sparkContext
    default = context._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(
        context._jsc.hadoopConfiguration()).toString().rstrip("/")
    shared = f"{default}/tmp/sensorium-checkpoints-{_token()}"
    context.setCheckpointDir(shared)
    return shared


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint location for a job's own outputs."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{_token()}"
    if _scopes:
        _scopes[-1].append(path)
    return path


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scopes: list[list[str]] = []


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Free the disk that a step of a long job used for itself, once the step's result is written.

    Scratch folders named inside the block are removed at its end, and Spark drops the shuffle
    files of every query inside it as soon as that query has ended.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    _scopes.append([])
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
        for name in _scopes.pop():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def kept(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a fresh scratch folder and read them again.

    Later steps neither repeat the work nor lose it with an executor, and Spark knows the
    size of the result when it plans joins.
    """
    path = scratch_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _token() -> str:
    return uuid.uuid4().hex[:12]

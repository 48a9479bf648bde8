"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "storeledger", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs rely on.

    ANSI mode may be on or off: every parse uses try_ functions. The session
    time zone is pinned to UTC so that feed arrival times and day boundaries
    do not depend on where the job runs. AQE re-plans joins by measured size
    and splits skewed partitions.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and staged tables.

    It is the folder given to `setCheckpointDir`, or else the one named by
    spark.checkpoint.dir. A local session without either gets a temporary
    folder. On a cluster that would scatter files over the machines' own disks,
    so there a missing setting is an error.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return os.path.dirname(d.rstrip("/"))  # Spark adds a folder of its own below the one it is given
    d = sc.getConf().get(_CHECKPOINT_KEY, None) or _LOCAL_FALLBACK.get(sc.applicationId)
    if not d:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        d = _LOCAL_FALLBACK[sc.applicationId] = tempfile.mkdtemp(prefix="storeledger-ckpt-")
    sc.setCheckpointDir(d)
    return d


# Fallback folders for sessions started without spark.checkpoint.dir, per application.
_LOCAL_FALLBACK: dict[str, str] = {}


def staged(df: DataFrame) -> DataFrame:
    """Materialises an aggregated intermediate that several branches of a plan read.

    Spark would otherwise recompute the whole lineage (scan, parse, dedupe)
    once per branch. The checkpoint is written to the shared checkpoint folder,
    so it survives the loss of an executor and cuts the lineage. Use it for
    small, already-aggregated frames such as employee-months, never for
    line-level data, which is cheaper to re-read from its source.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path below the shared folder for one job's output."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes a large intermediate table to the shared folder and reads it back.

    Like a checkpoint it cuts lineage and survives lost executors, but it is
    columnar and compressed.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

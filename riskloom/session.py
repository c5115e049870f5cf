"""Spark session defaults and the shared work folder.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a private folder of its own (as in tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Broadcasts are decided by the planner from statistics; the library
    # never forces one on a side whose size grows with the data.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
}


def build_session(
    master: str | None = None,
    app_name: str = "riskloom",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or return) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, stream state and job tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a fresh private folder; a cluster
    session without one is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for this job"
            )
        base = tempfile.mkdtemp(prefix="riskloom-")
        spark.sparkContext.setCheckpointDir(base)
    return base


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    path = f"{base}/riskloom/{name}-{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a reused intermediate result under the shared folder and read it back.

    This cuts the lineage, so later stages reuse the written table and
    a lost executor never repeats what led to it.
    """
    path = f"{job_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.parquet(path)


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 << 20, minimum: int = 200) -> int:
    """A starting shuffle-partition count for an input of ``input_bytes``.

    About one partition per ``target_bytes`` of input; adaptive execution
    then coalesces small partitions and splits skewed ones at run time.
    """
    return max(minimum, -(-int(input_bytes) // int(target_bytes)))

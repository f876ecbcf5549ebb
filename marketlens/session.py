"""Spark session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit every job in this package: adaptive execution re-plans
# joins and partition counts from measured shuffle sizes, splits skewed join
# partitions, and session time is pinned to UTC so results never depend on
# the machine's zone (all timestamps are zoneless anyway).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpoints cut lineage of iterative and numbering jobs; remove their
    # files once nothing refers to them, so the shared folder does not grow.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming de-duplication keeps one key per order; RocksDB holds that
    # state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def sizing_conf(input_bytes: int, total_cores: int,
                target_partition_bytes: int = 200 * 1024 ** 2) -> dict[str, str]:
    """Partition settings for a cluster reading ``input_bytes`` with ``total_cores``.

    The initial shuffle partition count keeps partitions near
    ``target_partition_bytes`` (so a partition and its sort buffers fit in an
    executor's memory share) and gives every core at least three tasks;
    adaptive execution then merges small partitions toward the advisory size.
    """
    by_size = -(-input_bytes // target_partition_bytes)
    partitions = max(3 * total_cores, by_size)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 ** 2),
    }


def build_session(app_name: str = "marketlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate and output data.

    It is the folder the cluster names in ``spark.checkpoint.dir``; every
    executor can read and write it, so it is also where lineage is cut.
    """
    path, named = spark.conf.get("spark.checkpoint.dir", None), spark.sparkContext.getCheckpointDir()
    if not path and named:  # the context's own folder; naming it again would nest a new one in it
        return named.rstrip("/")
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder the whole "
            "cluster can reach")
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder below the shared folder, for named outputs."""
    return "/".join([shared_dir(spark), "marketlens", *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the shared folder, unique to one run."""
    return output_dir(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))

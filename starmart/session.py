"""Session helpers: the shared work folder and the recommended configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the warehouse jobs are written for. AQE re-plans joins from runtime
# sizes, coalesces small shuffle partitions and splits skewed ones. Timestamps
# are zone-free, so the session zone only matters for callers' own columns.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Jobs that must write intermediate tables put them under this folder, which
    every executor can reach, never under a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster "
            "(for example an object-store or HDFS path)"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write into the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/starmart/{name}-{uuid.uuid4().hex[:12]}"


def size_for_input(spark: SparkSession, input_bytes: int, partition_bytes: int = 128 * 1024 * 1024) -> int:
    """Size shuffles for a run that reads about ``input_bytes`` of Parquet.

    Sets ``spark.sql.shuffle.partitions`` so that an even shuffle of the whole
    input gives partitions of about ``partition_bytes`` (never below the
    cluster's default parallelism), the same target for AQE's coalescing and
    skew splitting, and the scan split size. Returns the partition count.
    """
    parallelism = spark.sparkContext.defaultParallelism
    partitions = max(parallelism, -(-int(input_bytes) // int(partition_bytes)))
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(partition_bytes))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(partition_bytes))
    return partitions

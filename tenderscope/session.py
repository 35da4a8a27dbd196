"""A session configured for the jobs at cluster scale.

The jobs need only a standard session; these settings are what a large run
should start from: adaptive execution with skew splitting and partition
coalescing, a UTC session zone, and a shared checkpoint folder for the
iterative jobs and the streams, whose per-job checkpoint files Spark removes
once the checkpointed frames are no longer referenced.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str, checkpoint_dir: str | None = None, shuffle_partitions: int | None = None,
                  **extra: str) -> SparkSession:
    """Get or create a session with :data:`CLUSTER_DEFAULTS` and ``extra`` settings.

    ``checkpoint_dir`` must be a folder every executor can reach (HDFS, object
    storage); ``shuffle_partitions`` is best set to two or three times the
    total executor cores for the largest shuffles, AQE coalescing the rest.
    """
    builder = SparkSession.builder.appName(app)
    for key, value in {**CLUSTER_DEFAULTS, **extra}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark

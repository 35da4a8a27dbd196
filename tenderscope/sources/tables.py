"""Scans and writes of the stored tables.

A table named ``name`` lives at ``<location>/<name>.parquet`` (a Parquet file
or a folder of part files). Reads always apply the declared schema, so column
pruning and filter pushdown reach the Parquet scan, and a table that does not
exist yet reads as an empty DataFrame with the right columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tenderscope.sources.schemas import TABLES

# Month partitioning of the contract history: scans with a publication-date
# bound (the lookback windows) add a predicate on this column, so whole months
# outside the window are never listed or read.
CONTRACT_MONTH = "published_month"


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], TABLES[name])


def read_table(spark: SparkSession, location: str | None, name: str) -> DataFrame:
    """Scan a stored table with its declared schema; empty when absent."""
    if location is None:
        return empty_table(spark, name)
    try:
        return spark.read.schema(TABLES[name]).parquet(table_path(location, name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return empty_table(spark, name)
        raise


def write_table(df: DataFrame, location: str, name: str, mode: str = "overwrite") -> str:
    """Write a table under ``location``; callers pick a fresh location per run.

    ``contracts`` is written partitioned by publication month and sorted by
    region and price inside each file, so Parquet statistics also skip row
    groups for region and price-band filters.
    """
    path = table_path(location, name)
    if name == "contracts":
        from pyspark.sql import functions as F

        names = [f.name for f in TABLES[name].fields]
        out = df.select(*names).withColumn(CONTRACT_MONTH, F.trunc("published_at", "month"))
        (
            out.sortWithinPartitions(CONTRACT_MONTH, "region_code", "price")
            .write.mode(mode)
            .partitionBy(CONTRACT_MONTH)
            .parquet(path)
        )
        return path
    df.write.mode(mode).parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` into the table at ``path``, replacing only the partitions of ``column`` that it holds."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def written_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The rows at ``path``, made and written first unless that was finished before.

    A run whose steps all write this way can be repeated after a stop: what is
    complete is read, and the step that was cut off starts again.
    """
    store, marker = file_store(spark, f"{path}/_SUCCESS")
    if not store.exists(marker):
        make().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def month_floor(instant) -> object:
    """The first day of the UTC month of ``instant``, for partition predicates."""
    from datetime import date, timezone

    utc = instant.astimezone(timezone.utc) if instant.tzinfo else instant
    return date(utc.year, utc.month, 1)


def utc_session(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC: months, dates and ISO text are UTC here."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def file_store(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it takes it; any store that Spark can reach."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session that names none gets a private folder, registered as its
    checkpoint folder. On a cluster the setting is required, since a folder on
    one machine is not visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        configured = tempfile.mkdtemp(prefix="tenderscope-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder for one run's state, inside the shared checkpoint folder.

    The folder is made through Spark's own file system layer, so any store
    that the session can write works, and it is removed when the session's
    JVM exits.
    """
    name = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    store, path = file_store(spark, name)
    store.mkdirs(path)
    store.deleteOnExit(path)
    return name


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage like a checkpoint, and the columns that a later step
    does not use are not read again.
    """
    path = f"{run_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Streaming sources over landed feed files and per-batch state helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from tenderscope.sources.schemas import TABLES
from tenderscope.sources.tables import file_store


def read_feed_stream(spark: SparkSession, location: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of feed ``name`` with its declared schema.

    A feed is a folder ``<location>/<name>.parquet`` of landed files; a feed
    kept as one file beside other tables is picked out of ``location`` by name.
    """
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{location.rstrip('/')}/{name}.parquet"
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark can reach."""
    store, place = file_store(spark, path)
    return bool(store.exists(place) and store.getFileStatus(place).isDirectory())


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the ``batch_id`` partition of ``path``, replacing it on replay."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema: StructType, batches: list[int] | None = None) -> DataFrame:
    """The rows written by :func:`write_batch`, with their ``batch_id``; empty before the first write.

    Given ``batches``, only their folders are listed and read.
    """
    columns = StructType([*schema.fields, StructField("batch_id", IntegerType())])
    folders = [path] if batches is None else [f"{path}/batch_id={number}" for number in batches]
    try:
        return spark.read.schema(columns).option("basePath", path).parquet(*folders)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], columns)
        raise


def earlier_batches(spark: SparkSession, path: str, batch_id: int, schema: StructType) -> DataFrame:
    """Rows written by batches before ``batch_id`` (empty before the first write)."""
    return read_batches(spark, path, schema).where(F.col("batch_id") < batch_id).drop("batch_id")


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """The batches that have written to ``path``, also those without rows."""
    store, folder = file_store(spark, path)
    names = [status.getPath().getName() for status in store.listStatus(folder)] if store.exists(folder) else []
    return [int(name[9:]) for name in names if name.startswith("batch_id=")]


def latest_before(spark: SparkSession, path: str, batch_id: int, schema: StructType) -> DataFrame | None:
    """The state table written by the latest batch before ``batch_id``, also if it is empty; None before the first."""
    earlier = [number for number in batch_ids(spark, path) if number < batch_id]
    return spark.read.schema(schema).parquet(f"{path}/batch_id={max(earlier)}") if earlier else None


def run_available(stream: DataFrame, handler, checkpoint: str, every: str | None = None):
    """Run ``handler`` on each micro-batch of ``stream``.

    Without ``every``, everything available now is processed and the call
    waits for it. With ``every`` (such as ``"30 minutes"``) the query keeps
    polling on that schedule and its handle is returned.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query

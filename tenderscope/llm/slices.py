"""Cutting documents into slices of consecutive ids."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.sources.tables import stored


def id_slices(docs: DataFrame, slice_bytes: int) -> DataFrame:
    """Add ``slice``: numbered ranges of ``doc_id`` with at most ``slice_bytes`` of text and one document more.

    All documents of a slice come before those of the next one; a null id
    belongs to the first slice, and rows that repeat an id share theirs. Sizes
    are added up within ranges of ids and then over the ranges, wherever long
    texts lie. Only the first id of each slice reaches the driver: 8 bytes for
    every ``slice_bytes`` of text.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    ranges = stored(
        docs.select("doc_id", size.alias("size")).repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()),
        "id-ranges",
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("part").agg(F.sum("size").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, "part")
    number = F.floor((F.col("start") + F.col("inside")) / slice_bytes)
    firsts = placed.where(number > 0).groupBy(number.alias("number")).agg(F.min("doc_id").alias("doc_id"))
    borders = np.unique(firsts.select("doc_id").toPandas()["doc_id"].dropna().to_numpy(dtype=np.int64))

    @F.pandas_udf("int")
    def slice_of(ids: pd.Series) -> pd.Series:
        found = np.searchsorted(borders, ids.fillna(np.iinfo(np.int64).min).astype(np.int64), side="right")
        return pd.Series(found, dtype="int32")

    return docs.withColumn("slice", slice_of("doc_id"))

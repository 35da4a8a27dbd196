"""Contiguous shards of near-equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.sources.tables import stored


def balanced_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``rows`` (doc_id, size long, ...), in ascending doc_id order.

    The rows are range-partitioned by doc_id. Each partition's total size gives
    the place where its rows begin among all bytes, and the shards are cut at
    equal shares of the grand total: a row belongs to the share that holds its
    middle byte. No shard is off by more than about its largest row. ``slot``
    numbers a shard's rows from 0.

    A null doc_id sorts first and a null size counts as 0. Rows that repeat a
    doc_id stay apart, in any order. If all sizes are 0, all rows go to shard
    0. Columns named shard or slot are replaced.
    """
    placed = stored(
        rows.drop("shard", "slot").repartitionByRange("doc_id").withColumn("__part", F.spark_partition_id()),
        "shard-ranges",
    )
    size = F.coalesce("size", F.lit(0)).cast("long")
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("__part").agg(F.sum(size).alias("__bytes"))
    starts = totals.select(
        "__part",
        F.coalesce(F.sum("__bytes").over(before), F.lit(0)).alias("__start"),
        F.sum("__bytes").over(Window.partitionBy()).alias("__total"),
    )
    within = Window.partitionBy("__part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("__start") + F.col("__end") - size / 2
    share = F.floor(middle * shards / F.nullif("__total", F.lit(0)))
    cut = (
        placed.withColumns({"__end": F.sum(size).over(within), "__row": F.row_number().over(within)})
        .join(starts, "__part")
        .withColumn("shard", F.coalesce(F.least(share, F.lit(shards - 1)), F.lit(0)).cast("int"))
    )
    cut = stored(cut.drop("__start", "__total", "__end"), "shard-cuts")
    # The rows that a shard has in earlier partitions, and those that earlier shards have in this one.
    counts = cut.groupBy("shard", "__part").agg(F.count("*").alias("__n"), F.min("__row").alias("__first"))
    earlier = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "shard", "__part", (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")).alias("__offset")
    )
    return (
        cut.join(offsets, ["shard", "__part"])
        .withColumn("slot", (F.col("__row") + F.col("__offset")).cast("long"))
        .drop("__part", "__row", "__offset")
    )

"""Collecting the contract history from an API that pages only so deep.

A request names a region, a span of publication times, a price range and an
offset, and the API answers no offset beyond a ceiling. Slices of a region and
a month that hold more than that are cut into ranges: by time, and within one
instant by price, until each range can be paged to its end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.config import DEFAULT, Settings
from tenderscope.operators import ingest as I
from tenderscope.plans.common import load
from tenderscope.sources.schemas import CONTRACTS
from tenderscope.sources.tables import written_once

# A range of contracts: publication times from ``date_from`` up to before ``date_to``, prices with both ends.
RANGE = ["region_code", "month_start", "date_from", "date_to", "price_from", "price_to"]
# Parts that a range is cut into. Each costs a request, so few ranges are cut too finely.
PARTS = 8
# Rounds of requests after which slices that still fail to answer are left for another run.
MOST_ROUNDS = 60

# Answers ranges with pages: the range's columns, skip, status_code, body and fetched_at. It pages through each range
# while pages come back full, up to the ceiling.
Ask = Callable[[DataFrame], DataFrame]


def slice_ranges(tasks: DataFrame, s: Settings) -> DataFrame:
    """One range per pending slice: its whole month and the price band."""
    return tasks.where("status = 'pending'").select(
        "region_code", "month_start",
        F.col("month_start").cast("timestamp").alias("date_from"),
        F.add_months("month_start", 1).cast("timestamp").alias("date_to"),
        F.lit(s.band_low).cast("decimal(20,2)").alias("price_from"),
        F.lit(s.band_high).cast("decimal(20,2)").alias("price_to"),
    )


def outcomes(pages: DataFrame, s: Settings) -> DataFrame:
    """What became of each asked range: ``ended``, ``cut`` (paging stopped at the ceiling) or ``failed``."""
    records = F.size(F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>"))
    usable = (F.col("status_code") == 200) & (F.coalesce(records, F.lit(-1)) >= 0)
    last = F.max_by(F.struct(usable.alias("usable"), records.alias("records"), "skip"), "skip")
    end = F.when(~F.col("last.usable"), "failed").when(F.col("last.records") < s.page_size, "ended").otherwise("cut")
    return pages.groupBy(*RANGE).agg(last.alias("last")).select(*RANGE, end.alias("outcome"))


def split_ranges(ranges: DataFrame) -> DataFrame:
    """Cut each range into up to ``PARTS`` equal spans of time; one of a single instant into price ranges.

    A range of one instant and one price cannot be cut and gives no row.
    """
    start, end = F.unix_micros("date_from"), F.unix_micros("date_to")
    low, high = (F.col("price_from") * 100).cast("long"), (F.col("price_to") * 100).cast("long") + 1
    by_time = end - start > 1
    parted = (
        ranges.withColumn("__time", by_time)
        .withColumn("__low", F.when(by_time, start).otherwise(low))
        .withColumn("__size", F.when(by_time, end - start).otherwise(high - low))
        .where("__size > 1")
        .withColumn("__step", F.ceil(F.col("__size") / PARTS))
        .withColumn("__from", F.explode(F.expr("sequence(__low, __low + __size - 1, __step)")))
        .withColumn("__to", F.least(F.col("__from") + F.col("__step"), F.col("__low") + F.col("__size")))
    )

    def cents(value: Column) -> Column:
        return (value.cast("decimal(20,0)") / 100).cast("decimal(20,2)")

    return parted.select(
        "region_code", "month_start",
        F.when(F.col("__time"), F.timestamp_micros("__from")).otherwise(F.col("date_from")).alias("date_from"),
        F.when(F.col("__time"), F.timestamp_micros("__to")).otherwise(F.col("date_to")).alias("date_to"),
        F.when(F.col("__time"), F.col("price_from")).otherwise(cents(F.col("__from"))).alias("price_from"),
        F.when(F.col("__time"), F.col("price_to")).otherwise(cents(F.col("__to") - 1)).alias("price_to"),
    )


def closed_slices(tasks: DataFrame, pages: DataFrame, left: DataFrame, s: Settings) -> DataFrame:
    """The slice table after a backfill: cursors moved past the full pages, slices without an open range done."""
    progress = I.slice_progress(tasks, pages, s).drop("truncated")
    pending = left.select("region_code", "month_start").distinct().withColumn("__open", F.lit(True))
    asked = pages.select("region_code", "month_start").distinct().withColumn("__asked", F.lit(True))
    keys = ["region_code", "month_start"]
    status = F.when(F.col("__open"), "pending").when(F.col("__asked"), "done").otherwise(F.col("status"))
    return progress.join(pending, keys, "left").join(asked, keys, "left").withColumn("status", status).select(*tasks.columns)


def run_backfill(spark: SparkSession, location: str, out: str, ask: Ask, s: Settings = DEFAULT) -> dict[str, DataFrame]:
    """Collect every pending slice of ``location`` in full; returns the new ``contracts`` and ``collection_tasks``.

    Each round asks for all open ranges at once and lands their pages under
    ``out``; contracts are loaded from the landed pages. Ranges that paging
    cannot exhaust are cut and asked again, failed ones are repeated. A stopped
    run goes on with the same ``out`` from its last whole round. What is left
    when no range can be cut further, or after ``MOST_ROUNDS``, keeps its slice
    pending. Only the number of open ranges comes to the driver.
    """
    tasks = load(spark, location, "collection_tasks")
    open_ranges, landed, number = slice_ranges(tasks, s), [], 0
    while True:
        asked = written_once(spark, f"{out}/ranges/round={number}", lambda: open_ranges)
        if number == MOST_ROUNDS or asked.isEmpty():
            break
        pages = written_once(spark, f"{out}/pages/round={number}", lambda: ask(asked))
        landed.append(pages)
        ends = outcomes(pages, s)
        unanswered = asked.join(ends, RANGE, "left_anti")
        again = unanswered.unionByName(ends.where("outcome = 'failed'").select(*RANGE))
        open_ranges = again.unionByName(split_ranges(ends.where("outcome = 'cut'").select(*RANGE)))
        number += 1
    stored = load(spark, location, "contracts")
    if not landed:
        return {"contracts": stored, "collection_tasks": tasks}
    every = spark.read.parquet(f"{out}/pages")
    added = written_once(spark, f"{out}/contracts_added.parquet", lambda: I.new_contracts(stored, every, s))
    uncut = outcomes(every, s).where("outcome = 'cut'").where(
        "unix_micros(date_to) - unix_micros(date_from) = 1 and price_from = price_to"
    )
    left = asked.select(*RANGE).unionByName(uncut.select(*RANGE))
    closed = written_once(spark, f"{out}/collection_tasks.parquet", lambda: closed_slices(tasks, every, left, s))
    return {"contracts": stored.select(*CONTRACTS.names).unionByName(added.select(*CONTRACTS.names)), "collection_tasks": closed}

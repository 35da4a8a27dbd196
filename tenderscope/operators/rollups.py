"""Monthly market summaries that add up to any longer span, also nationwide.

Counts and totals add up exactly; the different suppliers and customers are
kept as sketches, which merge. A year is answered from its twelve summaries
without reading a contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**12 registers a sketch: a standard error of 1.6% once merged, and nearly exact for a few hundred ids.
SKETCH_BITS = 12
LEVELS = 4
PERIODS = ["month", "quarter", "year"]


def monthly_summaries(contracts: DataFrame) -> DataFrame:
    """One row per product group, region and month of ``contracts`` with a region and a date.

    An OKPD2 code belongs to the groups of its first one to four parts. A
    contract counts once in each group, however many codes or suppliers it has.
    """
    codes = F.filter("okpd2", lambda code: code != "")
    groups = F.array_distinct(F.flatten(F.transform(codes, lambda code: F.array(
        *[F.substring_index(code, ".", parts) for parts in range(1, LEVELS + 1)]
    ))))
    rows = (
        contracts.where("region_code is not null and published_at is not null")
        .select("region_code", F.trunc("published_at", "month").alias("period_month"), "price", "customer", "suppliers",
                F.explode(groups).alias("product_group"))
        .select("*", F.posexplode_outer("suppliers").alias("turn", "inn"))
    )
    first = F.coalesce(F.col("turn"), F.lit(0)) == 0
    return rows.groupBy("product_group", "region_code", "period_month").agg(
        F.count_if(first).alias("contracts_count"),
        F.sum(F.when(first, F.col("price"))).cast("decimal(20,2)").alias("total_sum"),
        F.hll_sketch_agg("inn", SKETCH_BITS).alias("suppliers"),
        F.hll_sketch_agg("customer", SKETCH_BITS).alias("customers"),
    )


def roll_up(summaries: DataFrame) -> DataFrame:
    """Months, quarters and years of every product group, per region and for all regions (NULL region_code)."""
    spans = F.array(*[
        F.struct(F.lit(period).alias("period"), F.trunc("period_month", period).alias("period_start")) for period in PERIODS
    ])
    rows = (
        summaries.withColumn("span", F.explode(spans))
        .withColumn("region_code", F.explode(F.array("region_code", F.lit(None).cast("int"))))
    )
    return rows.groupBy("product_group", "region_code", "span.period", "span.period_start").agg(
        F.sum("contracts_count").alias("contracts_count"),
        F.sum("total_sum").cast("decimal(20,2)").alias("total_sum"),
        F.hll_sketch_estimate(F.hll_union_agg("suppliers")).alias("unique_suppliers"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("unique_customers"),
    )

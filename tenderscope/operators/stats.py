"""Monthly market statistics per region, classifier code and month.

By default a contract's price is counted once per code element and once per
supplier element, as the stored statistics always have been: a contract with
two suppliers counts twice in the sum, mean and spread, and a contract with no
supplier drops out. ``per_contract`` counts each contract once per code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderscope.config import Settings
from tenderscope.functions.numeric import mean_half_away, to_decimal_half_up
from tenderscope.operators.keyed import upsert

GROUP = ["region_code", "classifier_code", "period_month"]
STATS_KEY = ["region_code", "classifier_type", "classifier_code", "period_month"]
MEASURES = ["contracts_count", "total_sum", "avg_price", "stddev_price", "unique_suppliers", "unique_customers"]


def _dated(contracts: DataFrame) -> DataFrame:
    return contracts.where(F.col("region_code").isNotNull() & F.col("published_at").isNotNull()).withColumn(
        "period_month", F.trunc(F.col("published_at"), "month")
    )


def fan_out_rows(contracts: DataFrame, classifier: str) -> DataFrame:
    """One row per (contract, code element, supplier element); NULL elements skipped.

    ``first`` is 1 on one row of each contract and code and 0 on the others, so
    its sum counts contracts: a contract is one row of the table, and counting
    its number as distinct would send every one of them over the network.
    """
    return (
        _dated(contracts)
        .select("region_code", "period_month", "customer", "price", F.col(classifier).alias("__codes"),
                F.posexplode(classifier).alias("__place", "classifier_code"), "suppliers")
        .where(F.col("classifier_code").isNotNull())
        .select("region_code", "period_month", "customer", "price", "classifier_code",
                (F.array_position("__codes", F.col("classifier_code")) == F.col("__place") + 1).alias("__new"),
                F.posexplode(F.array_compact("suppliers")).alias("__turn", "inn"))
        .withColumn("first", (F.col("__new") & (F.col("__turn") == 0)).cast("long"))
        .drop("__new", "__turn")
    )


def _price_measures(price_col: str = "price"):
    n = F.count(price_col)
    total = F.sum(price_col)
    return [
        total.cast("decimal(20,2)").alias("total_sum"),
        mean_half_away(total, n, 2, 20).alias("avg_price"),
        to_decimal_half_up(F.stddev_samp(price_col), 20, 2).alias("stddev_price"),
    ]


def classifier_stats(contracts: DataFrame, classifier: str) -> DataFrame:
    """Counts and price measures per (region, code, UTC month) over fan-out rows."""
    rows = fan_out_rows(contracts, classifier)
    agg = rows.groupBy(*GROUP).agg(
        F.sum("first").alias("contracts_count"),
        *_price_measures(),
        F.count_distinct("inn").alias("unique_suppliers"),
        F.count_distinct("customer").alias("unique_customers"),
    )
    return agg.select(
        "region_code", F.lit(classifier).alias("classifier_type"), "classifier_code", "period_month", *MEASURES
    )


def per_contract_stats(contracts: DataFrame, classifier: str = "ktru") -> DataFrame:
    """As :func:`classifier_stats`, with each contract's price counted once per code.

    Eligibility and the three counts are unchanged: a contract needs a code
    and at least one non-NULL supplier.
    """
    eligible = _dated(contracts).where(F.exists("suppliers", lambda x: x.isNotNull()))
    per_code = (
        eligible.select("reg_num", "region_code", "period_month", "customer", "price", "suppliers",
                        F.explode(F.array_distinct(classifier)).alias("classifier_code"))
        .where(F.col("classifier_code").isNotNull())
    )
    measures = per_code.groupBy(*GROUP).agg(
        F.count("*").alias("contracts_count"),
        *_price_measures(),
        F.count_distinct("customer").alias("unique_customers"),
    )
    suppliers = (
        per_code.select(*GROUP, F.explode("suppliers").alias("inn"))
        .where(F.col("inn").isNotNull())
        .groupBy(*GROUP)
        .agg(F.count_distinct("inn").alias("unique_suppliers"))
    )
    return measures.join(suppliers, GROUP).select(*GROUP, *[m for m in MEASURES])


def all_stats(contracts: DataFrame) -> DataFrame:
    """KTRU and OKPD2 statistics together, as stored."""
    return classifier_stats(contracts, "ktru").unionByName(classifier_stats(contracts, "okpd2"))


def refresh_stats(stored: DataFrame, contracts: DataFrame, s: Settings, months: list | None = None) -> DataFrame:
    """Recompute statistics and upsert them: matched keys get the six measures
    (even NULL) and ``refreshed_at``; stored keys that no longer occur stay.

    With ``months`` (first days of UTC months), only contracts published in
    those months are read and only their groups are recomputed; a group's
    measures depend on its own month alone, so the result equals a full
    recompute whenever the other months' contracts are unchanged.
    """
    if months is not None:
        contracts = in_months(contracts, months)
    return upsert(stored, all_stats(contracts), STATS_KEY, MEASURES, matched_values={"refreshed_at": F.lit(s.as_of)})


def in_months(contracts: DataFrame, months: list) -> DataFrame:
    """Contracts published in the given UTC months, pruning month partitions when present."""
    from tenderscope.sources.tables import CONTRACT_MONTH

    cond = F.trunc(F.col("published_at"), "month").isin(*months)
    if CONTRACT_MONTH in contracts.columns:
        cond = F.col(CONTRACT_MONTH).isin(*months) & cond
    return contracts.where(cond)


def touched_months(contracts: DataFrame, since) -> list:
    """UTC months of contracts stored after ``since`` (a short, bounded list)."""
    rows = (
        contracts.where((F.col("created_at") > F.lit(since)) & F.col("published_at").isNotNull())
        .select(F.trunc("published_at", "month").alias("m"))
        .distinct()
        .collect()
    )
    return sorted(r.m for r in rows)


def top_stats_report(stats: DataFrame, s: Settings, text_order: bool = False) -> DataFrame:
    """The largest groups by total value with at least ``min_report_contracts`` contracts.

    NULL sum and mean show as 0. ``text_order`` sorts the total as text, as a
    sheet of text cells does (99000.00 above 1000000.00).
    """
    from pyspark.sql import Window

    key = F.col("total_sum").cast("string") if text_order else F.col("total_sum")
    order = [key.desc_nulls_last(), F.col("region_code"), F.col("classifier_type"), F.col("classifier_code"),
             F.col("period_month")]
    top = stats.where(F.col("contracts_count") >= s.min_report_contracts).orderBy(*order).limit(s.report_rows)
    zero = F.lit(0).cast("decimal(20,2)")
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.lit(s.as_of).alias("refreshed_at"),
        "region_code",
        F.col("classifier_type").alias("type"),
        F.col("classifier_code").alias("code"),
        "period_month",
        "contracts_count",
        F.coalesce("total_sum", zero).alias("total_sum"),
        F.coalesce("avg_price", zero).alias("avg_price"),
        "unique_suppliers",
    )


def approx_stats(contracts: DataFrame, classifier: str = "ktru", rsd: float = 0.02) -> DataFrame:
    """Monthly statistics with HyperLogLog distinct counts, exact contract counts and the exact total.

    The sketches merge map-side, so no exact distinct set is shuffled. A sketch
    grows with what it has seen: most groups are small and take some dozen
    bytes, not all registers. The default relative standard deviation of 2%
    (4,096 registers at most) keeps 99% of large-group estimates within 5%;
    small groups come out nearly exact.
    """
    bits = max(4, math.ceil(2 * math.log2(1.04 / rsd)))

    def different(name: str) -> Column:
        # Sketches skip empty strings, but not their hashes.
        value = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, bits))

    rows = fan_out_rows(contracts, classifier)
    return rows.groupBy(*GROUP).agg(
        F.sum("first").alias("contracts_count"),
        different("inn").alias("unique_suppliers"),
        different("customer").alias("unique_customers"),
        F.sum("price").cast("decimal(20,2)").alias("total_sum"),
    )

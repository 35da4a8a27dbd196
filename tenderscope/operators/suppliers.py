"""Supplier discovery: suppliers recently active on the codes of screened niches.

A pending niche with a known dumping value becomes ``verified`` once some
stored candidate supplier covers its code, in any region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.config import Settings
from tenderscope.operators.keyed import beside, update_from, upsert
from tenderscope.operators.niches import NICHE_KEY, recent_in_band

CANDIDATE_KEY = ["inn", "ktru_code"]
CANDIDATE_MEASURES = ["contracts_count", "total_volume", "regions_count"]


def eligible_codes(niches: DataFrame) -> DataFrame:
    """Codes of pending niches that already have a dumping value."""
    return (
        niches.where((F.col("status") == "pending") & F.col("avg_dumping").isNotNull())
        .select("ktru_code")
        .distinct()
    )


def supplier_stats(contracts: DataFrame, codes: DataFrame, s: Settings) -> DataFrame:
    """Per (supplier, eligible code) across all regions over the recent window.

    Each co-supplier is credited the full price; repeated elements repeat rows.
    """
    rows = (
        recent_in_band(contracts, s, since=s.supplier_since)
        .select("reg_num", "price", "region_code", F.explode("ktru").alias("ktru_code"), "suppliers")
        .join(codes.select("ktru_code").distinct(), "ktru_code")
        .select("reg_num", "price", "region_code", "ktru_code", F.explode("suppliers").alias("inn"))
        .where(F.col("inn").isNotNull())
    )
    return (
        rows.groupBy(*CANDIDATE_KEY)
        .agg(
            F.count_distinct("reg_num").alias("contracts_count"),
            F.sum("price").cast("decimal(20,2)").alias("total_volume"),
            F.count_distinct("region_code").alias("regions_count"),
        )
        .where(F.col("contracts_count") >= s.min_supplier_contracts)
    )


def refresh_candidates(candidates: DataFrame, stats: DataFrame, s: Settings) -> DataFrame:
    """Upsert supplier statistics; new rows get 0 OKPD2 groups and the producer flag."""
    return upsert(
        candidates,
        stats,
        CANDIDATE_KEY,
        CANDIDATE_MEASURES,
        insert_values={"okpd2_groups": F.lit(0), "is_likely_producer": F.lit(True)},
        matched_values={"refreshed_at": F.lit(s.as_of)},
    )


def verify_niches(niches: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pending niches with a dumping value whose code has any candidate become ``verified``.

    Returns ``(new_table, updated_rows)``.
    """
    covered = candidates.select("ktru_code").distinct()
    keyed = niches.select(*NICHE_KEY).distinct().join(covered, "ktru_code").select(*NICHE_KEY)
    return update_from(
        niches,
        keyed,
        NICHE_KEY,
        {"status": F.lit("verified")},
        where=(F.col("status") == "pending") & F.col("avg_dumping").isNotNull(),
    )


def coverage_summary(candidates: DataFrame, niches: DataFrame) -> DataFrame:
    """One row: candidate rows, verified niches and distinct codes covered."""
    c = candidates.agg(
        F.count("*").alias("candidate_rows"), F.count_distinct("ktru_code").alias("codes_covered")
    )
    n = niches.agg(F.count_if(F.col("status") == "verified").alias("verified_niches"))
    return beside(c, n).select("candidate_rows", "verified_niches", "codes_covered")

"""Supplier discovery jobs: eligible codes, supplier statistics, refresh and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderscope.config import DEFAULT, Settings
from tenderscope.operators import suppliers as P
from tenderscope.operators.keyed import change_counts
from tenderscope.plans.common import ensure_new_output, load
from tenderscope.sources.tables import write_table


def eligible_codes(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Codes of pending niches that already have a dumping value."""
    return P.eligible_codes(load(spark, location, "target_niches"))


def supplier_stats(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Recently active suppliers per eligible code, across all regions."""
    codes = P.eligible_codes(load(spark, location, "target_niches"))
    return P.supplier_stats(load(spark, location, "contracts"), codes, s)


def supplier_refresh_counts(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """How many candidates a daily refresh inserts and updates."""
    return change_counts(load(spark, location, "supplier_candidates"), supplier_stats(spark, location, s), P.CANDIDATE_KEY)


def refresh_supplier_candidates(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """The whole candidate table after a daily refresh."""
    table = P.refresh_candidates(load(spark, location, "supplier_candidates"), supplier_stats(spark, location, s), s)
    return table.drop("refreshed_at")


def verify_niches(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Pending niches with a dumping value that a stored candidate covers, now verified."""
    _, updated = P.verify_niches(load(spark, location, "target_niches"), load(spark, location, "supplier_candidates"))
    return updated.select("region_code", "ktru_code", "status")


def coverage_summary(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """One-line coverage of supplier discovery over the stored tables."""
    return P.coverage_summary(load(spark, location, "supplier_candidates"), load(spark, location, "target_niches"))


def run_supplier_refresh(spark: SparkSession, location: str, out: str, s: Settings = DEFAULT) -> dict:
    """Daily refresh with its side effects: writes ``supplier_candidates`` and the
    verified ``target_niches`` under ``out``; returns the change counts and the
    coverage row."""
    ensure_new_output(location, out)
    stored = load(spark, location, "supplier_candidates")
    stats = supplier_stats(spark, location, s)
    counts = change_counts(stored, stats, P.CANDIDATE_KEY).first().asDict()
    write_table(P.refresh_candidates(stored, stats, s), out, "supplier_candidates")
    candidates = load(spark, out, "supplier_candidates")
    table, _ = P.verify_niches(load(spark, location, "target_niches"), candidates)
    write_table(table, out, "target_niches")
    coverage = P.coverage_summary(candidates, load(spark, out, "target_niches")).first().asDict()
    return {**counts, **coverage}

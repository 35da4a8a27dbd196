"""Niche discovery jobs: competition, medians, selection, winners and refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.config import DEFAULT, Settings
from tenderscope.operators import niches as N
from tenderscope.operators.keyed import change_counts
from tenderscope.plans.common import checkpointer, ensure_new_output, load
from tenderscope.sources.sinks import write_report
from tenderscope.sources.tables import write_table


def recent_in_band_contracts(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Contracts of the lookback window priced inside the reseller's band."""
    c = load(spark, location, "contracts")
    return N.recent_in_band(c, s).select("reg_num", "region_code", "price", "published_at", "ktru", "suppliers")


def niche_competition(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Contracts, distinct suppliers and contracts per supplier by (region, code)."""
    return N.niche_competition(load(spark, location, "contracts"), s)


def code_median_ratios(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Median contracts-per-supplier ratio of each code across its regions."""
    return N.code_medians(N.niche_competition(load(spark, location, "contracts"), s), s)


def select_niches(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Markets with at most five suppliers and a ratio well above the code's median."""
    return N.selected_niches(load(spark, location, "contracts"), s, checkpointer(spark))


def concentrated_markets(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """From scratch: the selected niches with their dominant winner and captive flag."""
    contracts = load(spark, location, "contracts")
    empty = load(spark, None, "target_niches")
    table, _ = N.refresh_niches(empty, contracts, s, checkpointer(spark))
    return table.select(
        "region_code", "ktru_code", "total_contracts", "unique_suppliers", "competition_ratio",
        "median_ratio", "winner_inn", "winner_concentration", "status",
    )


def supplier_shares(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Win shares of each supplier in every stored niche."""
    niches = load(spark, location, "target_niches")
    return N.supplier_shares(niches, load(spark, location, "contracts"), s).select(
        "region_code", "ktru_code", "inn", "wins", "total", "share"
    )


def top_winners(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """The dominant supplier of each stored niche."""
    niches = load(spark, location, "target_niches")
    return N.top_winners(N.supplier_shares(niches, load(spark, location, "contracts"), s))


def flag_toxic_niches(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Every stored niche after storing its winner and flagging captive markets."""
    niches = load(spark, location, "target_niches")
    winners = N.top_winners(N.supplier_shares(niches, load(spark, location, "contracts"), s))
    return N.flag_toxic(niches, winners, s).select(
        "region_code", "ktru_code", "winner_inn", "winner_concentration", "status"
    )


def refresh_target_niches(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """The whole niche table after a weekly refresh."""
    table, _ = N.refresh_niches(
        load(spark, location, "target_niches"), load(spark, location, "contracts"), s, checkpointer(spark)
    )
    return table.drop("refreshed_at")


def niche_refresh_counts(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """How many niches a weekly refresh inserts and updates."""
    selected = N.selected_niches(load(spark, location, "contracts"), s, checkpointer(spark))
    return change_counts(load(spark, location, "target_niches"), selected, N.NICHE_KEY)


def niche_report(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """The exported sheet of the top non-toxic niches."""
    return N.niche_report(load(spark, location, "target_niches"), s)


def stale_niches(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Stored niches that today's selection would no longer pick."""
    return N.stale_niches(
        load(spark, location, "target_niches"), load(spark, location, "contracts"), s, checkpointer(spark)
    )


def run_niche_refresh(spark: SparkSession, location: str, out: str, s: Settings = DEFAULT) -> dict:
    """Weekly refresh with its side effects.

    Writes the refreshed ``target_niches`` under ``out``, the report as a headed
    CSV under ``out/niche_report``, and returns the change counts.
    """
    ensure_new_output(location, out)
    contracts = load(spark, location, "contracts")
    stored = load(spark, location, "target_niches")
    table, selected = N.refresh_niches(stored, contracts, s, checkpointer(spark))
    counts = change_counts(stored, selected, N.NICHE_KEY).first().asDict()
    write_table(table, out, "target_niches")
    refreshed = load(spark, out, "target_niches")
    write_report(N.niche_report(refreshed, s), f"{out}/niche_report")
    return counts

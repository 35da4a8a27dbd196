"""Market statistics jobs: monthly statistics, the daily refresh and its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderscope.config import DEFAULT, Settings
from tenderscope.operators import rollups as R
from tenderscope.operators import stats as S
from tenderscope.plans.common import ensure_new_output, load
from tenderscope.sources.sinks import write_report
from tenderscope.sources.tables import replace_partitions, run_dir, write_table


def ktru_monthly_stats(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Monthly statistics per region and KTRU code."""
    return S.classifier_stats(load(spark, location, "contracts"), "ktru")


def okpd2_monthly_stats(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Monthly statistics per region and OKPD2 code."""
    return S.classifier_stats(load(spark, location, "contracts"), "okpd2")


def ktru_stats_per_contract(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """KTRU statistics with each contract's price counted once per code."""
    return S.per_contract_stats(load(spark, location, "contracts"), "ktru")


def refresh_market_stats(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """The statistics table after a refresh that starts without stored statistics."""
    return S.all_stats(load(spark, location, "contracts"))


def top_stats_report(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """The exported top-50 statistics groups by total value, over freshly computed statistics."""
    return S.top_stats_report(refresh_market_stats(spark, location, s), s)


def approx_market_stats(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Monthly KTRU statistics with approximate distinct counts."""
    return S.approx_stats(load(spark, location, "contracts"), "ktru")


def store_summaries(spark: SparkSession, location: str, path: str, months: list | None = None) -> DataFrame:
    """Write the monthly summaries of the stored contracts to ``path`` and return all that are there.

    With ``months`` only these are computed, and only their files are replaced.
    """
    contracts = load(spark, location, "contracts")
    summaries = R.monthly_summaries(contracts if months is None else S.in_months(contracts, months))
    replace_partitions(summaries, path, "period_month")
    return spark.read.parquet(path)


def roll_up_markets(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Market size of product groups at four levels, by month, quarter and year, per region and nationwide."""
    return R.roll_up(store_summaries(spark, location, f"{run_dir(spark, 'market-summaries')}/summaries"))


def run_stats_refresh(
    spark: SparkSession, location: str, out: str, s: Settings = DEFAULT, incremental: bool = False
) -> str:
    """Daily refresh with its side effects: the upserted ``contract_stats`` table
    under ``out`` and the top report as a headed CSV at ``out/stats_report``.

    ``incremental`` recomputes only the months of contracts stored since the
    last refresh (the contract history is append-only, so other months cannot
    have changed); on a month-partitioned history this reads those months only.
    """
    ensure_new_output(location, out)
    from pyspark.sql import functions as F

    stored = load(spark, location, "contract_stats")
    contracts = load(spark, location, "contracts")
    months = None
    if incremental:
        last = stored.agg(F.max("refreshed_at")).first()[0]
        months = None if last is None else S.touched_months(contracts, last)
    table = S.refresh_stats(stored, contracts, s, months)
    write_table(table, out, "contract_stats")
    report = S.top_stats_report(load(spark, out, "contract_stats"), s)
    return write_report(report, f"{out}/stats_report")

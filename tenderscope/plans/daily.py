"""The daily load: new contract pages into the history, then statistics and their report."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tenderscope.config import DEFAULT, Settings
from tenderscope.operators import ingest as I
from tenderscope.operators import stats as S
from tenderscope.plans.common import load
from tenderscope.sources.history import ContractHistory
from tenderscope.sources.schemas import CONTRACTS
from tenderscope.sources.sinks import write_report
from tenderscope.sources.tables import empty_table, run_dir, written_once


def run_daily_load(
    spark: SparkSession, location: str, history: ContractHistory, out: str, s: Settings = DEFAULT
) -> DataFrame:
    """Load the fetched pages at ``location`` and bring the statistics up to date; returns the statistics.

    Contracts that ``history`` lacks are added to it. The run's folder ``out``
    gets the added contracts, the unusable pages, the advanced slice cursors,
    the merged statistics and the report of the largest groups. A run that was
    stopped after any of these writes gives the same result when repeated with
    the same ``out``, and loading the same pages another day adds nothing.
    """
    pages = load(spark, location, "contract_pages")

    def new_contracts() -> DataFrame:
        return history.absent(I.new_contracts(empty_table(spark, "contracts"), pages, s))

    added = written_once(spark, f"{out}/contracts_added.parquet", new_contracts)
    history.append(added)
    written_once(spark, f"{out}/page_quarantine.parquet", lambda: I.quarantine_pages(pages))
    written_once(
        spark, f"{out}/collection_tasks.parquet",
        lambda: I.slice_progress(load(spark, location, "collection_tasks"), pages, s).drop("truncated"),
    )
    written_once(
        spark, f"{out}/contract_stats.parquet",
        lambda: S.refresh_stats(load(spark, location, "contract_stats"), history.open(spark), s),
    )
    statistics = load(spark, out, "contract_stats")
    write_report(S.top_stats_report(statistics, s), f"{out}/stats_report")
    return statistics


def starting_history(spark: SparkSession, location: str, out: str) -> ContractHistory:
    """A new history under ``out`` that holds the stored ``contracts``."""
    history = ContractHistory(f"contract_history_{uuid.uuid4().hex[:12]}", f"{out}/contracts", buckets=8)
    history.append(load(spark, location, "contracts").select(*CONTRACTS.names))
    return history


def collect_then_refresh_stats(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """The statistics table after a daily load over the stored contracts.

    Starts a history of its own from the stored ``contracts``; a scheduled run
    keeps one and calls :func:`run_daily_load`.
    """
    out = run_dir(spark, "daily-load")
    history = starting_history(spark, location, out)
    statistics = run_daily_load(spark, location, history, out, s)
    history.close(spark)
    return statistics

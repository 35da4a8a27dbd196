"""A full working day: from newly fetched pages to the tenders now worth bidding on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderscope.config import DEFAULT, Settings
from tenderscope.operators import dumping as D
from tenderscope.operators import monitor as M
from tenderscope.operators import niches as N
from tenderscope.operators import suppliers as P
from tenderscope.plans.common import checkpointer, load
from tenderscope.plans.daily import run_daily_load, starting_history
from tenderscope.sources.history import ContractHistory
from tenderscope.sources.tables import run_dir, written_once


def run_working_day(
    spark: SparkSession, location: str, history: ContractHistory, out: str, s: Settings = DEFAULT
) -> DataFrame:
    """Run every stage once, each on what the stages before it left; returns the admitted tenders.

    New contracts join ``history`` and the statistics; niches are refreshed,
    screened for price cuts and verified against refreshed suppliers; then past
    notices expire and new ones in verified niches are admitted and alerted on.
    ``out`` gets each changed table under its own name, the digest of the run
    (``outbox``), its alert rows and the reports. A run that was stopped after
    any write gives the same result when repeated with the same ``out``.
    """

    def step(name: str, make) -> DataFrame:
        return written_once(spark, f"{out}/{name}.parquet", make)

    materialize = checkpointer(spark)
    run_daily_load(spark, location, history, out, s)
    contracts = history.open(spark)

    refreshed = step("steps/niches_refreshed", lambda: N.refresh_niches(
        load(spark, location, "target_niches"), contracts, s, materialize)[0])
    checks = load(spark, location, "dumping_checks")

    def new_checks() -> DataFrame:
        sample = materialize(D.sample_unchecked(refreshed, contracts, checks, s))
        prices = D.prices_for(load(spark, location, "purchase_details"), sample)
        return D.record_checks(checks, D.dumping_percent(D.attach_max_price(sample, prices)), s)

    added = step("steps/checks_added", new_checks)
    all_checks = step("dumping_checks", lambda: checks.unionByName(added))
    screened = step("steps/niches_screened", lambda: D.flag_risky(refreshed, D.niche_dumping(all_checks, s), s)[0])
    candidates = step("supplier_candidates", lambda: P.refresh_candidates(
        load(spark, location, "supplier_candidates"), P.supplier_stats(contracts, P.eligible_codes(screened), s), s))
    niches = step("target_niches", lambda: P.verify_niches(screened, candidates)[0])
    step("niche_report", lambda: N.niche_report(niches, s))

    active, notices = load(spark, location, "active_purchases"), load(spark, location, "notices")
    kept, _ = M.expire_notices(active, s)
    matched = M.match_notices(M.clean_notices(notices, s), M.watchlist(niches))
    admitted = step("notices_admitted", lambda: M.admit_notices(kept, matched, s))
    alerts = step("steps/alerts", lambda: M.attach_supplier(M.fresh_notices(kept, s).unionByName(admitted), candidates))
    step("active_purchases", lambda: M.mark_alerted(kept.unionByName(admitted), alerts)[0])
    rows = step("alert_rows", lambda: M.alert_rows(alerts, s))
    step("alert_log", lambda: M.prune_alert_log(load(spark, location, "alert_log"), s).unionByName(M.as_log_text(rows)))
    step("outbox", lambda: M.alert_digest(alerts, s))
    suppliers = alerts.select("purchase_number", "supplier_inn", "contracts_count")
    return admitted.drop("first_seen_at", "status").join(suppliers, "purchase_number", "left")


def tenders_from_raw_feeds(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """The tenders that a working day over the stored tables admits, each with its best supplier.

    Starts a history of its own from the stored ``contracts``; a scheduled run
    keeps one and calls :func:`run_working_day`.
    """
    out = run_dir(spark, "working-day")
    history = starting_history(spark, location, out)
    tenders = run_working_day(spark, location, history, out, s)
    history.close(spark)
    return tenders

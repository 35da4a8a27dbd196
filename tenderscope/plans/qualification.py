"""Niche qualification end to end: discovery, captive flag, dumping screen and suppliers.

The stages read the status the previous one wrote, so they run in order. The
small niche table is checkpointed between stages, which keeps the plan from
re-deriving it at every later step.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.config import DEFAULT, Settings
from tenderscope.operators import dumping as D
from tenderscope.operators import niches as N
from tenderscope.operators import replays as R
from tenderscope.operators import suppliers as P
from tenderscope.plans.common import checkpointer, load


def qualify(
    spark: SparkSession,
    niches: DataFrame,
    contracts: DataFrame,
    checks: DataFrame,
    candidates: DataFrame,
    details: DataFrame,
    s: Settings,
    refresh: Callable[[DataFrame], tuple[DataFrame, DataFrame]] | None = None,
) -> dict[str, DataFrame]:
    """One qualification pass over the given state.

    Weekly niche refresh (with the captive flag), one dumping screen pass
    (max prices from the raw lookups in ``details`` of the sampled purchases
    only) and one supplier refresh with verification. Returns the new niche,
    check and candidate tables. Each stage's small output is checkpointed,
    since the next stages read it several times. ``refresh`` replaces the
    niche refresh from ``contracts``.
    """
    materialize = checkpointer(spark)
    refreshed, _ = refresh(niches) if refresh else N.refresh_niches(niches, contracts, s, materialize)
    refreshed = refreshed.checkpoint()
    sample = D.sample_unchecked(refreshed, contracts, checks, s).checkpoint()
    priced = D.attach_max_price(sample, D.prices_for(details, sample))
    new_checks = D.record_checks(checks, D.dumping_percent(priced), s).checkpoint()
    all_checks = checks.unionByName(new_checks)
    screened, _ = D.flag_risky(refreshed, D.niche_dumping(all_checks, s), s)
    screened = screened.checkpoint()
    stats = P.supplier_stats(contracts, P.eligible_codes(screened), s)
    cands = P.refresh_candidates(candidates, stats, s).checkpoint()
    verified, _ = P.verify_niches(screened, cands)
    return {"target_niches": verified, "dumping_checks": all_checks, "supplier_candidates": cands}


def qualify_niches_once(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """One pass from empty state: each discovered niche's dumping value and final status."""
    out = qualify(
        spark,
        load(spark, None, "target_niches"),
        load(spark, location, "contracts"),
        load(spark, None, "dumping_checks"),
        load(spark, None, "supplier_candidates"),
        load(spark, location, "purchase_details"),
        s,
    )
    return out["target_niches"].select("region_code", "ktru_code", "avg_dumping", "status")


def weekly_dates(s: Settings, weeks: int) -> list:
    """``weeks`` weekly run times ending at ``as_of``."""
    return [s.as_of - timedelta(days=7 * k) for k in range(weeks - 1, -1, -1)]


def replayed_refreshes(spark: SparkSession, contracts: DataFrame, runs: list[Settings]) -> list[Callable]:
    """For each of ``runs`` (in time order) a function from the niche table before its refresh to
    ``(new_table, selected)``; the contract history is read once for all of them."""
    materialize = checkpointer(spark)
    spans = materialize(R.win_spans(contracts, runs))
    competition = materialize(R.competition_by_run(spans, runs[0]))

    def refresh(run: int, niches: DataFrame) -> tuple[DataFrame, DataFrame]:
        seen = competition.where(F.col("run") == run).drop("run")
        return N.update_niches(niches, seen, lambda merged: R.shares_at_run(merged, spans, run), runs[run], materialize)

    return [partial(refresh, run) for run in range(len(runs))]


def niche_competition_weekly(spark: SparkSession, location: str, s: Settings = DEFAULT, weeks: int = 26) -> DataFrame:
    """Competition in every qualifying market as each of the last ``weeks`` weekly refreshes saw it."""
    dates = weekly_dates(s, weeks)
    spans = R.win_spans(load(spark, location, "contracts"), [s.with_(as_of=at) for at in dates])
    as_of = F.get(F.array(*[F.lit(at) for at in dates]), F.col("run")).alias("as_of")
    return R.competition_by_run(spans, s).select(
        as_of, *N.NICHE_KEY, "total_contracts", "unique_suppliers", "competition_ratio"
    )


def qualify_niches_weekly(spark: SparkSession, location: str, s: Settings = DEFAULT, weeks: int = 4) -> DataFrame:
    """Replay weekly qualification passes over the stored state, oldest week first.

    Each pass sees only contracts published by its own run time, and carries
    the sticky statuses, checks and candidates of the previous pass forward.
    Returns the final niche table with the week of the last pass.
    """
    contracts = load(spark, location, "contracts")
    details = load(spark, location, "purchase_details")
    state = {
        "target_niches": load(spark, location, "target_niches"),
        "dumping_checks": load(spark, location, "dumping_checks"),
        "supplier_candidates": load(spark, location, "supplier_candidates"),
    }
    runs = [s.with_(as_of=run_at) for run_at in weekly_dates(s, weeks)]
    for week, refresh in zip(runs, replayed_refreshes(spark, contracts, runs)):
        seen = contracts.where(F.col("published_at") <= F.lit(week.as_of))
        state = qualify(spark, state["target_niches"], seen, state["dumping_checks"],
                        state["supplier_candidates"], details, week, refresh)
        state["target_niches"] = state["target_niches"].checkpoint()
    return state["target_niches"].drop("refreshed_at")

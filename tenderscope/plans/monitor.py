"""Notice monitoring jobs: expiry, log pruning, watchlist, matching, admission and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.config import DEFAULT, Settings
from tenderscope.operators import monitor as M
from tenderscope.plans.common import checkpointer, ensure_new_output, load
from tenderscope.plans.dumping import score_repeat_dumpers
from tenderscope.sources.sinks import write_run_partition
from tenderscope.sources.tables import write_table


def expire_notices(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Tracked notices whose bid deadline passed before ``as_of``."""
    _, expired = M.expire_notices(load(spark, location, "active_purchases"), s)
    return expired.select("purchase_number", "collecting_end", "status")


def prune_alert_log(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Alert log rows that remain after dropping past deadlines."""
    return M.prune_alert_log(load(spark, location, "alert_log"), s)


def watchlist(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Region and code of every verified niche."""
    return M.watchlist(load(spark, location, "target_niches"))


def watchlist_requests(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Notice-search requests covering the watchlist."""
    return M.watchlist_requests(M.watchlist(load(spark, location, "target_niches")), s)


def search_notices(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """The landed notices that answer each watchlist request."""
    requests = M.watchlist_requests(M.watchlist(load(spark, location, "target_niches")), s)
    return M.search_notices(load(spark, location, "notices"), requests, s)


def clean_notices(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Valid polled notices in normal form."""
    return M.clean_notices(load(spark, location, "notices"), s)


def _matched(spark, location, s):
    watch = M.watchlist(load(spark, location, "target_niches"))
    return M.match_notices(M.clean_notices(load(spark, location, "notices"), s), watch)


def match_notices(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Cleaned notices that fall in a watched market."""
    return _matched(spark, location, s)


def admit_notices(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Matched notices not yet tracked, first sighting per number."""
    return M.admit_notices(load(spark, location, "active_purchases"), _matched(spark, location, s), s)


def best_supplier(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """The best stored candidate for each freshly admitted notice."""
    return M.best_supplier(load(spark, location, "active_purchases"), load(spark, location, "supplier_candidates"), s)


def alert_digest(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """The chat digest of the current alerts."""
    return M.alert_digest(best_supplier(spark, location, s), s)


def alert_rows(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """One log row per current alert."""
    return M.alert_rows(best_supplier(spark, location, s), s)


def mark_alerted(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """The alerted notices with their new status."""
    active = load(spark, location, "active_purchases")
    _, changed = M.mark_alerted(active, M.best_supplier(active, load(spark, location, "supplier_candidates"), s))
    return changed.select("purchase_number", "status")


def _as_is(df: DataFrame) -> DataFrame:
    return df


def monitor_round(
    active: DataFrame,
    log: DataFrame,
    niches: DataFrame,
    candidates: DataFrame,
    notices: DataFrame,
    s: Settings,
    materialize=_as_is,
) -> dict[str, DataFrame]:
    """One monitoring round over a set of polled notices.

    Expires past deadlines, prunes the log, matches and admits notices, then
    alerts on all it has admitted and on stored notices still new and fresh.
    Returns the new tracked table, its rows that are new or changed, the
    pruned log with the round's rows appended, the alert rows, the digest, and
    the admitted and the expired notices. ``materialize`` is applied to the admitted notices and
    the alerts, which every output reuses; a writing round passes a
    checkpoint so the feed is matched once.
    """
    kept, expired = M.expire_notices(active, s)
    pruned = M.prune_alert_log(log, s)
    matched = M.match_notices(M.clean_notices(notices, s), M.watchlist(niches))
    admitted = materialize(M.admit_notices(kept, matched, s))
    tracked = kept.unionByName(admitted)
    alerts = materialize(M.attach_supplier(M.fresh_notices(kept, s).unionByName(admitted), candidates))
    rows = M.alert_rows(alerts, s)
    marked, changed = M.mark_alerted(tracked, alerts)
    return {
        "active_purchases": marked,
        "changed": changed,
        "alert_log": pruned.unionByName(M.as_log_text(rows)),
        "alert_rows": rows,
        "digest": M.alert_digest(alerts, s),
        "admitted": admitted,
        "expired": expired,
    }


def latest_poll(notices: DataFrame):
    """The time of the latest poll in the feed, the ``as_of`` of a round over it."""
    return notices.agg(F.max("polled_at")).first()[0]


def alert_new_notices(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """A catch-up monitoring round over the whole landed feed; its alert log rows.

    The round runs at the time of the latest poll and alerts on every notice
    that it admits.
    """
    notices = load(spark, location, "notices")
    latest = latest_poll(notices)
    s = s.with_(as_of=latest) if latest is not None else s
    out = monitor_round(
        load(spark, location, "active_purchases"), load(spark, location, "alert_log"),
        load(spark, location, "target_niches"), load(spark, location, "supplier_candidates"), notices, s,
    )
    return out["alert_rows"]


def run_monitor_round(spark: SparkSession, location: str, out: str, run_id: str, s: Settings = DEFAULT) -> dict:
    """A monitoring round with its side effects under ``out``: the tracked
    notices and the alert log tables, the digest outbox (one row per run) and
    the run's alert rows. Repeating a run id replaces that run's rows."""
    ensure_new_output(location, out)
    result = monitor_round(
        load(spark, location, "active_purchases"), load(spark, location, "alert_log"),
        load(spark, location, "target_niches"), load(spark, location, "supplier_candidates"),
        load(spark, location, "notices"), s, checkpointer(spark),
    )
    write_table(result["active_purchases"], out, "active_purchases")
    write_table(result["alert_log"], out, "alert_log")
    write_run_partition(result["digest"], f"{out}/outbox", run_id)
    write_run_partition(result["alert_rows"], f"{out}/alert_runs", run_id)
    return {"alerts": result["alert_rows"].count()}


def score_notice_prices(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Open notices with the deviation of their price from their market's usual one."""
    return M.score_prices(clean_notices(spark, location, s), load(spark, location, "contract_stats"))


def prioritize_tenders(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Open tenders in watched markets, ranked by how often repeat dumpers win their products."""
    now = load(spark, location, "notices").agg(F.max("polled_at")).scalar()
    return M.rank_tenders(_matched(spark, location, s), score_repeat_dumpers(spark, location, s), now)

"""Notice intake and monitoring as streams over the polled notice feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderscope.config import DEFAULT, Settings
from tenderscope.operators import monitor as M
from tenderscope.operators.keyed import insert_if_absent, not_preceded
from tenderscope.plans.common import checkpointer, load
from tenderscope.plans.monitor import latest_poll, monitor_round
from tenderscope.sources.schemas import ACTIVE_PURCHASES
from tenderscope.sources.tables import empty_table, run_dir
from tenderscope.streaming.changelog import ChangeLog
from tenderscope.streaming.feeds import (
    earlier_batches,
    read_batches,
    read_feed_stream,
    run_available,
    write_batch,
)


def admission_stream(
    spark: SparkSession,
    location: str,
    state: str,
    s: Settings = DEFAULT,
    files_per_batch: int | None = None,
    every: str | None = None,
):
    """Clean, match and admit polled notices continuously under ``state/admitted``.

    A number tracked in ``active_purchases`` or admitted by an earlier batch is
    never admitted again; no row is dropped for arriving late. A sighting that
    lands after a later one is stored too, and :func:`admitted_notices` reads
    the first of each number.
    """
    active = load(spark, location, "active_purchases")
    admitted_path = f"{state}/admitted"

    def handle(batch: DataFrame, batch_id: int) -> None:
        sightings = insert_if_absent(active, _matched(spark, location, batch, s), ["purchase_number"], M.SIGHTING_ORDER)
        seen = earlier_batches(spark, admitted_path, batch_id, sightings.schema)
        write_batch(not_preceded(sightings, seen, "purchase_number", M.SIGHTING_ORDER), admitted_path, batch_id)

    stream = read_feed_stream(spark, location, "notices", files_per_batch)
    return run_available(stream, handle, f"{state}/checkpoint", every)


def _matched(spark: SparkSession, location: str, polled: DataFrame, s: Settings) -> DataFrame:
    """The polled notices in markets that are watched now."""
    return M.match_notices(M.clean_notices(polled, s), M.watchlist(load(spark, location, "target_niches")))


def admitted_notices(spark: SparkSession, location: str, state: str, s: Settings = DEFAULT) -> DataFrame:
    """The notices that an admission stream has admitted under ``state``, one row each."""
    columns = _matched(spark, location, load(spark, location, "notices"), s).schema
    sightings = read_batches(spark, f"{state}/admitted", columns).drop("batch_id")
    return M.admit_notices(load(spark, location, "active_purchases"), sightings, s)


def stream_notice_admission(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Notices admitted by streaming the whole polled feed."""
    state = run_dir(spark, "admission-stream")
    admission_stream(spark, location, state, s)
    return admitted_notices(spark, location, state, s).select(*M.ACTIVE_COLS)


def monitor_stream(
    spark: SparkSession,
    location: str,
    state: str,
    s: Settings = DEFAULT,
    files_per_batch: int | None = None,
    every: str | None = None,
):
    """The monitoring loop: each micro-batch of polled notices is one round.

    The round's ``as_of`` is the batch's latest poll, so a replay is identical.
    The niches and supplier candidates are read anew for every batch, so a
    market verified between two polls is watched from the second on.
    A round stores the tracked notices that it admits, alerts on or expires,
    never the others; :func:`tracked_notices` reads them all. The digest outbox
    and the alert rows are written per batch id, and :func:`monitor_alert_log`
    joins the latter to the stored log. With ``every`` (the production poll is
    ``"30 minutes"``) the loop keeps running and the query handle is returned.
    """
    tracked = _tracked(spark, state)
    tracked.start(load(spark, location, "active_purchases"))
    materialize = checkpointer(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = latest_poll(batch)
        if latest is None:
            return
        out = monitor_round(
            tracked.before(batch_id), empty_table(spark, "alert_log"), load(spark, location, "target_niches"),
            load(spark, location, "supplier_candidates"), batch, s.with_(as_of=latest), materialize,
        )
        tracked.write(out["changed"], out["expired"], batch_id)
        write_batch(out["digest"], f"{state}/outbox", batch_id)
        write_batch(out["alert_rows"], f"{state}/alert_rows", batch_id)

    stream = read_feed_stream(spark, location, "notices", files_per_batch)
    return run_available(stream, handle, f"{state}/checkpoint", every)


def _tracked(spark: SparkSession, state: str) -> ChangeLog:
    return ChangeLog(spark, f"{state}/active_purchases", ACTIVE_PURCHASES, "purchase_number")


def tracked_notices(spark: SparkSession, state: str) -> DataFrame:
    """The notices that a monitoring stream tracks under ``state`` after its latest round."""
    return _tracked(spark, state).before()


def sent_alerts(spark: SparkSession, location: str, state: str, s: Settings = DEFAULT) -> DataFrame:
    """The alert rows that a monitoring stream has written under ``state``, with the round that sent them."""
    tracked, candidates = load(spark, location, "active_purchases"), load(spark, location, "supplier_candidates")
    columns = M.alert_rows(M.best_supplier(tracked, candidates, s), s).schema
    return read_batches(spark, f"{state}/alert_rows", columns)


def monitor_alert_log(spark: SparkSession, location: str, state: str, s: Settings = DEFAULT) -> DataFrame:
    """The stored alert log with the stream's alerts, without deadlines before ``as_of``."""
    sent = M.as_log_text(sent_alerts(spark, location, state, s).drop("batch_id"))
    return M.prune_alert_log(load(spark, location, "alert_log").unionByName(sent), s)


def monitor_notices_stream(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Alert log rows produced by streaming the polled feed through the monitor,
    with the id of the micro-batch (round) that sent them."""
    state = run_dir(spark, "monitor-stream")
    monitor_stream(spark, location, state, s)
    return sent_alerts(spark, location, state, s)

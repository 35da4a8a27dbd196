"""The contract collector as a stream: landed API pages to stored contracts and cursors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderscope.config import DEFAULT, Settings
from tenderscope.operators import ingest as I
from tenderscope.operators.keyed import first_per_key, not_preceded
from tenderscope.plans.common import load
from tenderscope.sources.schemas import COLLECTION_TASKS, CONTRACTS
from tenderscope.sources.tables import run_dir
from tenderscope.streaming.feeds import (
    earlier_batches,
    latest_before,
    read_batches,
    read_feed_stream,
    run_available,
    write_batch,
)


def collect_stream(
    spark: SparkSession,
    location: str,
    state: str,
    s: Settings = DEFAULT,
    files_per_batch: int | None = None,
    every: str | None = None,
):
    """Run the collector over all landed pages, keeping its state under ``state``.

    Per micro-batch: contracts not yet stored (in ``contracts`` or added by an
    earlier batch) are appended under ``state/added``, and so is a version that
    comes before the one an earlier batch added, as pages may land late;
    :func:`added_contracts` reads the first version of each. The slice cursors
    advance from the previous batch's version under ``state/tasks``; unusable
    pages go to ``state/quarantine``. The batch's files are read by each of
    the three outputs rather than cached: caching the raw page bodies costs
    more than re-reading the compressed Parquet. Restarting with the same ``state``
    resumes from the checkpoint without losing or repeating a contract.
    With ``every`` the collector keeps running on that schedule and the
    query handle is returned.
    """
    stored = load(spark, location, "contracts")
    tasks0 = load(spark, location, "collection_tasks")
    added_path, tasks_path, quarantine_path = f"{state}/added", f"{state}/tasks", f"{state}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions = I.new_versions(stored, batch, s)
        seen = earlier_batches(spark, added_path, batch_id, versions.schema)
        write_batch(not_preceded(versions, seen, "reg_num", I.VERSION_ORDER), added_path, batch_id)
        tasks = latest_before(spark, tasks_path, batch_id, COLLECTION_TASKS)
        tasks = tasks0 if tasks is None else tasks
        write_batch(I.slice_progress(tasks, batch, s).drop("truncated"), tasks_path, batch_id)
        write_batch(I.quarantine_pages(batch), quarantine_path, batch_id)

    stream = read_feed_stream(spark, location, "contract_pages", files_per_batch)
    return run_available(stream, handle, f"{state}/checkpoint", every)


def added_contracts(spark: SparkSession, location: str, state: str, s: Settings = DEFAULT) -> DataFrame:
    """The contracts that a collector has added under ``state``, one row each."""
    versions = I.new_versions(load(spark, location, "contracts"), load(spark, location, "contract_pages"), s)
    added = read_batches(spark, f"{state}/added", versions.schema).drop("batch_id")
    return first_per_key(added, ["reg_num"], I.VERSION_ORDER).select(*CONTRACTS.names)


def stream_contract_pages(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Contracts added by streaming all landed pages through the collector."""
    state = run_dir(spark, "collector-stream")
    collect_stream(spark, location, state, s)
    return added_contracts(spark, location, state, s).select(*I.CONTRACT_OUT)

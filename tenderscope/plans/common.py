"""Table loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderscope.operators.keyed import dedupe_keyed
from tenderscope.sources.schemas import KEYS
from tenderscope.sources.tables import read_table, shared_dir, utc_session

# Small stored state tables whose repeated keys can only be exact copies; they
# are reduced to one row per key on load, which costs little at their size.
# ``contracts``, the chat history and the feeds are large and read as they are.
_KEYED_STATE = {"collection_tasks", "target_niches", "supplier_candidates"}


def load(spark: SparkSession, location: str | None, name: str) -> DataFrame:
    """Read a stored table (UTC session), one row per key for keyed state."""
    utc_session(spark)
    df = read_table(spark, location, name)
    if name in _KEYED_STATE:
        df = dedupe_keyed(df, KEYS[name])
    return df


def checkpointer(spark: SparkSession):
    """A function that checkpoints a reused intermediate table to the shared folder.

    Jobs pass it to operators whose small intermediate tables (one row per
    market) feed several later steps, so the contract history behind them is
    read once and the plan stops growing.
    """
    shared_dir(spark)

    def materialize(df: DataFrame) -> DataFrame:
        return df.checkpoint()

    return materialize


def ensure_new_output(location: str, out: str) -> None:
    """Refuse to write a run's state over the folder it reads.

    State tables are rewritten whole, so each run writes a new folder and the
    caller switches readers to it afterwards.
    """
    if out.rstrip("/") == location.rstrip("/"):
        raise ValueError("write the new state to a different folder than the one being read")

"""Niche figures at many run times from one read of the contract history.

Runs a week apart look back over nearly the same year, so most contracts are
seen by many of them. Run times and lookback borders both move forward, so the
runs that see a contract follow each other: a first and a last run number say
it all, and contracts with the same two numbers are added up at once. The cost
of a further run is that of a few market-sized rows, not of another scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.config import Settings
from tenderscope.operators.niches import NICHE_KEY, market_rows, qualifying_markets, recent_in_band, shares_of_wins


def win_spans(contracts: DataFrame, runs: Sequence[Settings]) -> DataFrame:
    """Wins per market and supplier, by the first and last of ``runs`` that see them.

    ``runs`` are in ascending order of ``as_of`` and alike otherwise; a run
    sees the contracts published by its time and within its lookback.
    ``contracts`` counts each contract of a market once, with one of its
    suppliers; ``wins`` counts every repeated code and supplier, as the shares
    of a market do.
    """
    published = F.col("published_at")
    started = F.filter(F.array(*[F.lit(run.as_of) for run in runs]), lambda at: at < published)
    reached = F.filter(F.array(*[F.lit(run.niche_since) for run in runs]), lambda since: since <= published)
    seen = recent_in_band(contracts, runs[0]).where(published <= F.lit(runs[-1].as_of))
    spans = seen.withColumns({"first_run": F.size(started), "last_run": F.size(reached) - 1})
    # A contract may fall between two lookbacks that do not overlap.
    rows = market_rows(spans.where(F.col("first_run") <= F.col("last_run")), "first_run", "last_run")
    return rows.groupBy(*NICHE_KEY, "inn", "first_run", "last_run").agg(
        F.sum("first").alias("contracts"), F.count("*").alias("wins")
    )


def competition_by_run(spans: DataFrame, s: Settings) -> DataFrame:
    """Contracts and distinct suppliers of each market at every run (``run`` counts from 0).

    A supplier's spans overlap. Each is cut to the runs after the one before
    it, so the supplier enters a market once, leaves it once its last contract
    ages out, and is never counted twice in between.
    """
    by_time = Window.partitionBy(*NICHE_KEY, "inn").orderBy("first_run", "last_run")
    enters = F.greatest("first_run", F.lag("last_run").over(by_time) + 1)
    parts = F.array(
        F.struct("first_run", "last_run", "contracts", F.lit(0).cast("long").alias("suppliers")),
        F.struct(F.col("enters").alias("first_run"), "last_run", F.lit(0).cast("long").alias("contracts"),
                 F.lit(1).cast("long").alias("suppliers")),
    )
    changes = (
        spans.withColumn("enters", enters)
        .select(*NICHE_KEY, F.inline(parts))
        .where(F.col("first_run") <= F.col("last_run"))
        .groupBy(*NICHE_KEY, "first_run", "last_run")
        .agg(F.sum("contracts").alias("contracts"), F.sum("suppliers").alias("suppliers"))
    )
    counts = (
        changes.select(*NICHE_KEY, F.explode(F.sequence("first_run", "last_run")).alias("run"), "contracts", "suppliers")
        .groupBy("run", *NICHE_KEY)
        .agg(F.sum("contracts").alias("total_contracts"), F.sum("suppliers").alias("unique_suppliers"))
    )
    return qualifying_markets(counts, s)


def shares_at_run(niches: DataFrame, spans: DataFrame, run: int) -> DataFrame:
    """Wins per supplier in every stored niche, as run number ``run`` sees them."""
    keys = niches.select(*NICHE_KEY).distinct()
    seen = spans.where(F.lit(run).between(F.col("first_run"), F.col("last_run"))).join(keys, NICHE_KEY)
    return shares_of_wins(seen.groupBy(*NICHE_KEY, "inn").agg(F.sum("wins").alias("wins")))

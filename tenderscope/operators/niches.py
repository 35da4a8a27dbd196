"""Niche discovery: (region, KTRU code) markets with unusually few suppliers.

A niche is a market whose contracts-per-supplier ratio is well above the
typical ratio of the same code in other regions, with at most a handful of
suppliers. Niches dominated by one winner are flagged ``toxic``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.config import Settings
from tenderscope.functions.numeric import div_half_up, scaled, to_decimal_half_up
from tenderscope.operators.keyed import upsert
from tenderscope.sources.tables import CONTRACT_MONTH, month_floor

NICHE_KEY = ["region_code", "ktru_code"]


def recent_in_band(contracts: DataFrame, s: Settings, since=None) -> DataFrame:
    """Contracts priced inside the band and published at or after ``since``.

    ``since`` defaults to ``as_of`` minus the niche lookback. There is no upper
    date bound; a NULL price or date fails.
    """
    since = s.niche_since if since is None else since
    cond = F.col("price").between(F.lit(s.band_low), F.lit(s.band_high)) & (F.col("published_at") >= F.lit(since))
    if CONTRACT_MONTH in contracts.columns:
        cond = cond & (F.col(CONTRACT_MONTH) >= F.lit(month_floor(since)))
    return contracts.where(cond)


def market_rows(recent: DataFrame, *others: str) -> DataFrame:
    """One row per (contract, KTRU element, supplier element) with a region.

    NULL elements are skipped and an empty array removes the contract.
    ``first`` is 1 on one row of each contract and code, so its sum counts
    contracts. The columns named in ``others`` are kept.
    """
    return (
        recent.where(F.col("region_code").isNotNull())
        .select("reg_num", "region_code", F.col("ktru").alias("__codes"),
                F.posexplode("ktru").alias("__place", "ktru_code"), "suppliers", *others)
        .where(F.col("ktru_code").isNotNull())
        .select("reg_num", "region_code", "ktru_code", *others,
                (F.array_position("__codes", F.col("ktru_code")) == F.col("__place") + 1).alias("__new"),
                F.posexplode(F.array_compact("suppliers")).alias("__turn", "inn"))
        .withColumn("first", (F.col("__new") & (F.col("__turn") == 0)).cast("long"))
        .drop("__new", "__turn")
    )


def niche_competition(contracts: DataFrame, s: Settings) -> DataFrame:
    """Distinct contracts and suppliers per (region, code) over recent in-band rows.

    Keeps markets with at least ``min_niche_contracts`` contracts;
    ``competition_ratio`` is contracts per supplier, unrounded.
    """
    rows = market_rows(recent_in_band(contracts, s))
    counts = rows.groupBy(*NICHE_KEY).agg(
        F.sum("first").alias("total_contracts"),
        F.count_distinct("inn").alias("unique_suppliers"),
    )
    return qualifying_markets(counts, s)


def qualifying_markets(counts: DataFrame, s: Settings) -> DataFrame:
    """The markets with enough contracts, and their contracts per supplier."""
    return counts.where(F.col("total_contracts") >= s.min_niche_contracts).withColumn(
        "competition_ratio",
        F.try_divide(F.col("total_contracts").cast("double"), F.col("unique_suppliers").cast("double")),
    )


def code_medians(competition: DataFrame, s: Settings) -> DataFrame:
    """Exact interpolated median ratio per code over all its qualifying regions.

    Codes need ``min_median_regions`` regions. A code has at most one row per
    region, so each group is small and the exact percentile is cheap.
    """
    return (
        competition.groupBy("ktru_code")
        .agg(F.count("*").alias("regions"), F.percentile("competition_ratio", 0.5).alias("median_ratio"))
        .where(F.col("regions") >= s.min_median_regions)
    )


def select_niches(competition: DataFrame, medians: DataFrame, s: Settings) -> DataFrame:
    """Markets with few suppliers and a ratio well above the code's median.

    The comparison is made before rounding and with a small tolerance, so an
    exact tie (9/5 against 1.5 x 6/5) is not a niche whatever the float error.
    """
    joined = competition.join(medians.select("ktru_code", "median_ratio"), "ktru_code")
    picked = joined.where(
        (F.col("unique_suppliers") <= s.max_niche_suppliers)
        & (F.col("competition_ratio") > F.col("median_ratio") * s.median_factor + s.ratio_epsilon)
    )
    return picked.select(
        *NICHE_KEY,
        "total_contracts",
        "unique_suppliers",
        scaled(div_half_up(F.col("total_contracts") * 100, F.col("unique_suppliers")), 2, 10).alias(
            "competition_ratio"
        ),
        to_decimal_half_up(F.col("median_ratio"), 10, 2).alias("median_ratio"),
    )


def supplier_shares(niches: DataFrame, contracts: DataFrame, s: Settings) -> DataFrame:
    """Wins per supplier in every stored niche over recent in-band contracts.

    A contract counts once per matching KTRU element and per supplier element,
    repeats included; ``share`` is wins x 100 / all wins of the niche.
    """
    keys = niches.select(*NICHE_KEY).distinct()
    rows = (
        recent_in_band(contracts, s)
        .where(F.col("region_code").isNotNull())
        .select("region_code", F.explode("ktru").alias("ktru_code"), "suppliers")
        .join(keys, NICHE_KEY)
        .select(*NICHE_KEY, F.explode("suppliers").alias("inn"))
        .where(F.col("inn").isNotNull())
    )
    return shares_of_wins(rows.groupBy(*NICHE_KEY, "inn").agg(F.count("*").alias("wins")))


def shares_of_wins(wins: DataFrame) -> DataFrame:
    """Add each niche's wins as ``total``, and the ``share`` of every supplier in them."""
    totals = wins.groupBy(*NICHE_KEY).agg(F.sum("wins").alias("total"))
    return wins.join(totals, NICHE_KEY).withColumn(
        "share", F.col("wins").cast("double") * 100 / F.col("total").cast("double")
    )


def top_winners(shares: DataFrame) -> DataFrame:
    """The supplier with the most wins per niche; ties go to the lowest tax id."""
    best = shares.groupBy(*NICHE_KEY).agg(
        F.min(F.struct((-F.col("wins")).alias("neg_wins"), "inn", "wins", "total")).alias("b")
    )
    return best.select(
        *NICHE_KEY,
        F.col("b.inn").alias("winner_inn"),
        F.col("b.wins").alias("wins"),
        F.col("b.total").alias("total"),
        scaled(div_half_up(F.col("b.wins") * 1000, F.col("b.total")), 1, 5).alias("winner_concentration"),
    )


def flag_toxic(niches: DataFrame, winners: DataFrame, s: Settings) -> DataFrame:
    """Store each niche's top winner; above the share threshold the niche is ``toxic``.

    The share is compared unrounded in integers (7 of 10 stays, 8 of 10 is
    toxic) and applies from any status. Niches without a winner keep all their
    stored values.
    """
    w = winners.select(
        *NICHE_KEY,
        F.col("winner_inn").alias("__w_inn"),
        F.col("winner_concentration").alias("__w_pct"),
        (F.col("wins") * 100 > F.col("total") * s.toxic_share_pct).alias("__captive"),
        F.lit(True).alias("__has_winner"),
    )
    joined = niches.join(w, NICHE_KEY, "left")
    has = F.coalesce(F.col("__has_winner"), F.lit(False))
    return joined.select(
        *[
            F.when(has, F.col("__w_inn")).otherwise(F.col(c)).alias(c)
            if c == "winner_inn"
            else F.when(has, F.col("__w_pct")).otherwise(F.col(c)).alias(c)
            if c == "winner_concentration"
            else F.when(has & F.col("__captive"), F.lit("toxic")).otherwise(F.col(c)).alias(c)
            if c == "status"
            else F.col(c)
            for c in niches.columns
        ]
    )


def _as_is(df: DataFrame) -> DataFrame:
    return df


def selected_niches(contracts: DataFrame, s: Settings, materialize=_as_is) -> DataFrame:
    """The niches a refresh at ``as_of`` selects.

    ``materialize`` is applied to the competition table, which feeds both the
    medians and the selection; a job passes a checkpoint so the contract
    history is aggregated once.
    """
    competition = materialize(niche_competition(contracts, s))
    return select_niches(competition, code_medians(competition, s), s)


def refresh_niches(
    niches: DataFrame, contracts: DataFrame, s: Settings, materialize=_as_is
) -> tuple[DataFrame, DataFrame]:
    """Weekly refresh: upsert the selected niches, then flag captive ones.

    Stored niches keep their status, winner and dumping value; new ones start
    ``pending``. Stored niches that no longer qualify stay. Returns the new
    table and the selected rows (for the change counts). ``materialize`` is
    applied to the reused intermediate tables (the competition table, from
    which the selection is cheap to derive again, and the upserted table),
    both of market size.
    """
    competition = materialize(niche_competition(contracts, s))
    return update_niches(niches, competition, lambda merged: supplier_shares(merged, contracts, s), s, materialize)


def update_niches(
    niches: DataFrame, competition: DataFrame, shares: Callable[[DataFrame], DataFrame], s: Settings, materialize=_as_is
) -> tuple[DataFrame, DataFrame]:
    """:func:`refresh_niches` from the markets' ``competition`` and a function that gives a niche table's ``shares``."""
    selected = select_niches(competition, code_medians(competition, s), s)
    merged = upsert(
        niches,
        selected,
        NICHE_KEY,
        ["total_contracts", "unique_suppliers", "competition_ratio", "median_ratio"],
        insert_values={"status": F.lit("pending")},
        matched_values={"refreshed_at": F.lit(s.as_of)},
    )
    merged = materialize(merged)
    return flag_toxic(merged, top_winners(shares(merged)), s), selected


def niche_report(niches: DataFrame, s: Settings, text_order: bool = False) -> DataFrame:
    """Top non-toxic niches by competition ratio, in display form.

    ``text_order`` sorts the ratio as text, as a sheet of text cells does.
    """
    ratio = F.col("competition_ratio").cast("string") if text_order else F.col("competition_ratio")
    order = [ratio.desc_nulls_last(), F.col("region_code"), F.col("ktru_code")]
    top = niches.where(~F.col("status").eqNullSafe(F.lit("toxic"))).orderBy(*order).limit(s.report_rows)
    return _ranked(
        top.select(
            *NICHE_KEY,
            "total_contracts",
            "unique_suppliers",
            "competition_ratio",
            F.coalesce("median_ratio", F.lit(0).cast("decimal(10,2)")).alias("median_ratio"),
            F.coalesce("winner_inn", F.lit("")).alias("winner_inn"),
            F.coalesce("winner_concentration", F.lit(0).cast("decimal(5,1)")).alias("winner_pct"),
            "status",
        ),
        order,
    )


def _ranked(top: DataFrame, order) -> DataFrame:
    from pyspark.sql import Window

    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *top.columns)


def stale_niches(niches: DataFrame, contracts: DataFrame, s: Settings, materialize=_as_is) -> DataFrame:
    """Stored niches the current selection no longer picks, with today's competition.

    Stored niches are never removed by a refresh, so this report lists those
    kept only by history; ``current_*`` columns are NULL when the market fell
    below the minimum number of contracts.
    """
    competition = materialize(niche_competition(contracts, s))
    selected = select_niches(competition, code_medians(competition, s), s).select(*NICHE_KEY)
    stale = niches.join(selected, NICHE_KEY, "left_anti")
    now = competition.select(
        *NICHE_KEY,
        F.col("total_contracts").alias("current_contracts"),
        F.col("unique_suppliers").alias("current_suppliers"),
    )
    return stale.join(now, NICHE_KEY, "left").select(
        *NICHE_KEY, "status", "total_contracts", "unique_suppliers", "competition_ratio",
        "current_contracts", "current_suppliers",
    )

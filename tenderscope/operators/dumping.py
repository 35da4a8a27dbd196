"""Dumping screen: how deeply winning prices undercut the tenders' max prices.

For each pending niche without a dumping value, the newest unchecked contracts
are sampled, their tenders' max prices looked up, and the percent cut stored
once per purchase. A niche whose mean cut exceeds the threshold is ``risky``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.config import Settings
from tenderscope.functions import jsonpath as J
from tenderscope.functions.numeric import js_round_tenths_pct, mean_half_away, to_decimal_half_up
from tenderscope.operators.keyed import first_per_key, update_from
from tenderscope.operators.niches import NICHE_KEY, recent_in_band

SAMPLE_COLS = ["region_code", "ktru_code", "reg_num", "purchase_number", "contract_price", "published_at", "rank"]


def purchase_max_prices(details: DataFrame) -> DataFrame:
    """One max price per purchase number from raw lookups; 0 when no lookup is usable.

    The deciding lookup is the latest one with status 200 whose body is a JSON
    object. Its price is the first truthy of ``maxPrice`` and ``max_price``
    read as a number.
    """
    v = J.parsed(F.col("body"))
    usable = (F.col("status_code") == 200) & J.is_object(v)
    scored = details.select(
        "purchase_number",
        usable.alias("usable"),
        F.when(usable, F.struct("fetched_at", "body")).alias("lookup"),
    )
    latest = scored.groupBy("purchase_number").agg(
        F.max("lookup").alias("lookup"), F.max(F.col("usable").cast("int")).alias("found")
    )
    price = J.first_truthy_number(J.parsed(F.col("lookup.body")), "maxPrice", "max_price")
    return latest.select(
        "purchase_number",
        F.when(F.col("found") == 1, price).otherwise(F.lit(0.0)).alias("max_price"),
        (F.col("found") == 1).alias("found"),
    )


def prices_for(details: DataFrame, wanted: DataFrame) -> DataFrame:
    """Max prices of the purchase numbers in ``wanted`` only.

    The lookups are cut to those numbers before they are grouped, so a screen
    that samples a few thousand purchases does not aggregate every lookup
    ever stored.
    """
    numbers = wanted.select("purchase_number").where(F.col("purchase_number").isNotNull()).distinct()
    return purchase_max_prices(details.join(numbers, "purchase_number", "left_semi"))


def sampling_pool(niches: DataFrame, contracts: DataFrame, s: Settings) -> DataFrame:
    """Recent in-band contracts of every pending niche without a dumping value.

    One row per (niche, contract) with a purchase number, however often the
    code repeats in the contract.
    """
    open_niches = niches.where((F.col("status") == "pending") & F.col("avg_dumping").isNull()).select(
        *NICHE_KEY
    ).distinct()
    return (
        recent_in_band(contracts, s)
        .where(F.col("purchase_number").isNotNull() & F.col("region_code").isNotNull())
        .select("region_code", F.explode(F.array_distinct("ktru")).alias("ktru_code"), "reg_num",
                "purchase_number", F.col("price").alias("contract_price"), "published_at")
        .join(open_niches, NICHE_KEY)
    )


def sample_from_pool(pool: DataFrame, checks: DataFrame, s: Settings) -> DataFrame:
    """The newest unchecked contracts of each niche, ranked from 1.

    The check is made before ranking, so a niche already sampled moves on to
    older contracts. Ties on publication time go to the lower ``reg_num``.
    """
    unchecked = pool.join(checks.select("purchase_number"), "purchase_number", "left_anti")
    w = Window.partitionBy(*NICHE_KEY).orderBy(F.col("published_at").desc_nulls_last(), F.col("reg_num"))
    ranked = unchecked.withColumn("rank", F.row_number().over(w).cast("int")).where(
        F.col("rank") <= s.samples_per_niche
    )
    return ranked.select(*SAMPLE_COLS)


def sample_unchecked(niches: DataFrame, contracts: DataFrame, checks: DataFrame, s: Settings) -> DataFrame:
    return sample_from_pool(sampling_pool(niches, contracts, s), checks, s)


def attach_max_price(sample: DataFrame, prices: DataFrame) -> DataFrame:
    """Each sampled contract with its tender's max price; 0 for a failed lookup."""
    return sample.join(prices.select("purchase_number", "max_price"), "purchase_number", "left").select(
        "region_code", "ktru_code", "rank", "purchase_number", "contract_price",
        F.coalesce("max_price", F.lit(0.0)).alias("max_price"),
    )


def dumping_percent(priced: DataFrame) -> DataFrame:
    """Percent cut of each sample to one decimal; out-of-range values become NULL."""
    pct = js_round_tenths_pct(F.col("max_price"), F.col("contract_price"))
    return priced.select(
        "region_code", "ktru_code", "rank", "purchase_number", "max_price", "contract_price",
        to_decimal_half_up(pct, 5, 1).alias("dumping_pct"),
    )


def record_checks(checks: DataFrame, scored: DataFrame, s: Settings) -> DataFrame:
    """New checks: one per purchase number, the first niche (by key and rank) wins,
    never a number already checked."""
    firsts = first_per_key(
        scored.select("purchase_number", "region_code", "ktru_code", "rank", "max_price", "contract_price",
                      "dumping_pct"),
        ["purchase_number"],
        ["region_code", "ktru_code", "rank"],
    )
    fresh = firsts.join(checks.select("purchase_number"), "purchase_number", "left_anti")
    return fresh.select(
        "purchase_number", "region_code", "ktru_code",
        to_decimal_half_up(F.col("max_price"), 20, 2).alias("max_price"),
        "contract_price", "dumping_pct", F.lit(s.as_of).alias("checked_at"),
    )


def niche_dumping(checks: DataFrame, s: Settings) -> DataFrame:
    """Mean stored cut per niche over usable checks, rounded once; needs enough samples."""
    usable = checks.where((F.col("max_price") > 0) & F.col("dumping_pct").isNotNull())
    agg = usable.groupBy(*NICHE_KEY).agg(
        F.count("*").alias("samples"), F.sum("dumping_pct").alias("__total")
    )
    return agg.where(F.col("samples") >= s.min_dumping_samples).select(
        *NICHE_KEY, "samples", mean_half_away(F.col("__total"), F.col("samples"), 1, 5).alias("avg_dumping")
    )


def flag_risky(niches: DataFrame, dumping: DataFrame, s: Settings) -> tuple[DataFrame, DataFrame]:
    """Store the mean on pending niches and mark those above the threshold ``risky``.

    Returns ``(new_table, updated_rows)``; other statuses are never changed.
    """
    src = dumping.select(*NICHE_KEY, "avg_dumping")
    return update_from(
        niches,
        src,
        NICHE_KEY,
        {
            "avg_dumping": F.col("src_avg_dumping"),
            "status": F.when(F.col("src_avg_dumping") > F.lit(s.risky_dumping_pct), F.lit("risky")).otherwise(
                F.lit("pending")
            ),
        },
        where=F.col("status") == "pending",
    )


def screen_once(
    niches: DataFrame, contracts: DataFrame, checks: DataFrame, prices: DataFrame, s: Settings,
    pool: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One pass of the screen. Returns ``(new_checks, new_niche_table, updated_niches)``."""
    pool = sampling_pool(niches, contracts, s) if pool is None else pool
    sample = sample_from_pool(pool, checks, s)
    new_checks = record_checks(checks, dumping_percent(attach_max_price(sample, prices)), s)
    all_checks = checks.unionByName(new_checks)
    table, updated = flag_risky(niches, niche_dumping(all_checks, s), s)
    return new_checks, table, updated


def discount_bands(checks: DataFrame) -> DataFrame:
    """Depth-of-discount band of each check and the bid security multiplier it implies."""
    pct = F.col("dumping_pct")
    band = (
        F.when(pct.isNull(), F.lit(None).cast("string"))
        .when(pct < 5, "minimal")
        .when(pct <= 15, "safe")
        .when(pct <= 25, "aggressive")
        .otherwise("anti_dumping")
    )
    return checks.select("purchase_number", "dumping_pct", band.alias("band")).withColumn(
        "security_factor",
        F.when(F.col("band") == "anti_dumping", F.lit(1.5)).when(F.col("band").isNotNull(), F.lit(1.0)),
    )


def check_coverage(niches: DataFrame, checks: DataFrame, s: Settings) -> DataFrame:
    """Per stored niche: checks stored, usable samples, failed lookups and the mean.

    A failed lookup is stored with max price 0 and is never retried, so a
    niche with many failures needs older contracts before it gets a mean.
    """
    per = checks.groupBy(*NICHE_KEY).agg(
        F.count("*").alias("checks"),
        F.count_if((F.col("max_price") > 0) & F.col("dumping_pct").isNotNull()).alias("usable"),
        F.count_if(F.col("max_price") == 0).alias("failed_lookups"),
    )
    means = niche_dumping(checks, s).select(*NICHE_KEY, F.col("avg_dumping").alias("checked_mean"))
    return (
        niches.select(*NICHE_KEY, "status", "avg_dumping")
        .join(per, NICHE_KEY, "left")
        .join(means, NICHE_KEY, "left")
        .select(*NICHE_KEY, "status", "avg_dumping",
                F.coalesce("checks", F.lit(0)).alias("checks"),
                F.coalesce("usable", F.lit(0)).alias("usable"),
                F.coalesce("failed_lookups", F.lit(0)).alias("failed_lookups"),
                "checked_mean")
    )


def price_cut() -> Column:
    """Percent by which ``price`` undercuts ``max_price``, to one decimal; NULL out of range."""
    return to_decimal_half_up(js_round_tenths_pct(F.col("max_price"), F.col("price")), 5, 1)


def repeat_dumpers(contracts: DataFrame, prices: DataFrame, s: Settings) -> DataFrame:
    """Per code, the share of contracts won at a deep cut by suppliers known for such cuts.

    A supplier is known for them after two contracts, over all codes and
    regions. Only contracts whose price and tender price are known count.
    """
    pct = price_cut()
    priced = (
        contracts.where(F.col("price") > 0)
        .join(prices.where(F.col("max_price") > 0), "purchase_number")
        .select("reg_num", F.array_distinct("ktru").alias("codes"), "suppliers", (pct > s.risky_dumping_pct).alias("deep"))
    )
    wins = priced.where("deep").select("reg_num", "codes", F.explode(F.array_distinct("suppliers")).alias("inn"))
    dumpers = wins.where(F.col("inn").isNotNull()).groupBy("inn").count().where(F.col("count") >= 2)
    dumped = (
        wins.join(dumpers, "inn", "left_semi")
        .select("reg_num", "inn", F.explode("codes").alias("ktru_code"))
        .groupBy("ktru_code")
        .agg(F.count_distinct("reg_num").alias("dumped"), F.count_distinct("inn").alias("known"))
    )
    codes = priced.select(F.explode("codes").alias("ktru_code")).where(F.col("ktru_code").isNotNull())
    return (
        codes.groupBy("ktru_code").agg(F.count("*").alias("contracts"))
        .join(dumped, "ktru_code", "left")
        .select("ktru_code", "contracts", F.coalesce("dumped", F.lit(0)).alias("dumped_contracts"),
                F.coalesce("known", F.lit(0)).alias("dumpers"))
        .withColumn("risk_score", F.col("dumped_contracts") * 100.0 / F.col("contracts"))
    )


def win_history(contracts: DataFrame, prices: DataFrame) -> DataFrame:
    """Every supplier's wins in every (region, code) market, with its win rate and mean price cut.

    ``win_rate`` is the percentage of the market's contracts that name any
    supplier; suppliers who win together each get the win. The mean cut covers
    the wins whose price and tender price are known.
    """
    won = contracts.where(F.col("region_code").isNotNull()).select(
        "region_code", F.array_distinct(F.array_compact("ktru")).alias("codes"),
        F.array_distinct(F.array_compact("suppliers")).alias("winners"), "purchase_number", "price", "published_at",
    ).where((F.size("codes") > 0) & (F.size("winners") > 0))
    totals = won.select("region_code", F.explode("codes").alias("ktru_code")).groupBy(*NICHE_KEY).agg(
        F.count("*").alias("market_contracts")
    )
    known = F.col("max_price").isNotNull() & (F.col("price") > 0)
    cut = won.join(prices.where(F.col("max_price") > 0), "purchase_number", "left").select(
        "region_code", "codes", F.explode("winners").alias("inn"), "published_at",
        known.alias("known"), F.when(known, price_cut()).alias("cut"),
    )
    wins = (
        cut.withColumn("ktru_code", F.explode("codes"))
        .groupBy(*NICHE_KEY, "inn")
        .agg(
            F.count("*").alias("wins"), F.max("published_at").alias("last_win"), F.count_if("known").alias("priced_wins"),
            F.try_divide(F.sum("cut").cast("double"), F.count("cut")).alias("avg_discount"),
        )
    )
    return wins.join(totals, NICHE_KEY).select(
        *NICHE_KEY, "inn", "wins", (F.col("wins") * 100.0 / F.col("market_contracts")).alias("win_rate"),
        "last_win", "priced_wins", "avg_discount",
    )

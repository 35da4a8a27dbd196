"""Notice monitoring: match new tender notices to the watchlist and alert.

Every step is a set-based operator, stateless except for the tracked-notice
table, so the same functions serve one batch round and each micro-batch of
the monitoring stream.
"""

from __future__ import annotations

from datetime import timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderscope.config import Settings
from tenderscope.functions.numeric import div_half_away, to_decimal_half_up
from tenderscope.functions.text import iso_instant, iso_utc, leading_int
from tenderscope.operators.keyed import beside, delete_where, first_per_key, update_from
from tenderscope.operators.ordering import global_row_number

ACTIVE_COLS = ["purchase_number", "region_code", "ktru_codes", "max_price", "subject", "collecting_end",
               "customer_inn", "first_seen_at", "status"]
# What makes one sighting of a notice come before another.
SIGHTING_ORDER = ["polled_at", "max_price", "collecting_end"]


def in_band(col, s: Settings):
    return col.between(float(s.band_low), float(s.band_high))


def expire_notices(active: DataFrame, s: Settings) -> tuple[DataFrame, DataFrame]:
    """Split tracked notices into ``(kept, expired)``: a deadline strictly before
    ``as_of`` expires, whatever the status; a NULL deadline is kept."""
    return delete_where(active, F.col("collecting_end") < F.lit(s.as_of))


def prune_alert_log(log: DataFrame, s: Settings) -> DataFrame:
    """Alert log rows to keep: rows whose deadline text reads as an instant before
    ``as_of`` go; blank or unreadable deadlines stay."""
    kept, _ = delete_where(log, iso_instant(F.col("collecting_end")) < F.lit(s.as_of))
    return kept


def watchlist(niches: DataFrame) -> DataFrame:
    """The (region, code) markets to watch: every verified niche."""
    return niches.where(F.col("status") == "verified").select("region_code", "ktru_code").distinct()


def watchlist_requests(watch: DataFrame, s: Settings) -> DataFrame:
    """Search requests: watched codes in sorted groups of ``request_size``, each with all watched regions."""
    codes = watch.select("ktru_code").distinct()
    numbered = global_row_number(codes, ["ktru_code"], "__rn")
    groups = numbered.groupBy(((F.col("__rn") - 1) / s.request_size).cast("int").alias("__g")).agg(
        F.sort_array(F.collect_list("ktru_code")).alias("codes")
    )
    regions = watch.agg(F.sort_array(F.collect_set("region_code")).alias("regions"))
    return beside(groups, regions).select(
        (F.col("__g") + 1).cast("int").alias("request_no"), "codes", "regions"
    )


def search_notices(notices: DataFrame, requests: DataFrame, s: Settings) -> DataFrame:
    """Answer each request from the landed feed: open, in-band notices in one of its
    regions with one of its codes, or with no code at all.

    A coded notice reaches only the requests holding one of its codes (an
    equi-join on the code), so the work grows with the matches rather than
    with notices x requests.
    """
    base = notices.where((F.col("stage") == 1) & in_band(F.col("max_price"), s)).withColumn(
        "__row", F.monotonically_increasing_id()
    ).withColumn("__region", leading_int(F.col("region")))
    req_regions = requests.select("request_no", F.explode("regions").alias("__region"))
    req_codes = requests.select("request_no", F.explode("codes").alias("__code"))
    coded = (
        base.where(F.size("ktru") > 0)
        .select("__row", "__region", F.explode(F.array_distinct("ktru")).alias("__code"))
        .join(req_codes, "__code")
        .join(req_regions, ["request_no", "__region"], "left_semi")
        .select("__row", "request_no")
        .dropDuplicates(["__row", "request_no"])
    )
    codeless = base.where(F.size("ktru") == 0).select("__row", "__region").join(req_regions, "__region").select(
        "__row", "request_no"
    )
    pairs = coded.unionByName(codeless)
    answered = base.join(pairs, "__row")
    return answered.join(requests.select("request_no", F.col("codes").alias("__codes")), "request_no").select(
        "request_no", "purchase_number", "region", "ktru", "max_price", "polled_at",
        F.col("__codes").alias("request_codes"),
    )


def clean_notices(notices: DataFrame, s: Settings) -> DataFrame:
    """Valid notices in normal form: a number, a deadline and an in-band price are
    required; region is repaired to an integer, subject and customer filled."""
    valid = notices.where(
        F.col("purchase_number").isNotNull()
        & (F.col("purchase_number") != "")
        & F.col("collecting_finished_at").isNotNull()
        & in_band(F.col("max_price"), s)
    )
    return valid.select(
        "purchase_number",
        leading_int(F.col("region")).alias("region_code"),
        "ktru",
        "max_price",
        F.coalesce("object_info", F.lit("")).alias("subject"),
        F.col("collecting_finished_at").alias("collecting_end"),
        F.get("customers", 0).alias("customer_inn"),
        "request_codes",
        "stage",
        "published_at",
        "polled_at",
    )


def match_notices(cleaned: DataFrame, watch: DataFrame) -> DataFrame:
    """Cleaned notices in a watched market.

    The watchlist is grouped per region (at most one row per region code), so
    the match is an equi-join on region plus an array overlap test; a notice
    without codes matches on region alone and takes its request's codes.
    """
    by_region = watch.groupBy("region_code").agg(F.collect_set("ktru_code").alias("__watched"))
    joined = cleaned.join(by_region, "region_code")
    coded = F.size("ktru") > 0
    keep = F.when(coded, F.coalesce(F.arrays_overlap("ktru", "__watched"), F.lit(False))).otherwise(F.lit(True))
    return joined.where(keep).select(
        "purchase_number", "region_code",
        F.when(coded, F.col("ktru")).otherwise(F.col("request_codes")).alias("ktru_codes"),
        "max_price", "subject", "collecting_end", "customer_inn", "polled_at",
    )


def admit_notices(active: DataFrame, matched: DataFrame, s: Settings) -> DataFrame:
    """Notices to start tracking: the first sighting per number, if not tracked yet.

    Later sightings, even with a changed price or deadline, are ignored.
    """
    firsts = first_per_key(matched, ["purchase_number"], SIGHTING_ORDER)
    fresh = firsts.join(active.select("purchase_number"), "purchase_number", "left_anti")
    return fresh.select(
        "purchase_number", "region_code", "ktru_codes",
        to_decimal_half_up(F.col("max_price"), 20, 2).alias("max_price"),
        "subject", "collecting_end", "customer_inn",
        F.col("polled_at").alias("first_seen_at"), F.lit("new").alias("status"),
    )


def fresh_notices(active: DataFrame, s: Settings) -> DataFrame:
    """Tracked notices still ``new`` and first seen within the freshness window."""
    since = s.as_of - timedelta(minutes=s.fresh_minutes)
    return active.where((F.col("status") == "new") & (F.col("first_seen_at") > F.lit(since)))


def best_supplier(active: DataFrame, candidates: DataFrame, s: Settings) -> DataFrame:
    """For each fresh ``new`` notice, the candidate with most contracts on any of its codes."""
    return attach_supplier(fresh_notices(active, s), candidates)


def attach_supplier(fresh: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each notice of ``fresh``, the candidate with most contracts on any of its codes.

    Candidates are first reduced to the best one per code, so each notice
    joins at most one row per code.
    """
    best_per_code = candidates.groupBy("ktru_code").agg(
        F.min(F.struct((-F.col("contracts_count")).alias("neg"), "inn", "contracts_count", "total_volume",
                       "regions_count")).alias("c")
    )
    codes = fresh.select("purchase_number", F.explode_outer(F.array_distinct("ktru_codes")).alias("ktru_code"))
    cand = codes.join(best_per_code, "ktru_code", "left").select(
        "purchase_number",
        F.when(
            F.col("c").isNotNull(),
            F.struct(F.col("c.neg").alias("neg"), F.col("c.inn").alias("inn"), F.col("ktru_code"),
                     F.col("c.contracts_count").alias("contracts_count"),
                     F.col("c.total_volume").alias("total_volume"),
                     F.col("c.regions_count").alias("regions_count")),
        ).alias("c"),
    )
    best = cand.groupBy("purchase_number").agg(F.min("c").alias("b"))
    cents = (F.col("b.total_volume") * 100).cast("decimal(38,0)")
    return fresh.join(best, "purchase_number", "left").select(
        "purchase_number", "region_code", "max_price", "subject", "collecting_end", "customer_inn",
        F.col("b.inn").alias("supplier_inn"),
        F.col("b.contracts_count").alias("contracts_count"),
        div_half_away(cents, F.lit(100000)).alias("total_volume_k"),
        F.col("b.regions_count").alias("regions_count"),
    )


def alert_digest(alerts: DataFrame, s: Settings) -> DataFrame:
    """One chat digest for a run: the count, the first alerts by number, a 'more'
    line and the report link. No alerts, no row.

    Only the shown alerts (a top-k, computed distributed) are combined into
    the text; the rest contribute to the count only.
    """
    shown = alerts.orderBy("purchase_number").limit(s.digest_shown)
    subject = F.when(
        F.coalesce(F.length("subject"), F.lit(0)) == 0, F.lit("(no subject)")
    ).otherwise(F.substring("subject", 1, s.subject_chars))
    supplier = F.when(
        F.col("supplier_inn").isNotNull(),
        F.format_string("   Supplier: %s, %d contracts, %d thousand RUB", F.col("supplier_inn"),
                        F.col("contracts_count"), F.col("total_volume_k")),
    ).otherwise(F.lit("   No known supplier"))
    block = F.concat_ws(
        "\n",
        subject,
        F.format_string("   Max price: %s RUB | Region %s | Deadline %s",
                        F.round("max_price", 0).cast("long").cast("string"),
                        F.col("region_code").cast("string"),
                        F.coalesce(F.date_format("collecting_end", "yyyy-MM-dd"), F.lit("-"))),
        supplier,
    )
    blocks = shown.select("purchase_number", block.alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("purchase_number", "block"))).alias("items")
    )
    total = alerts.agg(F.count("*").alias("alert_count"))
    joined = beside(total, blocks).where(F.col("alert_count") > 0)
    shown_n = F.least(F.col("alert_count"), F.lit(s.digest_shown)).cast("int")
    numbered = F.transform(
        "items", lambda x, i: F.concat((i + 1).cast("string"), F.lit(". "), x["block"])
    )
    more = F.col("alert_count") - shown_n
    text = F.concat_ws(
        "\n\n",
        F.format_string("New tenders in watched markets: %d", F.col("alert_count")),
        F.array_join(numbered, "\n\n"),
        F.when(more > 0, F.format_string("... and %d more", more)),
        F.lit(f"Full list: {s.report_link}"),
    )
    return joined.select(
        "alert_count",
        shown_n.alias("shown"),
        more.cast("long").alias("more"),
        F.transform("items", lambda x: x["purchase_number"]).alias("shown_numbers"),
        text.alias("digest"),
    )


def alert_rows(alerts: DataFrame, s: Settings) -> DataFrame:
    """One text log row per alert, with blanks for missing values."""
    at = s.as_of.astimezone(timezone.utc) if s.as_of.tzinfo else s.as_of
    stamp = at.strftime("%Y-%m-%dT%H:%M:%S.") + f"{at.microsecond // 1000:03d}Z"
    return alerts.select(
        F.lit(stamp).alias("date"),
        "purchase_number",
        F.coalesce("subject", F.lit("")).alias("subject"),
        "max_price",
        "region_code",
        F.coalesce(iso_utc(F.col("collecting_end")), F.lit("")).alias("collecting_end"),
        F.coalesce("customer_inn", F.lit("")).alias("customer_inn"),
        F.coalesce("supplier_inn", F.lit("")).alias("supplier_inn"),
        "contracts_count",
        "total_volume_k",
        F.concat(F.lit(s.notice_link_prefix), F.col("purchase_number")).alias("link"),
    )


def as_log_text(rows: DataFrame) -> DataFrame:
    """Alert rows as the all-text cells of the alert log."""
    return rows.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in rows.columns])


def mark_alerted(active: DataFrame, alerts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set exactly the alerted ``new`` notices to ``alerted``; returns ``(table, changed)``."""
    keys = alerts.select("purchase_number").distinct()
    return update_from(active, keys, ["purchase_number"], {"status": F.lit("alerted")},
                       where=F.col("status") == "new")


def score_prices(cleaned: DataFrame, stats: DataFrame) -> DataFrame:
    """How many standard deviations each open notice's price lies from its market's usual price.

    The usual price is that of the latest month with a mean and a spread above
    0; notices outside such markets are left out. Repeated polls give one row.
    """
    markets = (
        stats.where((F.col("classifier_type") == "ktru") & F.col("avg_price").isNotNull() & (F.col("stddev_price") > 0))
        .groupBy("region_code", F.col("classifier_code").alias("ktru_code"))
        .agg(F.max(F.struct("period_month", "avg_price", "stddev_price")).alias("usual"))
    )
    asked = (
        cleaned.where(F.col("stage") == 1)
        .select("purchase_number", "region_code", F.explode("ktru").alias("ktru_code"), "max_price")
        .distinct()
    )
    deviation = (F.col("max_price") - F.col("avg_price").cast("double")) / F.col("stddev_price").cast("double")
    return (
        asked.join(markets, ["region_code", "ktru_code"])
        .select("purchase_number", "region_code", "ktru_code", "max_price", "usual.*")
        .withColumn("deviation", deviation)
    )


def rank_tenders(matched: DataFrame, scores: DataFrame, now: Column) -> DataFrame:
    """The open tenders of watched markets, those least exposed to deep price cuts first.

    A tender stands as last polled, and takes the highest ``risk_score`` of any
    code it was seen with; codes without a score count as 0.
    """
    latest = first_per_key(
        matched.select("purchase_number", "max_price", "collecting_end", "polled_at"), ["purchase_number"],
        [-F.unix_micros("polled_at"), "max_price", "collecting_end"],
    )
    risks = (
        matched.select("purchase_number", F.explode("ktru_codes").alias("ktru_code"))
        .distinct()
        .join(scores.select("ktru_code", "risk_score"), "ktru_code")
        .groupBy("purchase_number")
        .agg(F.max("risk_score").alias("risk_score"))
    )
    scored = latest.where(F.col("collecting_end") >= now).join(risks, "purchase_number", "left").select(
        "purchase_number", "max_price", "collecting_end", F.coalesce("risk_score", F.lit(0.0)).alias("risk_score")
    )
    ranked = global_row_number(scored, ["risk_score", "collecting_end", "purchase_number"], "rank")
    return ranked.select("rank", *scored.columns)

"""The analyst assistant's data work: lookups, rules of thumb, chat logs and SQL previews.

The chat assistant itself (model, prompts, delivery) is outside this
library; what remains is table work: contract lookups by code or supplier,
the assistant's advisory rules as flag columns, normalising messenger updates,
the memory window of each session, reply routing, and running an analyst's
SELECT with a bounded JSON preview.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderscope.config import Settings
from tenderscope.operators.keyed import beside
from tenderscope.functions import jsonpath as J

# Contract stage codes of the procurement registry and their readable labels.
STAGE_LABELS = {"E": "in progress", "EC": "completed", "ET": "terminated", "IN": "invalid"}

REPLY_PLACEHOLDER = "(no answer)"


def search_contracts(contracts: DataFrame, column: str, values: Sequence[str], require_all: bool = True) -> DataFrame:
    """Contracts whose array ``column`` (``ktru``, ``okpd2`` or ``suppliers``) holds
    every one of ``values`` (or, with ``require_all=False``, any of them).

    Values compare as exact text; order and repeats in ``values`` do not matter.
    """
    wanted = sorted(set(values))
    if not wanted:
        raise ValueError("values must not be empty")
    tests = [F.array_contains(column, F.lit(v)) for v in wanted]
    cond = tests[0]
    for t in tests[1:]:
        cond = (cond & t) if require_all else (cond | t)
    return contracts.where(F.coalesce(cond, F.lit(False)))


def contracts_with_code(contracts: DataFrame, code: str) -> DataFrame:
    """Contracts whose KTRU array holds ``code`` exactly."""
    return search_contracts(contracts, "ktru", [code])


def contracts_with_all_codes(contracts: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Contracts whose KTRU array holds every one of ``codes``."""
    return search_contracts(contracts, "ktru", codes)


def contracts_of_supplier(contracts: DataFrame, inn: str) -> DataFrame:
    """Contracts won by the supplier with tax id ``inn``."""
    return search_contracts(contracts, "suppliers", [inn])


def niche_advice(niches: DataFrame) -> DataFrame:
    """The assistant's rules of thumb as flags; a NULL operand gives false."""
    def flag(cond):
        return F.coalesce(cond, F.lit(False))

    return niches.select(
        "region_code", "ktru_code",
        flag(F.col("unique_suppliers") < 3).alias("low_competition"),
        flag(F.col("competition_ratio") > 3).alias("good_odds"),
        flag(F.col("avg_dumping") > 20).alias("price_war"),
        flag(F.col("avg_dumping") > 25).alias("aggressive_dumping"),
        flag(F.col("winner_concentration") > 70).alias("captive"),
    )


def label_stages(contracts: DataFrame) -> DataFrame:
    """Readable stage of every contract; unknown codes give NULL."""
    labels = F.create_map(*[F.lit(x) for kv in STAGE_LABELS.items() for x in kv])
    return contracts.select("reg_num", "stage", F.try_element_at(labels, F.col("stage")).alias("stage_label"))


def normalize_updates(updates: DataFrame) -> DataFrame:
    """Messenger updates as chat inputs: text, chat id, session and source."""
    v = J.parsed(F.col("body"))
    text = J.as_text(F.try_variant_get(v, "$.message.text", "variant"))
    chat = J.as_text(F.try_variant_get(v, "$.message.chat.id", "variant"))
    chat_id = F.coalesce(chat, F.lit("unknown"))
    return updates.select(
        "update_id", "received_at",
        chat_id.alias("chat_id"),
        F.concat(F.lit("tg_"), chat_id).alias("session_id"),
        F.coalesce(text, F.lit("")).alias("text"),
        F.lit("telegram").alias("source"),
    )


def session_context(messages: DataFrame, n: int) -> DataFrame:
    """The last ``n`` messages of every session, oldest first.

    The per-session limit is applied before grouping, so no session sends
    more than ``n`` rows to the aggregation.
    """
    w = Window.partitionBy("session_id").orderBy(F.col("seq").desc())
    last = messages.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n)
    grouped = last.groupBy("session_id").agg(
        F.count("*").alias("message_count"),
        F.max("seq").alias("last_seq"),
        F.sort_array(F.collect_list(F.struct("seq", "message"))).alias("__items"),
    )
    return grouped.select(
        "session_id", "message_count", "last_seq", F.transform("__items", lambda x: x["message"]).alias("messages")
    )


def route_replies(messages: DataFrame, s: Settings) -> DataFrame:
    """The assistant's replies with their channel; messenger text is cut to the limit."""
    v = J.parsed(F.col("message"))
    ai = messages.where(F.try_variant_get(v, "$.type", "string") == "ai")
    content = J.as_text(F.try_variant_get(J.parsed(F.col("message")), "$.content", "variant"))
    text = F.when(F.coalesce(F.length(content), F.lit(0)) > 0, content).otherwise(F.lit(REPLY_PLACEHOLDER))
    tg = F.col("session_id").startswith("tg_")
    limit = s.reply_max_chars
    cut = F.when(F.length("__text") > limit, F.concat(F.substring("__text", 1, limit - 3), F.lit("..."))).otherwise(
        F.col("__text")
    )
    return ai.select("session_id", "seq", text.alias("__text")).select(
        "session_id", "seq",
        F.when(tg, F.lit("telegram")).otherwise(F.lit("chat_ui")).alias("source"),
        F.when(tg, F.substring("session_id", 4, 1 << 30)).alias("chat_id"),
        F.when(tg, cut).otherwise(F.col("__text")).alias("text"),
    )


def preview_json(result: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """One row: the full row count and the first ``n`` rows as a JSON array.

    The rows come in ``order``, or in the result's own order if that is empty.
    Only ``n`` rows are combined into the text; NULL values are written as
    JSON null. A repeated column name gets its place in the row appended.
    """
    names = result.columns
    result = result.toDF(*[f"{c}_{i + 1}" if c in names[:i] else c for i, c in enumerate(names)])
    top = (result.orderBy(*order) if order else result).limit(n)
    keys = [F.col(c) for c in order] or [F.monotonically_increasing_id()]
    keyed = top.select(F.struct(*keys).alias("__k"), F.struct(*result.columns).alias("__row"))
    packed = keyed.agg(F.sort_array(F.collect_list(F.struct("__k", "__row"))).alias("__items"))
    preview = packed.select(
        F.to_json(F.transform("__items", lambda x: x["__row"]), {"ignoreNullFields": "false"}).alias("preview")
    )
    count = result.agg(F.count("*").alias("row_count"))
    return beside(count, preview).select(
        "row_count", F.coalesce("preview", F.lit("[]")).alias("preview")
    )


def run_select(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run an analyst's SELECT over the given tables, under their names for this query only.

    The text is wrapped as a subquery, so Spark's parser rejects anything but
    a query (INSERT, DROP, ...). This is not a sandbox: built-in functions
    remain callable.
    """
    body = sql.strip().rstrip(";")
    views = {name: f"{name}_{uuid.uuid4().hex}" for name in tables}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(views[name])
        named = ", ".join(f"{name} AS (SELECT * FROM {view})" for name, view in views.items())
        return spark.sql(f"WITH {named} SELECT * FROM (\n{body}\n) AS analyst_query")
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)

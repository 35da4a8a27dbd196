"""Assistant jobs: contract lookups, niche advice, chat logs and SQL previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.config import DEFAULT, Settings
from tenderscope.operators import assistant as Q
from tenderscope.plans.common import load

ANALYTIC_TABLES = ["contracts", "target_niches", "supplier_candidates", "active_purchases", "dumping_checks",
                   "collection_tasks"]

# The analyst question answered by default: verified and pending niches with
# their best-covered supplier candidates, largest markets first.
DEFAULT_QUESTION = """
SELECT n.region_code, n.ktru_code, n.status, n.total_contracts, n.competition_ratio,
       count(c.inn) AS candidates, max(c.contracts_count) AS top_candidate_contracts
FROM target_niches n
LEFT JOIN supplier_candidates c ON c.ktru_code = n.ktru_code
GROUP BY n.region_code, n.ktru_code, n.status, n.total_contracts, n.competition_ratio
ORDER BY n.total_contracts DESC, n.region_code, n.ktru_code
"""


def most_common_code(contracts: DataFrame) -> str | None:
    """The KTRU code on the most contracts (ties to the lowest code)."""
    row = (
        contracts.select("reg_num", F.explode(F.array_distinct("ktru")).alias("code"))
        .where(F.col("code").isNotNull())
        .groupBy("code").count()
        .orderBy(F.col("count").desc(), "code").select("code").first()
    )
    return None if row is None else row[0]


def common_code_pair(contracts: DataFrame) -> list[str]:
    """The most common code and the code most often listed beside it."""
    first = most_common_code(contracts)
    if first is None:
        return []
    with_first = contracts.where(F.array_contains("ktru", F.lit(first)))
    row = (
        with_first.select("reg_num", F.explode(F.array_distinct("ktru")).alias("code"))
        .where(F.col("code").isNotNull() & (F.col("code") != first))
        .groupBy("code").count()
        .orderBy(F.col("count").desc(), "code").select("code").first()
    )
    return [first] if row is None else [first, row[0]]


def most_active_supplier(contracts: DataFrame) -> str | None:
    """The supplier tax id on the most contracts (ties to the lowest id)."""
    row = (
        contracts.select("reg_num", F.explode(F.array_distinct("suppliers")).alias("inn"))
        .where(F.col("inn").isNotNull())
        .groupBy("inn").count()
        .orderBy(F.col("count").desc(), "inn").select("inn").first()
    )
    return None if row is None else row[0]


def contracts_with_code(spark: SparkSession, location: str, s: Settings = DEFAULT, code: str | None = None) -> DataFrame:
    """All contracts under one KTRU code (by default the most common one)."""
    c = load(spark, location, "contracts")
    code = most_common_code(c) if code is None else code
    return Q.contracts_with_code(c, code or "").select("reg_num", "region_code", "price", "published_at", "ktru")


def contracts_with_all_codes(
    spark: SparkSession, location: str, s: Settings = DEFAULT, codes: list[str] | None = None
) -> DataFrame:
    """Contracts under every one of several codes (by default the most common pair)."""
    c = load(spark, location, "contracts")
    codes = common_code_pair(c) if codes is None else codes
    return Q.contracts_with_all_codes(c, codes or [""]).select("reg_num", "ktru")


def contracts_of_supplier(spark: SparkSession, location: str, s: Settings = DEFAULT, inn: str | None = None) -> DataFrame:
    """A supplier's contract history (by default the most active supplier)."""
    c = load(spark, location, "contracts")
    inn = most_active_supplier(c) if inn is None else inn
    return Q.contracts_of_supplier(c, inn or "").select(
        "reg_num", "region_code", "price", "published_at", "suppliers", "ktru"
    )


def niche_advice(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Rule-of-thumb flags for every stored niche."""
    return Q.niche_advice(load(spark, location, "target_niches"))


def label_stages(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Readable stage of every stored contract."""
    return Q.label_stages(load(spark, location, "contracts"))


def normalize_chat_updates(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Raw messenger updates as assistant chat inputs."""
    return Q.normalize_updates(load(spark, location, "chat_updates"))


def session_context(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """The memory window of every chat session."""
    return Q.session_context(load(spark, location, "chat_messages"), s.context_messages)


def route_replies(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """Stored assistant replies routed to their channel."""
    return Q.route_replies(load(spark, location, "chat_messages"), s)


def preview_result_json(spark: SparkSession, location: str, s: Settings = DEFAULT) -> DataFrame:
    """The SQL tool's preview of the stored niche table."""
    niches = load(spark, location, "target_niches")
    return Q.preview_json(niches, ["region_code", "ktru_code"], s.preview_rows)


def answer_sql_question(
    spark: SparkSession, location: str, s: Settings = DEFAULT, sql: str = DEFAULT_QUESTION
) -> DataFrame:
    """Run an analyst's SELECT over the analytic tables; a 50-row JSON preview and the count."""
    tables = {name: load(spark, location, name) for name in ANALYTIC_TABLES}
    result = Q.run_select(spark, sql, tables)
    return Q.preview_json(result, [], s.preview_rows)

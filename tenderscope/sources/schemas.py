"""Declared schemas of the stored tables and the raw feeds.

Nothing is inferred: every table is read with its schema, so a missing column
reads as NULL and a first run reads an empty table.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampType()
D = T.DateType()
B = T.BooleanType()
DBL = T.DoubleType()
MONEY = T.DecimalType(20, 2)
RATIO = T.DecimalType(10, 2)
PCT = T.DecimalType(5, 1)
STRS = T.ArrayType(T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CONTRACTS = _struct(
    ("reg_num", S), ("purchase_number", S), ("plan_number", S), ("position_number", S),
    ("subject", S), ("price", MONEY), ("currency_code", S), ("stage", S), ("customer", S),
    ("suppliers", STRS), ("ktru", STRS), ("okpd2", STRS), ("region_code", I),
    ("published_at", TS), ("updated_at", TS), ("exe_start", D), ("exe_end", D),
    ("source", S), ("created_at", TS),
)

CONTRACT_PAGES = _struct(
    ("region_code", I), ("month_start", D), ("skip", I), ("status_code", I),
    ("body", S), ("fetched_at", TS),
)

COLLECTION_TASKS = _struct(
    ("region_code", I), ("month_start", D), ("month_end", D), ("current_skip", I),
    ("status", S), ("records_collected", L), ("updated_at", TS),
)

CONTRACT_STATS = _struct(
    ("region_code", I), ("classifier_type", S), ("classifier_code", S), ("period_month", D),
    ("contracts_count", L), ("total_sum", MONEY), ("avg_price", MONEY), ("stddev_price", MONEY),
    ("unique_suppliers", L), ("unique_customers", L), ("refreshed_at", TS),
)

PURCHASE_DETAILS = _struct(
    ("purchase_number", S), ("status_code", I), ("body", S), ("fetched_at", TS),
)

NOTICES = _struct(
    ("polled_at", TS), ("purchase_number", S), ("region", S), ("ktru", STRS),
    ("max_price", DBL), ("object_info", S), ("collecting_finished_at", TS),
    ("customers", STRS), ("stage", I), ("published_at", TS), ("request_codes", STRS),
)

TARGET_NICHES = _struct(
    ("region_code", I), ("ktru_code", S), ("total_contracts", L), ("unique_suppliers", L),
    ("competition_ratio", RATIO), ("median_ratio", RATIO), ("winner_inn", S),
    ("winner_concentration", PCT), ("avg_dumping", PCT), ("status", S), ("refreshed_at", TS),
)

DUMPING_CHECKS = _struct(
    ("purchase_number", S), ("region_code", I), ("ktru_code", S), ("max_price", MONEY),
    ("contract_price", MONEY), ("dumping_pct", PCT), ("checked_at", TS),
)

SUPPLIER_CANDIDATES = _struct(
    ("inn", S), ("ktru_code", S), ("contracts_count", L), ("total_volume", MONEY),
    ("regions_count", L), ("okpd2_groups", I), ("is_likely_producer", B), ("refreshed_at", TS),
)

ACTIVE_PURCHASES = _struct(
    ("purchase_number", S), ("region_code", I), ("ktru_codes", STRS), ("max_price", MONEY),
    ("subject", S), ("collecting_end", TS), ("customer_inn", S), ("first_seen_at", TS),
    ("status", S),
)

ALERT_LOG = _struct(
    ("date", S), ("purchase_number", S), ("subject", S), ("max_price", S), ("region_code", S),
    ("collecting_end", S), ("customer_inn", S), ("supplier_inn", S), ("contracts_count", S),
    ("total_volume_k", S), ("link", S),
)

CHAT_MESSAGES = _struct(
    ("session_id", S), ("seq", L), ("message", S), ("created_at", TS),
)

CHAT_UPDATES = _struct(
    ("update_id", L), ("body", S), ("received_at", TS),
)

TABLES: dict[str, T.StructType] = {
    "contracts": CONTRACTS,
    "contract_pages": CONTRACT_PAGES,
    "collection_tasks": COLLECTION_TASKS,
    "contract_stats": CONTRACT_STATS,
    "purchase_details": PURCHASE_DETAILS,
    "notices": NOTICES,
    "target_niches": TARGET_NICHES,
    "dumping_checks": DUMPING_CHECKS,
    "supplier_candidates": SUPPLIER_CANDIDATES,
    "active_purchases": ACTIVE_PURCHASES,
    "alert_log": ALERT_LOG,
    "chat_messages": CHAT_MESSAGES,
    "chat_updates": CHAT_UPDATES,
}

# Natural keys of the keyed state tables.
KEYS: dict[str, list[str]] = {
    "contracts": ["reg_num"],
    "collection_tasks": ["region_code", "month_start"],
    "contract_stats": ["region_code", "classifier_type", "classifier_code", "period_month"],
    "target_niches": ["region_code", "ktru_code"],
    "dumping_checks": ["purchase_number"],
    "supplier_candidates": ["inn", "ktru_code"],
    "active_purchases": ["purchase_number"],
    "chat_messages": ["session_id", "seq"],
}

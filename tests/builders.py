"""Small hand-built tables for the operator tests."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from tenderscope.sources.schemas import TABLES

UTC = timezone.utc
AS_OF = datetime(2026, 3, 1, tzinfo=UTC)


def ts(*args) -> datetime:
    return datetime(*args, tzinfo=UTC)


def table(spark, name: str, rows: list[dict]):
    schema = TABLES[name]
    defaults = {
        "contracts": {"currency_code": "RUB", "stage": "E", "suppliers": [], "ktru": [], "okpd2": [],
                      "source": "{}", "created_at": AS_OF},
        "target_niches": {"status": "pending", "refreshed_at": AS_OF, "competition_ratio": Decimal("1.00"),
                          "total_contracts": 5, "unique_suppliers": 1},
        "active_purchases": {"status": "new", "ktru_codes": [], "subject": "", "max_price": Decimal("50000.00")},
        "supplier_candidates": {"okpd2_groups": 0, "is_likely_producer": True, "refreshed_at": AS_OF,
                                "regions_count": 1},
        "notices": {"stage": 1, "ktru": [], "customers": [], "request_codes": []},
    }.get(name, {})
    full = []
    for r in rows:
        d = {**defaults, **r}
        full.append(tuple(d.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))

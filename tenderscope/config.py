"""Thresholds and parameters of every job, kept in one frozen object.

Every job takes an explicit ``as_of`` instant instead of reading the clock, so
a run can be replayed and tested.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone
from decimal import Decimal

UTC = timezone.utc


def months_before(instant: datetime, months: int) -> datetime:
    """The same wall-clock instant ``months`` calendar months earlier.

    The day is clamped to the end of a shorter month (31 March minus one month
    is 28 or 29 February), as SQL interval arithmetic does.
    """
    total = instant.year * 12 + (instant.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    day = min(instant.day, _days_in_month(year, month))
    return instant.replace(year=year, month=month, day=day)


def _days_in_month(year: int, month: int) -> int:
    nxt = datetime(year + (month == 12), month % 12 + 1, 1)
    return (nxt - datetime(year, month, 1)).days


@dataclass(frozen=True)
class Settings:
    """Parameters of the analytics jobs; defaults are the production values."""

    as_of: datetime = datetime(2026, 3, 1, tzinfo=UTC)

    # The reseller's price band for a contract or a notice, both ends inclusive.
    band_low: Decimal = Decimal("10000.00")
    band_high: Decimal = Decimal("200000.00")

    # Niche discovery.
    niche_months: int = 12
    min_niche_contracts: int = 5
    min_median_regions: int = 3
    max_niche_suppliers: int = 5
    median_factor: float = 1.5
    ratio_epsilon: float = 1e-9
    toxic_share_pct: int = 70

    # Dumping screen.
    samples_per_niche: int = 3
    min_dumping_samples: int = 2
    risky_dumping_pct: Decimal = Decimal("25.0")

    # Supplier discovery.
    supplier_months: int = 3
    min_supplier_contracts: int = 2

    # Notice monitoring.
    fresh_minutes: int = 35
    request_size: int = 5
    digest_shown: int = 10
    subject_chars: int = 70
    notice_link_prefix: str = "https://tenders.example/notice/"
    report_link: str = "reports/alerts"

    # Reports and the assistant.
    report_rows: int = 50
    min_report_contracts: int = 2
    preview_rows: int = 50
    context_messages: int = 20
    reply_max_chars: int = 4000

    # Contract collection.
    page_size: int = 100
    max_skip: int = 1000
    grid_regions: tuple[int, int] = (1, 99)
    grid_months: tuple[str, str] = ("2025-01-01", "2026-02-01")

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)

    @property
    def niche_since(self) -> datetime:
        return months_before(self.as_of, self.niche_months)

    @property
    def supplier_since(self) -> datetime:
        return months_before(self.as_of, self.supplier_months)


DEFAULT = Settings()

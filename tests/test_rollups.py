"""Market summaries against counting contracts in plain Python."""

from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from tenderscope.plans import stats
from tenderscope.plans.common import load
from tests.builders import money, table, ts
from tests.conftest import data_dir


def expected(contracts: list) -> dict[tuple, tuple]:
    rows = defaultdict(list)
    for c in contracts:
        if c.region_code is None or c.published_at is None:
            continue
        day = c.published_at.date().replace(day=1)
        spans = [("month", day), ("quarter", day.replace(month=(day.month - 1) // 3 * 3 + 1)), ("year", day.replace(month=1))]
        groups = {".".join(code.split(".")[:n]) for code in c.okpd2 if code for n in (1, 2, 3, 4)}
        for group in groups:
            for period, start in spans:
                for region in (c.region_code, None):
                    rows[group, region, period, start].append(c)
    return {
        key: (len(own), sum(p for c in own if (p := c.price) is not None) if any(c.price is not None for c in own) else None,
              len({inn for c in own for inn in c.suppliers if inn is not None}), len({c.customer for c in own} - {None}))
        for key, own in rows.items()
    }


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_roll_up(spark, sf):
    answer = expected(load(spark, data_dir(sf), "contracts").collect())
    found = {(r.product_group, r.region_code, r.period, r.period_start): r for r in stats.roll_up_markets(spark, data_dir(sf)).collect()}
    assert found.keys() == answer.keys()
    off = 0
    for key, (count, total, suppliers, customers) in answer.items():
        r = found[key]
        assert (r.contracts_count, r.total_sum) == (count, total)
        for estimate, exact in ((r.unique_suppliers, suppliers), (r.unique_customers, customers)):
            off += abs(estimate - exact) > (1 if exact < 20 else 0.05 * exact)
    assert off <= 0.01 * len(answer)


def test_a_refreshed_month_leaves_the_others_alone(spark, tmp_path):
    def contracts(name: str, price: int) -> str:
        rows = [{"reg_num": str(i), "region_code": 7, "okpd2": ["10.20"], "suppliers": ["1"], "price": money(price),
                 "published_at": ts(2025, month, 3)} for i, month in enumerate([1, 1, 2])]
        table(spark, "contracts", rows).write.parquet(str(tmp_path / name / "contracts.parquet"))
        return str(tmp_path / name)

    path = str(tmp_path / "summaries")
    stats.store_summaries(spark, contracts("old", 5), path)
    before = {f: f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}
    rows = stats.store_summaries(spark, contracts("new", 9), path, [date(2025, 2, 1)]).where("product_group = '10'").collect()
    assert {(r.period_month, int(r.total_sum)) for r in rows} == {(date(2025, 1, 1), 10), (date(2025, 2, 1), 9)}
    kept = {f for f in Path(path).rglob("*.parquet") if f in before}
    assert kept and all("2025-01" in str(f) and before[f] == f.stat().st_mtime_ns for f in kept)


def test_groups_that_are_only_stored_stay_out_of_the_fresh_statistics(spark, tmp_path):
    rows = [{"reg_num": str(i), "region_code": 7, "ktru": ["a"], "suppliers": ["1"], "price": money(5), "published_at": ts(2025, 1, 3)} for i in range(2)]
    table(spark, "contracts", rows).write.parquet(str(tmp_path / "contracts.parquet"))
    left = {"region_code": 1, "classifier_type": "ktru", "classifier_code": "old", "period_month": date(2025, 1, 1), "contracts_count": 9,
            "total_sum": money(10**12), "unique_suppliers": 1, "unique_customers": 1}
    table(spark, "contract_stats", [left]).write.parquet(str(tmp_path / "contract_stats.parquet"))
    assert [r.classifier_code for r in stats.refresh_market_stats(spark, str(tmp_path)).collect()] == ["a"]
    assert [r.code for r in stats.top_stats_report(spark, str(tmp_path)).collect()] == ["a"]

"""Backfill from an API that answers a hundred contracts a page and no offset above 1,000. All contracts are made up."""

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tenderscope.config import Settings
from tenderscope.plans import backfill
from tenderscope.sources.pages import fetch_ranges
from tests.builders import table, ts

S0 = Settings()


def crowded_month() -> list[dict]:
    """5,000 contracts of one region and month: 1,500 on one day at one price, 1,300 in one second, the rest spread."""
    rng = random.Random(3)
    first = datetime(2025, 3, 1, tzinfo=timezone.utc)
    times = [first + timedelta(days=9, seconds=rng.randrange(86_400)) for _ in range(1500)]
    times += [datetime(2025, 3, 20, 12, tzinfo=timezone.utc)] * 1300
    times += [first + timedelta(seconds=rng.randrange(31 * 86_400)) for _ in range(2200)]
    prices = ["50000.00"] * 1500 + [f"{rng.randrange(10_000, 200_001)}.00" for _ in range(3500)]
    rows = [(i, 7, time, price) for i, (time, price) in enumerate(zip(times, prices, strict=True))]
    rows += [(9000, 7, first, "10000.00"), (9001, 7, first, "200000.00"), (9002, 7, first, "9999.99"), (9003, 7, first, "200000.01"),
             (9004, 7, datetime(2025, 4, 1, tzinfo=timezone.utc), "50000.00"), (9005, 8, first, "50000.00")]
    return [{"reg_num": f"{i:019}", "region": region, "published_at": time.isoformat(), "price": price, "stage": "E"}
            for i, region, time, price in rows]


def client(records: list[dict], failures: dict | None = None):
    """A stand-in for the contract API over ``records``; ``failures`` maps a price to a status code."""
    def fetch(region, date_from, date_to, price_from, price_to, skip, size):
        if failures and price_from in failures:
            return failures[price_from], None
        found = [r for r in records if r["region"] == region and price_from <= Decimal(r["price"]) <= price_to
                 and date_from.timestamp() <= datetime.fromisoformat(r["published_at"]).timestamp() < date_to.timestamp()]
        return 200, json.dumps(found[skip : skip + size] if skip <= 1000 else [])
    return fetch


@pytest.fixture
def slices(spark, tmp_path):
    rows = [{"region_code": region, "month_start": ts(2025, 3, 1).date(), "month_end": ts(2025, 3, 31).date(), "current_skip": 0,
             "status": status, "records_collected": 0} for region, status in [(7, "pending"), (8, "done"), (9, "pending")]]
    table(spark, "collection_tasks", rows).write.parquet(str(tmp_path / "in/collection_tasks.parquet"))
    return str(tmp_path / "in")


def test_a_crowded_slice_is_collected_in_full(spark, slices, tmp_path):
    records = crowded_month()
    asked = []

    def ask(ranges):
        asked.append({tuple(row) for row in ranges.collect()})
        return fetch_ranges(ranges, client(records), S0, 4)

    found = backfill.run_backfill(spark, slices, str(tmp_path / "out"), ask)
    wanted = {r["reg_num"] for r in records[:5002]}
    rows = found["contracts"].select("reg_num").collect()
    assert len(rows) == len(wanted) and {row.reg_num for row in rows} == wanted
    assert sum(map(len, asked)) == len(set().union(*asked))
    status = {row.region_code: (row.status, row.current_skip) for row in found["collection_tasks"].collect()}
    assert status == {7: ("done", 1100), 8: ("done", 0), 9: ("done", 0)}

    # A second run over the result has nothing to ask.
    after = str(tmp_path / "after")
    for name, df in found.items():
        df.write.parquet(f"{after}/{name}.parquet")
    again = backfill.run_backfill(spark, after, str(tmp_path / "again"), ask)
    assert again["contracts"].count() == len(wanted)
    assert asked[-1] and len(asked) == len([x for x in asked if x])


def test_failures_are_repeated_and_what_cannot_be_cut_stays_open(spark, slices, tmp_path, monkeypatch):
    monkeypatch.setattr(backfill, "MOST_ROUNDS", 3)
    left = backfill.run_backfill(spark, slices, str(tmp_path / "out"), lambda r: fetch_ranges(r, client([], {Decimal("10000.00"): 429}), S0))
    assert {row.status for row in left["collection_tasks"].where("region_code <> 8").collect()} == {"pending"}
    assert left["contracts"].count() == 0
    one = spark.createDataFrame(
        [(7, ts(2025, 3, 1).date(), ts(2025, 3, 1), ts(2025, 3, 1) + timedelta(microseconds=1), Decimal("5.00"), price)
         for price in (Decimal("5.00"), Decimal("5.02"))],
        "region_code int, month_start date, date_from timestamp, date_to timestamp, price_from decimal(20,2), price_to decimal(20,2)")
    parts = backfill.split_ranges(one).collect()
    assert [(row.price_from, row.price_to) for row in parts] == [(Decimal(x), Decimal(x)) for x in ("5.00", "5.01", "5.02")]


def test_a_stopped_backfill_goes_on(spark, slices, tmp_path):
    records, out, calls = crowded_month(), str(tmp_path / "out"), []

    def stops(ranges):
        calls.append(ranges.count())
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return fetch_ranges(ranges, client(records), S0, 4)

    with pytest.raises(RuntimeError, match="stopped"):
        backfill.run_backfill(spark, slices, out, stops)
    found = backfill.run_backfill(spark, slices, out, stops)
    assert found["contracts"].count() == 5002
    assert calls[1] == calls[2] and calls[0] == 2

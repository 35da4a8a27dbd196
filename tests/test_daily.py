"""The daily load: stopped and repeated runs, and what a load shuffles."""

import re

import pytest

from tenderscope.plans import daily
from tenderscope.plans.common import load
from tenderscope.sources.history import ContractHistory
from tests.conftest import data_dir
from tests.test_plans import plan_of

SRC = data_dir("sf0.001")


def rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


@pytest.fixture
def history(spark, tmp_path):
    table = ContractHistory(f"history_{tmp_path.name}".replace("-", "_"), str(tmp_path / "history"), buckets=4)
    table.append(load(spark, SRC, "contracts"))
    yield table
    table.close(spark)


@pytest.mark.parametrize("stop", ["refresh_stats", "write_report"])
def test_a_stopped_run_can_be_repeated(spark, history, tmp_path, monkeypatch, stop):
    expected = rows(daily.collect_then_refresh_stats(spark, SRC))
    before = history.open(spark).count()
    with monkeypatch.context() as patched:
        def stopped(*_):
            raise RuntimeError("stopped")

        for module in (daily, daily.I, daily.S):
            if hasattr(module, stop):
                patched.setattr(module, stop, stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            daily.run_daily_load(spark, SRC, history, str(tmp_path / "run"))
    assert rows(daily.run_daily_load(spark, SRC, history, str(tmp_path / "run"))) == expected
    held = history.open(spark)
    added = spark.read.parquet(str(tmp_path / "run/contracts_added.parquet"))
    assert held.count() == held.select("reg_num").distinct().count() == before + added.count()
    assert added.count() > 0
    # The same pages on another day change nothing.
    assert rows(daily.run_daily_load(spark, SRC, history, str(tmp_path / "next"))) == expected
    assert spark.read.parquet(str(tmp_path / "next/contracts_added.parquet")).count() == 0
    assert history.open(spark).count() == held.count()


def test_the_history_is_found_again(spark, history):
    before = rows(history.open(spark))
    history.close(spark)
    assert rows(history.open(spark)) == before


def test_a_load_does_not_shuffle_the_history(spark, history):
    plan = plan_of(history.absent(load(spark, SRC, "contracts")))
    stored_side = plan[plan.index("LeftAnti") :].split("\n")
    scans = [i for i, line in enumerate(stored_side) if "FileScan" in line]
    exchanges = [i for i, line in enumerate(stored_side) if re.search(r"\bExchange\b", line)]
    assert len(scans) == 2 and len(exchanges) == 1
    assert exchanges[0] < scans[0], plan
    assert "Bucketed: true" in stored_side[scans[1]]

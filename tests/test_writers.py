"""The writing forms of the jobs: outputs land, reruns add nothing, reports replace."""

import json

from pyspark.sql import functions as F

from tenderscope.config import Settings
from tenderscope.plans import  monitor, niches, stats, suppliers
from tenderscope.plans.common import load
from tenderscope.sources.schemas import KEYS
from tests.conftest import data_dir

SRC = data_dir("sf0.01")


def test_niche_refresh_writes_table_counts_and_report(spark, tmp_path):
    out = str(tmp_path / "n")
    counts = niches.run_niche_refresh(spark, SRC, out)
    table = load(spark, out, "target_niches")
    expected = niches.niche_refresh_counts(spark, SRC).first()
    assert (counts["inserted"], counts["updated"]) == (expected.inserted, expected.updated)
    assert table.count() == load(spark, SRC, "target_niches").count() + counts["inserted"]
    report = spark.read.option("header", True).csv(f"{out}/niche_report")
    assert report.count() == min(50, table.where("status <> 'toxic'").count())
    # A second refresh over the written table inserts nothing and keeps statuses.
    again = str(tmp_path / "n2")
    load(spark, SRC, "contracts").write.parquet(f"{out}/contracts.parquet")
    counts2 = niches.run_niche_refresh(spark, out, again)
    assert counts2["inserted"] == 0
    before = {(r.region_code, r.ktru_code): r.status for r in table.collect()}
    after = {(r.region_code, r.ktru_code): r.status for r in load(spark, again, "target_niches").collect()}
    assert before == after


def test_stats_refresh_writes_and_reports(spark, tmp_path):
    out = str(tmp_path / "s")
    path = stats.run_stats_refresh(spark, SRC, out)
    table = load(spark, out, "contract_stats")
    keys = KEYS["contract_stats"]
    stored, computed = load(spark, SRC, "contract_stats"), stats.refresh_market_stats(spark, SRC)
    assert table.count() == stored.select(*keys).union(computed.select(*keys)).distinct().count() > computed.count()
    assert table.where(F.col("refreshed_at").isNull()).count() == 0
    assert spark.read.option("header", True).csv(path).count() == 50


def test_monitor_round_is_idempotent_per_run(spark, tmp_path):
    out = str(tmp_path / "m")
    s = Settings().with_(as_of=Settings().as_of.replace(day=31), fresh_minutes=7 * 24 * 60)
    first = monitor.run_monitor_round(spark, SRC, out, "run-1", s)
    again = monitor.run_monitor_round(spark, SRC, out, "run-1", s)
    assert first == again
    outbox = spark.read.parquet(f"{out}/outbox").collect()
    assert len(outbox) <= 1
    if outbox:
        assert outbox[0].alert_count == first["alerts"]
    log = load(spark, out, "alert_log")
    assert log.where(F.col("purchase_number").isNull()).count() == 0
    json.dumps(first)


def test_written_contracts_are_month_partitioned_and_pruned(spark, tmp_path):
    from tenderscope.sources.tables import write_table

    out = str(tmp_path / "c")
    write_table(load(spark, SRC, "contracts"), out, "contracts")
    stored = load(spark, out, "contracts")
    assert "published_month" in stored.columns
    plan = niches.recent_in_band_contracts(spark, out)._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "published_month" in partition_filters
    got = sorted(r.reg_num for r in niches.recent_in_band_contracts(spark, out).collect())
    want = sorted(r.reg_num for r in niches.recent_in_band_contracts(spark, SRC).collect())
    assert got == want
    assert sorted(niches.refresh_target_niches(spark, SRC).collect()) == sorted(
        niches.refresh_target_niches(spark, _with_niches(spark, out)).collect())


def _with_niches(spark, out):
    load(spark, SRC, "target_niches").write.mode("overwrite").parquet(f"{out}/target_niches.parquet")
    return out


def test_incremental_stats_refresh_equals_full(spark, tmp_path):
    from datetime import datetime, timezone

    from tenderscope.sources.tables import write_table

    contracts = load(spark, SRC, "contracts")
    cut = datetime(2025, 11, 1, tzinfo=timezone.utc)
    old = contracts.where(F.col("published_at") < cut).withColumn("created_at", F.lit(datetime(2025, 11, 2, tzinfo=timezone.utc)))
    new = contracts.where(~(F.col("published_at") < cut) | F.col("published_at").isNull())
    base = str(tmp_path / "base")
    write_table(old, base, "contracts")
    first = str(tmp_path / "first")
    stats.run_stats_refresh(spark, base, first, Settings().with_(as_of=datetime(2025, 11, 2, 1, tzinfo=timezone.utc)))
    grown = str(tmp_path / "grown")
    write_table(old.unionByName(new.withColumn("created_at", F.lit(Settings().as_of))), grown, "contracts")
    load(spark, first, "contract_stats").write.parquet(f"{grown}/contract_stats.parquet")
    inc, full = str(tmp_path / "inc"), str(tmp_path / "full")
    stats.run_stats_refresh(spark, grown, inc, incremental=True)
    stats.run_stats_refresh(spark, grown, full)
    cols = [c for c in load(spark, full, "contract_stats").columns if c != "refreshed_at"]
    a = sorted(load(spark, inc, "contract_stats").select(*cols).collect())
    b = sorted(load(spark, full, "contract_stats").select(*cols).collect())
    assert a == b and len(a) > 0


def test_writers_refuse_to_overwrite_their_input(spark):
    import pytest

    with pytest.raises(ValueError):
        niches.run_niche_refresh(spark, SRC, SRC + "/")

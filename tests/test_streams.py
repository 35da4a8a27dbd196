"""Streams equal their batch jobs whatever the micro-batch split, and survive restarts."""

import os
import time
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tenderscope.config import Settings
from tenderscope.operators import monitor as M
from tenderscope.plans import monitor
from tenderscope.plans.common import load
from tenderscope.streaming import notices
from tenderscope.streaming.changelog import ChangeLog
from tenderscope.streaming.feeds import batch_ids
from tests.builders import AS_OF, money, table
from tests.conftest import data_dir

SRC = data_dir("sf0.01")


def land_in_chunks(df, folder, order_col, chunks, backwards=False):
    """Write ``df`` as ``chunks`` files in time order or the reverse, one write per file."""
    ranked = df.withColumn("__bucket", F.ntile(chunks).over(Window.orderBy(order_col)))
    for b in sorted(range(1, chunks + 1), reverse=backwards):
        ranked.where(F.col("__bucket") == b).drop("__bucket").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def drop_commit(state, batch):
    """Forget that ``batch`` was committed, so a restart runs it again."""
    for name in (batch, f".{batch}.crc"):
        path = f"{state}/checkpoint/commits/{name}"
        if os.path.exists(path):
            os.remove(path)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    loc = str(tmp_path_factory.mktemp("landed"))
    for name in ["contracts", "collection_tasks", "target_niches", "active_purchases", "supplier_candidates",
                 "alert_log"]:
        load(spark, SRC, name).write.parquet(f"{loc}/{name}.parquet")
    land_in_chunks(load(spark, SRC, "contract_pages"), f"{loc}/contract_pages.parquet", "fetched_at", 4)
    land_in_chunks(load(spark, SRC, "notices"), f"{loc}/notices.parquet", "polled_at", 4)
    return loc


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_admission_stream_equals_batch(spark, landed, tmp_path):
    state = str(tmp_path / "adm")
    notices.admission_stream(spark, landed, state, files_per_batch=1)
    got = notices.admitted_notices(spark, landed, state)
    s = Settings()
    watch = M.watchlist(load(spark, landed, "target_niches"))
    batch = M.admit_notices(load(spark, landed, "active_purchases"),
                            M.match_notices(M.clean_notices(load(spark, landed, "notices"), s), watch), s)
    _same(got.select(*M.ACTIVE_COLS), batch.select(*M.ACTIVE_COLS))
    assert got.count() > 0


def test_monitor_alerts_once_across_batches_and_replay(spark, tmp_path):
    loc = str(tmp_path / "tables")
    niches = table(spark, "target_niches", [{"region_code": 5, "ktru_code": "K", "status": "verified"}])
    niches.write.parquet(f"{loc}/target_niches.parquet")
    table(spark, "supplier_candidates", [{"inn": "i", "ktru_code": "K", "contracts_count": 3,
                                          "total_volume": money(1000)}]).write.parquet(f"{loc}/supplier_candidates.parquet")
    table(spark, "active_purchases", []).write.parquet(f"{loc}/active_purchases.parquet")
    table(spark, "alert_log", []).write.parquet(f"{loc}/alert_log.parquet")
    feed = f"{loc}/notices.parquet"
    for k in range(2):
        polled = AS_OF + timedelta(minutes=30 * k)
        table(spark, "notices", [{"polled_at": polled, "purchase_number": "N1", "region": "5", "ktru": ["K"],
                                  "max_price": 50000.0, "collecting_finished_at": AS_OF + timedelta(days=5),
                                  "published_at": AS_OF}]).coalesce(1).write.mode("append").parquet(feed)
        time.sleep(0.05)
    state = str(tmp_path / "mon")
    notices.monitor_stream(spark, loc, state, files_per_batch=1)
    drop_commit(state, "1")  # replay the second poll
    notices.monitor_stream(spark, loc, state, files_per_batch=1)
    rows = spark.read.parquet(f"{state}/alert_rows").collect()
    assert [r.purchase_number for r in rows] == ["N1"]
    digests = spark.read.parquet(f"{state}/outbox").collect()
    assert len(digests) == 1 and digests[0].alert_count == 1
    final = notices.tracked_notices(spark, state).collect()
    assert [(r.purchase_number, r.status) for r in final] == [("N1", "alerted")]


def _tables(spark, loc, niches, polls):
    """Stored tables with the given markets, and one landed file for each poll of a notice."""
    table(spark, "target_niches", niches).write.parquet(f"{loc}/target_niches.parquet")
    for name in ("supplier_candidates", "active_purchases", "alert_log"):
        table(spark, name, []).write.parquet(f"{loc}/{name}.parquet")
    for k in polls:
        table(spark, "notices", [{"polled_at": AS_OF + timedelta(minutes=30 * k), "purchase_number": f"N{k}",
                                  "region": "5", "ktru": ["K"], "max_price": 50000.0,
                                  "collecting_finished_at": AS_OF + timedelta(days=5), "published_at": AS_OF,
                                  }]).coalesce(1).write.mode("append").parquet(f"{loc}/notices.parquet")


def test_streams_without_a_match_give_no_rows(spark, tmp_path):
    loc = str(tmp_path / "tables")
    _tables(spark, loc, [], [0])
    assert notices.stream_notice_admission(spark, loc).count() == 0
    assert notices.monitor_notices_stream(spark, loc).count() == 0
    assert monitor.run_monitor_round(spark, loc, str(tmp_path / "out"), "r1") == {"alerts": 0}


def test_a_market_verified_between_polls_is_watched(spark, tmp_path):
    loc, state = str(tmp_path / "tables"), str(tmp_path / "state")
    _tables(spark, loc, [], [0])
    notices.monitor_stream(spark, loc, state)
    table(spark, "target_niches", [{"region_code": 5, "ktru_code": "K", "status": "verified"}]).write.mode(
        "append").parquet(f"{loc}/target_niches.parquet")
    table(spark, "notices", [{"polled_at": AS_OF + timedelta(minutes=30), "purchase_number": "N1", "region": "5",
                              "ktru": ["K"], "max_price": 50000.0, "published_at": AS_OF,
                              "collecting_finished_at": AS_OF + timedelta(days=5)}]).coalesce(1).write.mode(
        "append").parquet(f"{loc}/notices.parquet")
    notices.monitor_stream(spark, loc, state)
    assert [r.purchase_number for r in spark.read.parquet(f"{state}/alert_rows").collect()] == ["N1"]


def test_an_empty_state_is_the_latest_one(spark, tmp_path):
    from tenderscope.streaming.feeds import latest_before, write_batch

    state, rows = str(tmp_path / "state"), spark.createDataFrame([(1,)], "id int")
    assert latest_before(spark, state, 0, rows.schema) is None
    write_batch(rows, state, 2)
    write_batch(rows.limit(0), state, 10)
    assert latest_before(spark, state, 10, rows.schema).count() == 1
    assert latest_before(spark, state, 11, rows.schema).count() == 0
    assert latest_before(spark, state, 2, rows.schema) is None


def test_a_round_stores_only_the_notices_that_it_changes(spark, tmp_path):
    loc, state = str(tmp_path / "tables"), str(tmp_path / "state")
    _tables(spark, loc, [{"region_code": 5, "ktru_code": "K", "status": "verified"}], [0, 1, 2])
    stored = [{"purchase_number": n, "region_code": 5, "first_seen_at": AS_OF - timedelta(days=9), "status": "alerted",
               "collecting_end": end} for n, end in [("old", AS_OF + timedelta(minutes=10)), ("N2", None), ("kept", None)]]
    table(spark, "active_purchases", stored).write.mode("append").parquet(f"{loc}/active_purchases.parquet")
    notices.monitor_stream(spark, loc, state, files_per_batch=1)
    changes = spark.read.parquet(f"{state}/active_purchases/changes").collect()
    # The third poll repeats a tracked notice: no news, no row.
    assert sorted((r.batch_id, r.purchase_number, r.removed) for r in changes) == [
        (0, "N0", False), (1, "N1", False), (1, "old", True)]
    assert sorted(r.purchase_number for r in notices.tracked_notices(spark, state).collect()) == ["N0", "N1", "N2", "kept"]
    log = notices.monitor_alert_log(spark, loc, state, Settings(as_of=AS_OF))
    assert sorted(r.purchase_number for r in log.collect()) == ["N0", "N1"]
    assert notices.monitor_alert_log(spark, loc, state, Settings(as_of=AS_OF + timedelta(days=6))).count() == 0


def test_changes_fold_into_snapshots(spark, tmp_path):
    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "id string, n int")

    def state(batch=None):
        return sorted(tuple(r) for r in log.before(batch).collect())

    none = rows(("x", 0)).limit(0)
    log = ChangeLog(spark, str(tmp_path / "log"), none.schema, "id", compact_every=2)
    log.start(rows(("a", 1), ("b", 1)))
    log.write(rows(("a", 2), ("c", 2)), rows(("b", 1)), 0)
    log.write(rows(("b", 3)), rows(("b", 1), ("c", 2)), 1)  # b goes and comes back
    assert state() == [("a", 2), ("b", 3)]
    log.write(none, rows(("a", 2), ("b", 3)), 2)
    assert state() == [] and state(2) == [("a", 2), ("b", 3)] and state(1) == [("a", 2), ("c", 2)]
    log.start(rows(("z", 9)))  # a restart keeps the first snapshot
    log.write(rows(("a", 5)), none, 1)  # a replay replaces its changes and its snapshot
    assert state(2) == [("a", 5), ("c", 2)] and state(0) == [("a", 1), ("b", 1)]
    assert sorted(batch_ids(spark, log.snapshots)) == [-1, 1]

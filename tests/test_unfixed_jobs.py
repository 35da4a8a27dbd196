"""Jobs without a SQL statement, checked against brute-force versions and invariants."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from tenderscope.plans import assistant, monitor, qualification
from tenderscope.plans.common import load
from tests.compare import duck
from tests.conftest import data_dir

LOC = data_dir("sf0.01")


def _num(v):
    return float(v) if isinstance(v, (int, float, Decimal)) and not isinstance(v, bool) else v


def test_preview_matches_the_first_rows(spark):
    out = assistant.preview_result_json(spark, LOC).first()
    con = duck(LOC)
    rows = con.sql("SELECT DISTINCT * FROM target_niches ORDER BY region_code, ktru_code").fetchall()
    cols = [c for c in con.sql("SELECT * FROM target_niches LIMIT 0").columns]
    preview = json.loads(out.preview)
    assert out.row_count == len(rows) and len(preview) == min(50, len(rows))
    for got, want in zip(preview, rows):
        assert list(got) == cols
        for c, v in zip(cols, want):
            if c == "refreshed_at":
                continue
            assert _num(got[c]) == _num(v), (c, got[c], v)


def test_sql_answer_counts_and_previews_the_whole_result(spark):
    out = assistant.answer_sql_question(spark, LOC).first()
    con = duck(LOC)
    sql = assistant.DEFAULT_QUESTION.replace("FROM target_niches n", "FROM (SELECT DISTINCT * FROM target_niches) n") \
        .replace("JOIN supplier_candidates c", "JOIN (SELECT DISTINCT * FROM supplier_candidates) c")
    rows = con.sql(sql).fetchall()
    preview = json.loads(out.preview)
    assert out.row_count == len(rows)
    expected = rows[:50]  # largest markets first, as the question orders them
    assert [(p["region_code"], p["ktru_code"], p["candidates"]) for p in preview] == [
        (r[0], r[1], r[5]) for r in expected]


def test_weekly_replay_keeps_sticky_statuses(spark):
    final = qualification.qualify_niches_weekly(spark, LOC)
    stored = load(spark, LOC, "target_niches")
    keys = ["region_code", "ktru_code"]
    assert final.count() == final.select(*keys).distinct().count()
    assert stored.join(final, keys, "left_anti").count() == 0
    was_toxic = stored.where("status = 'toxic'").select(*keys)
    assert final.join(was_toxic, keys, "left_semi").where("status <> 'toxic'").count() == 0
    assert final.where(~F.col("status").isin("pending", "verified", "toxic", "risky")).count() == 0
    verified = final.where("status = 'verified'")
    assert verified.where(F.col("avg_dumping").isNull()).join(stored.where("status = 'verified'").select(*keys),
                                                                keys, "left_anti").count() == 0


def test_catch_up_round_alerts_each_number_once(spark):
    rows = monitor.alert_new_notices(spark, LOC)
    assert rows.count() == rows.select("purchase_number").distinct().count()
    assert rows.where(F.col("link").isNull() | F.col("date").isNull()).count() == 0
    matched = monitor.match_notices(spark, LOC).select("purchase_number")
    tracked = load(spark, LOC, "active_purchases").select("purchase_number")
    assert rows.select("purchase_number").join(matched.union(tracked), "purchase_number", "left_anti").count() == 0

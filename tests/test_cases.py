"""Hand-computed cases for the operators, including boundary and odd rows."""

import json
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tenderscope.config import Settings
from tenderscope.operators import assistant as Q
from tenderscope.operators import dumping as D
from tenderscope.operators import keyed as K
from tenderscope.operators import monitor as M
from tenderscope.operators import niches as N
from tenderscope.operators import stats as S
from tenderscope.operators import suppliers as P
from tests.builders import AS_OF, money, table, ts

S0 = Settings()


def contract(k, price, region=1, ktru=("A",), suppliers=("s1",), when=None, **kw):
    return {"reg_num": f"{k:019d}", "price": money(price) if price is not None else None, "region_code": region,
            "ktru": list(ktru), "suppliers": list(suppliers), "published_at": when or ts(2025, 6, 1),
            "purchase_number": kw.pop("purchase_number", f"P{k}"), "customer": kw.pop("customer", f"c{k % 3}"), **kw}


def pages(spark, rows):
    return table(spark, "contract_pages", [
        {"region_code": r[0], "month_start": date(2025, 1, 1), "skip": r[1],
         "status_code": r[2], "body": r[3], "fetched_at": r[4] if len(r) > 4 else ts(2025, 2, 1)} for r in rows
    ])


def record(reg, **fields):
    import json
    return json.dumps({"reg_num": reg, **fields})


def test_upsert_overwrites_with_null_and_counts(spark):
    stored = spark.createDataFrame([(1, Decimal("5.00")), (2, Decimal("1.00"))], "k int, sd decimal(20,2)")
    incoming = spark.createDataFrame([(1, None), (3, Decimal("2.00"))], "k int, sd decimal(20,2)")
    merged = {r.k: r.sd for r in K.upsert(stored, incoming, ["k"], ["sd"]).collect()}
    assert merged == {1: None, 2: Decimal("1.00"), 3: Decimal("2.00")}
    counts = K.change_counts(stored, incoming, ["k"]).first()
    assert (counts.inserted, counts.updated) == (1, 1)


def test_fan_out_statistics(spark):
    c = table(spark, "contracts", [
        contract(1, 100, suppliers=("a", "b")), contract(2, 400, suppliers=("a",)), contract(3, 900, suppliers=()),
    ])
    r = S.classifier_stats(c, "ktru").first()
    assert (r.contracts_count, r.unique_suppliers, r.total_sum, r.avg_price, r.stddev_price) == (
        2, 2, Decimal("600.00"), Decimal("200.00"), Decimal("173.21"))
    p = S.per_contract_stats(c, "ktru").first()
    assert (p.total_sum, p.avg_price, p.stddev_price, p.contracts_count, p.unique_suppliers) == (
        Decimal("500.00"), Decimal("250.00"), Decimal("212.13"), 2, 2)


def test_mean_is_rounded_once(spark):
    rows = [contract(i, "0.01") for i in range(10000)] + [contract(20000 + i, "0.00") for i in range(10001)]
    c = table(spark, "contracts", rows)
    r = S.classifier_stats(c, "ktru").first()
    assert r.avg_price == Decimal("0.00")


def test_top_report_numeric_and_text_order(spark):
    stats = spark.createDataFrame(
        [(1, "ktru", "A", date(2025, 1, 1), 2, Decimal(v), None, None, 1, 1, AS_OF)
         for v in ("99000.00", "1000000.00")],
        table(spark, "contract_stats", []).schema,
    )
    numeric = [r.total_sum for r in S.top_stats_report(stats, S0).orderBy("rank").collect()]
    assert numeric == [Decimal("1000000.00"), Decimal("99000.00")]
    text = [r.total_sum for r in S.top_stats_report(stats, S0, text_order=True).orderBy("rank").collect()]
    assert text == [Decimal("99000.00"), Decimal("1000000.00")]


def test_band_is_inclusive(spark):
    c = table(spark, "contracts", [contract(i, p) for i, p in enumerate(["9999.99", "10000", "200000", "200000.01"])]
              + [contract(9, None), contract(10, 50000, when=None) | {"published_at": None}])
    got = sorted(r.price for r in N.recent_in_band(c, S0).collect())
    assert got == [Decimal("10000.00"), Decimal("200000.00")]


def _market(k0, region, contracts_n, suppliers_n, code="A"):
    return [contract(k0 + i, 50000, region=region, ktru=(code,), suppliers=(f"s{region}-{i % suppliers_n}",))
            for i in range(contracts_n)]


def test_niche_selection_example(spark):
    rows = _market(0, 1, 10, 2) + _market(100, 2, 6, 3) + _market(200, 3, 5, 5) + _market(300, 4, 4, 1)
    c = table(spark, "contracts", rows)
    comp = N.niche_competition(c, S0)
    assert sorted(r.region_code for r in comp.collect()) == [1, 2, 3]
    med = N.code_medians(comp, S0).first()
    assert med.median_ratio == 2.0
    picked = N.select_niches(comp, N.code_medians(comp, S0), S0).collect()
    assert [(r.region_code, r.competition_ratio, r.median_ratio) for r in picked] == [(1, Decimal("5.00"), Decimal("2.00"))]


def test_two_regions_give_no_median(spark):
    c = table(spark, "contracts", _market(0, 1, 10, 2) + _market(100, 2, 6, 3))
    assert N.selected_niches(c, S0).count() == 0


def test_exact_tie_is_no_niche(spark):
    c = table(spark, "contracts", _market(0, 1, 9, 5) + _market(100, 2, 6, 5) + _market(200, 3, 5, 5))
    assert N.selected_niches(c, S0).count() == 0


def test_sticky_status_and_toxic_flag(spark):
    # Region 1: 10 contracts, supplier s1 wins 8 -> toxic even though stored as verified.
    rows = [contract(i, 50000, region=1, suppliers=("s1",) if i < 8 else ("s2",)) for i in range(10)]
    # Region 2: 7 of 10 -> stays. Region 3: 5 to 5 tie -> lower tax id.
    rows += [contract(100 + i, 50000, region=2, suppliers=("s1",) if i < 7 else ("s9",)) for i in range(10)]
    rows += [contract(200 + i, 50000, region=3, suppliers=("s7",) if i < 5 else ("s3",)) for i in range(10)]
    c = table(spark, "contracts", rows)
    niches = table(spark, "target_niches", [
        {"region_code": 1, "ktru_code": "A", "status": "verified"},
        {"region_code": 2, "ktru_code": "A", "status": "pending"},
        {"region_code": 3, "ktru_code": "A", "status": "risky"},
        {"region_code": 4, "ktru_code": "A", "status": "verified"},
    ])
    winners = N.top_winners(N.supplier_shares(niches, c, S0))
    out = {r.region_code: r for r in N.flag_toxic(niches, winners, S0).collect()}
    assert out[1].status == "toxic" and out[1].winner_concentration == Decimal("80.0")
    assert out[2].status == "pending" and out[2].winner_concentration == Decimal("70.0")
    assert out[3].winner_inn == "s3" and out[3].status == "risky"
    assert out[4].status == "verified" and out[4].winner_inn is None
    table2, _ = N.refresh_niches(niches, c, S0)
    assert {r.region_code for r in table2.collect()} == {1, 2, 3, 4}
    shares = N.supplier_shares(niches, c, S0).groupBy("region_code").agg(F.sum("share").alias("t")).collect()
    assert all(abs(r.t - 100) < 1e-9 for r in shares)


def test_sampling_skips_checked_then_ranks(spark):
    rows = [contract(i, 50000, when=ts(2025, 6, 1 + i)) for i in range(5)]
    c = table(spark, "contracts", rows)
    niches = table(spark, "target_niches", [{"region_code": 1, "ktru_code": "A"}])
    checks = table(spark, "dumping_checks", [{"purchase_number": "P4", "region_code": 1, "ktru_code": "Z",
                                              "checked_at": AS_OF}])
    got = [(r.rank, r.purchase_number) for r in D.sample_unchecked(niches, c, checks, S0).orderBy("rank").collect()]
    assert got == [(1, "P3"), (2, "P2"), (3, "P1")]


def test_dumping_percent_rounding(spark):
    priced = spark.createDataFrame(
        [(1, "A", 1, "p1", Decimal("75000.00"), 100000.0), (1, "A", 2, "p2", Decimal("85000.00"), 80000.0),
         (1, "A", 3, "p3", Decimal("50000.00"), 0.0), (1, "A", 4, "p4", Decimal("10.00"), 1e-9)],
        "region_code int, ktru_code string, rank int, purchase_number string, contract_price decimal(20,2), max_price double",
    )
    got = {r.purchase_number: r.dumping_pct for r in D.dumping_percent(priced).collect()}
    assert got["p1"] == Decimal("25.0") and got["p2"] == Decimal("-6.2") and got["p3"] == Decimal("0.0")
    assert got["p4"] is None


def test_mean_dumping_and_risky_flag(spark):
    checks = table(spark, "dumping_checks", [
        {"purchase_number": "a", "region_code": 1, "ktru_code": "A", "max_price": money(1), "dumping_pct": Decimal("25.0")},
        {"purchase_number": "b", "region_code": 1, "ktru_code": "A", "max_price": money(1), "dumping_pct": Decimal("25.0")},
        {"purchase_number": "c", "region_code": 2, "ktru_code": "A", "max_price": money(1), "dumping_pct": Decimal("25.0")},
        {"purchase_number": "d", "region_code": 2, "ktru_code": "A", "max_price": money(1), "dumping_pct": Decimal("25.1")},
        {"purchase_number": "e", "region_code": 3, "ktru_code": "A", "max_price": money(1), "dumping_pct": Decimal("40.0")},
        {"purchase_number": "f", "region_code": 3, "ktru_code": "A", "max_price": money(0), "dumping_pct": Decimal("0.0")},
    ])
    means = {r.region_code: r.avg_dumping for r in D.niche_dumping(checks, S0).collect()}
    assert means == {1: Decimal("25.0"), 2: Decimal("25.1")}
    niches = table(spark, "target_niches", [{"region_code": r, "ktru_code": "A"} for r in (1, 2, 3)])
    _, updated = D.flag_risky(niches, D.niche_dumping(checks, S0), S0)
    assert {r.region_code: r.status for r in updated.collect()} == {1: "pending", 2: "risky"}


def test_supplier_stats_credit_co_suppliers(spark):
    c = table(spark, "contracts", [
        contract(1, 10000, region=1, suppliers=("A",), when=ts(2026, 1, 5)),
        contract(2, 20000, region=2, suppliers=("A", "B"), when=ts(2026, 1, 6)),
    ])
    codes = spark.createDataFrame([("A",)], "ktru_code string")
    got = [(r.inn, r.contracts_count, r.total_volume, r.regions_count) for r in P.supplier_stats(c, codes, S0).collect()]
    assert got == [("A", 2, Decimal("30000.00"), 2)]


def test_expiry_keeps_deadline_at_or_unknown(spark):
    active = table(spark, "active_purchases", [
        {"purchase_number": "a", "collecting_end": AS_OF - timedelta(seconds=1)},
        {"purchase_number": "b", "collecting_end": AS_OF},
        {"purchase_number": "c", "collecting_end": None},
    ])
    kept, expired = M.expire_notices(active, S0)
    assert [r.purchase_number for r in expired.collect()] == ["a"]
    assert kept.count() == 2


def test_requests_group_codes_by_five(spark):
    watch = spark.createDataFrame([(1 + i % 3, f"K{i:02d}") for i in range(12)], "region_code int, ktru_code string")
    reqs = M.watchlist_requests(watch, S0).orderBy("request_no").collect()
    assert [len(r.codes) for r in reqs] == [5, 5, 2]
    assert all(r.regions == [1, 2, 3] for r in reqs)
    assert M.watchlist_requests(watch.limit(0), S0).count() == 0


def test_match_rules(spark):
    watch = spark.createDataFrame([(1, "X"), (2, "Y")], "region_code int, ktru_code string")
    notices = table(spark, "notices", [
        {"polled_at": AS_OF, "purchase_number": n, "region": reg, "ktru": k, "max_price": 50000.0,
         "collecting_finished_at": AS_OF + timedelta(days=3), "request_codes": ["R1", "R2"], "published_at": AS_OF}
        for n, reg, k in [("n1", "1", ["X", "Z"]), ("n2", "1", ["Y"]), ("n3", " 01", []), ("n4", "3", []),
                          ("n5", "н/д", [])]
    ])
    got = {r.purchase_number: r.ktru_codes for r in M.match_notices(M.clean_notices(notices, S0), watch).collect()}
    assert got == {"n1": ["X", "Z"], "n3": ["R1", "R2"]}


def test_best_supplier_freshness_and_volume(spark):
    active = table(spark, "active_purchases", [
        {"purchase_number": "a", "ktru_codes": ["K"], "first_seen_at": AS_OF - timedelta(minutes=34)},
        {"purchase_number": "b", "ktru_codes": ["K"], "first_seen_at": AS_OF - timedelta(minutes=35)},
        {"purchase_number": "c", "ktru_codes": ["Q"], "first_seen_at": AS_OF},
    ])
    cands = table(spark, "supplier_candidates", [
        {"inn": "i2", "ktru_code": "K", "contracts_count": 4, "total_volume": money(2500)},
        {"inn": "i1", "ktru_code": "K", "contracts_count": 4, "total_volume": money(9000)},
    ])
    got = {r.purchase_number: (r.supplier_inn, r.total_volume_k) for r in M.best_supplier(active, cands, S0).collect()}
    assert got == {"a": ("i1", 9), "c": (None, None)}
    cands2 = table(spark, "supplier_candidates", [{"inn": "i", "ktru_code": "K", "contracts_count": 1,
                                                    "total_volume": money(2500)}])
    assert M.best_supplier(active, cands2, S0).where("purchase_number = 'a'").first().total_volume_k == 3


def _alerts(spark, n):
    rows = [(f"N{i:03d}", 1, money(50000.4), None if i == 0 else f"subject {i}", AS_OF, None, None, None, None, None)
            for i in range(n)]
    return spark.createDataFrame(rows, "purchase_number string, region_code int, max_price decimal(20,2), "
                                 "subject string, collecting_end timestamp, customer_inn string, supplier_inn string, "
                                 "contracts_count bigint, total_volume_k bigint, regions_count bigint")


def test_digest_and_log_rows(spark):
    d = M.alert_digest(_alerts(spark, 12), S0).collect()
    assert len(d) == 1
    r = d[0]
    assert (r.alert_count, r.shown, r.more) == (12, 10, 2)
    assert r.shown_numbers == [f"N{i:03d}" for i in range(10)]
    assert "12" in r.digest and "2 more" in r.digest and "N011" not in r.digest
    rows = M.alert_rows(_alerts(spark, 12), S0).collect()
    assert len(rows) == 12 and rows[0].date == "2026-03-01T00:00:00.000Z"
    assert M.alert_digest(_alerts(spark, 0), S0).count() == 0


def test_mark_alerted_changes_only_new_alerted_rows(spark):
    active = table(spark, "active_purchases", [
        {"purchase_number": "a", "status": "new"}, {"purchase_number": "b", "status": "bid"},
        {"purchase_number": "c", "status": "new"},
    ])
    alerts = spark.createDataFrame([("a",), ("b",)], "purchase_number string")
    table2, changed = M.mark_alerted(active, alerts)
    assert [r.purchase_number for r in changed.collect()] == ["a"]
    assert {r.purchase_number: r.status for r in table2.collect()} == {"a": "alerted", "b": "bid", "c": "new"}


def test_sql_tool_rejects_dml_and_previews(spark):
    import pytest
    from pyspark.errors import ParseException

    df = spark.range(60).withColumnRenamed("id", "n")
    with pytest.raises(ParseException):
        Q.run_select(spark, "INSERT INTO t VALUES (1)", {"t": df}).collect()
    res = Q.run_select(spark, "SELECT n, CASE WHEN n = 0 THEN NULL ELSE n END AS m FROM t", {"t": df})
    out = Q.preview_json(res, ["n"], 50).first()
    import json
    rows = json.loads(out.preview)
    assert out.row_count == 60 and len(rows) == 50 and rows[0] == {"n": 0, "m": None}


def test_reply_cut_at_limit(spark):
    import json
    # Made-up assistant replies for the test.
    msgs = spark.createDataFrame([
        ("tg_1", 1, json.dumps({"type": "ai", "content": "x" * 4000})),
        ("tg_1", 2, json.dumps({"type": "ai", "content": "y" * 4001})),
        ("web_1", 3, json.dumps({"type": "ai", "content": "z" * 5000})),
        ("tg_1", 4, json.dumps({"type": "human", "content": "hi"})),
        ("tg_1", 5, json.dumps({"type": "ai", "content": ""})),
    ], "session_id string, seq long, message string")
    got = {r.seq: r for r in Q.route_replies(msgs, S0).collect()}
    assert len(got[1].text) == 4000 and got[2].text == "y" * 3997 + "..." and len(got[3].text) == 5000
    assert got[3].chat_id is None and got[1].chat_id == "1" and 4 not in got and got[5].text


def test_memory_window(spark):
    msgs = spark.createDataFrame([("s", i, f"m{i}") for i in range(30)] + [("t", 1, "only")],
                                 "session_id string, seq long, message string")
    got = {r.session_id: r for r in Q.session_context(msgs, 20).collect()}
    assert got["s"].message_count == 20 and got["s"].messages[0] == "m10" and got["s"].last_seq == 29
    assert got["t"].messages == ["only"]


def test_chat_update_normalisation(spark):
    # Made-up messenger updates for the test, one cut off mid-way.
    ups = spark.createDataFrame([
        (1, '{"message": {"chat": {"id": 42}, "text": "hello"}}'),
        (2, '{"message": {"chat": {"id": 42}}}'),
        (3, '{"edited_message": {"chat": {"id": 7}, "text": "x"}}'),
        (4, '{"message": {"chat": {"id": 4'),
    ], "update_id long, body string").withColumn("received_at", F.lit(AS_OF))
    got = {r.update_id: (r.chat_id, r.session_id, r.text) for r in Q.normalize_updates(ups).collect()}
    assert got == {1: ("42", "tg_42", "hello"), 2: ("42", "tg_42", ""), 3: ("unknown", "tg_unknown", ""),
                   4: ("unknown", "tg_unknown", "")}


def test_lookups_and_labels(spark):
    c = table(spark, "contracts", [contract(1, 1, ktru=("A", "B", "A"), suppliers=("007",)),
                                   contract(2, 1, ktru=("A",), suppliers=("7",), stage="ec"),
                                   contract(3, 1, ktru=(" A",), stage="IN")])
    assert [r.reg_num[-1] for r in Q.contracts_with_code(c, "A").orderBy("reg_num").collect()] == ["1", "2"]
    assert [r.reg_num[-1] for r in Q.contracts_with_all_codes(c, ["B", "A", "A"]).collect()] == ["1"]
    assert [r.reg_num[-1] for r in Q.contracts_of_supplier(c, "007").collect()] == ["1"]
    labels = {r.reg_num[-1]: r.stage_label for r in Q.label_stages(c).collect()}
    assert labels == {"1": "in progress", "2": None, "3": "invalid"}


def test_max_price_lookup_rules(spark):
    det = spark.createDataFrame([
        ("p1", 200, '{"maxPrice": 0, "max_price": "120.5"}', ts(2026, 1, 1)),
        ("p1", 200, '{"maxPrice": 99}', ts(2025, 1, 1)),
        ("p2", 404, '{"maxPrice": 5}', ts(2026, 1, 1)),
        ("p3", 200, '{"max_price": "x"}', ts(2026, 1, 1)),
        ("p4", 500, None, ts(2026, 1, 1)),
        ("p4", 200, '{"maxPrice": 7}', ts(2025, 1, 1)),
        ("p4", 200, "oops", ts(2027, 1, 1)),
    ], "purchase_number string, status_code int, body string, fetched_at timestamp")
    got = {r.purchase_number: (r.max_price, r.found) for r in D.purchase_max_prices(det).collect()}
    assert got == {"p1": (120.5, True), "p2": (0.0, False), "p3": (0.0, True), "p4": (7.0, True)}


def test_niche_report_text_order(spark):
    niches = table(spark, "target_niches", [
        {"region_code": 1, "ktru_code": "A", "competition_ratio": Decimal("9.50")},
        {"region_code": 2, "ktru_code": "A", "competition_ratio": Decimal("10.00")},
        {"region_code": 3, "ktru_code": "A", "competition_ratio": Decimal("99.00"), "status": "toxic"},
    ])
    assert [r.region_code for r in N.niche_report(niches, S0).orderBy("rank").collect()] == [2, 1]
    assert [r.region_code for r in N.niche_report(niches, S0, text_order=True).orderBy("rank").collect()] == [1, 2]


def test_analyst_query_keeps_its_order_and_names(spark):
    from tenderscope.operators import assistant as A

    spark.createDataFrame([(9,)], "n int").createOrReplaceTempView("markets")
    markets = spark.createDataFrame([(i, i % 7) for i in range(60)], "n int, size int")
    result = A.run_select(spark, "SELECT n, size, n FROM markets ORDER BY size DESC, n -- largest first", {"markets": markets})
    out = A.preview_json(result, [], 50).first()
    expected = sorted(((i, i % 7) for i in range(60)), key=lambda r: (-r[1], r[0]))[:50]
    assert out.row_count == 60
    assert [(r["n"], r["size"], r["n_3"]) for r in json.loads(out.preview)] == [(n, size, n) for n, size in expected]
    assert [r.n for r in spark.table("markets").collect()] == [9]
    spark.catalog.dropTempView("markets")


def test_a_round_alerts_on_everything_it_admits(spark):
    from tenderscope.plans.monitor import monitor_round

    polls = [AS_OF - timedelta(days=d) for d in (0, 3, 12, 29)]
    notices = table(spark, "notices", [
        {"polled_at": at, "purchase_number": f"N{i}", "region": "5", "ktru": ["K"], "max_price": 50000.0,
         "collecting_finished_at": AS_OF + timedelta(days=5), "published_at": at} for i, at in enumerate(polls)
    ])
    niches = table(spark, "target_niches", [{"region_code": 5, "ktru_code": "K", "status": "verified"}])
    out = monitor_round(table(spark, "active_purchases", []), table(spark, "alert_log", []), niches,
                        table(spark, "supplier_candidates", []), notices, S0)
    assert sorted(r.purchase_number for r in out["alert_rows"].collect()) == ["N0", "N1", "N2", "N3"]
    assert {r.status for r in out["active_purchases"].collect()} == {"alerted"}


def test_repeat_dumpers_need_two_deep_cuts(spark):
    contracts = table(spark, "contracts", [
        contract(1, 50, ktru=("A", "A"), suppliers=("d", "d", "x")),
        contract(2, 50, ktru=("B",), suppliers=("d",)),
        contract(3, 50, ktru=("B",), suppliers=("once",)),
        contract(4, 75, ktru=("A", None), suppliers=("d",)),
        contract(5, 99, ktru=("A",), suppliers=()),
        contract(6, 50, ktru=("A",), suppliers=("d",)),
    ])
    prices = spark.createDataFrame([(f"P{k}", 100.0 if k < 6 else 0.0) for k in range(1, 7)], "purchase_number string, max_price double")
    found = {r.ktru_code: tuple(r)[1:] for r in D.repeat_dumpers(contracts, prices, S0).collect()}
    assert found == {"A": (3, 1, 1, 100 / 3), "B": (2, 1, 1, 50.0)}


def test_win_history_counts_co_suppliers_and_known_cuts(spark):
    contracts = table(spark, "contracts", [
        contract(1, 50, ktru=("A", "A"), suppliers=("x", "x", "y")),
        contract(2, 110, ktru=("A", None), suppliers=("x", None)),
        contract(3, 50, ktru=("A",), suppliers=()),
        contract(4, 70, ktru=("A",), suppliers=("y",)),
    ])
    prices = spark.createDataFrame([("P1", 100.0), ("P2", 100.0), ("P4", 0.0)], "purchase_number string, max_price double")
    got = {r.inn: (r.wins, round(r.win_rate, 3), r.priced_wins, r.avg_discount)
           for r in D.win_history(contracts, prices).collect()}
    assert got == {"x": (2, 66.667, 2, 20.0), "y": (2, 66.667, 1, 50.0)}

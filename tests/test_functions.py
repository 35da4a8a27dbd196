"""Column helpers against plain-Python versions of the same rules, on generated values."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenderscope.functions.numeric import div_half_away, div_half_up, js_round_tenths_pct, to_decimal_half_up
from tenderscope.functions.text import leading_int

CASES = settings(max_examples=8, deadline=None)


@CASES
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**9)), min_size=1, max_size=200))
def test_integer_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", div_half_away(F.col("n"), F.col("d")).alias("a"),
                    div_half_up(F.col("n"), F.col("d")).alias("u")).collect()
    for r in got:
        q = Decimal(r.n) / Decimal(r.d)
        away = int(abs(q).quantize(Decimal(1), ROUND_HALF_UP)) * (1 if r.n >= 0 else -1)
        up = math.floor(Decimal(2 * r.n + r.d) / Decimal(2 * r.d))
        assert (r.a, r.u) == (away, up), (r.n, r.d)


@CASES
@given(st.lists(st.tuples(st.integers(1, 10**9), st.integers(1, 10**9)), min_size=1, max_size=200))
def test_percent_cut_follows_double_arithmetic(spark, pairs):
    rows = [(m / 100, Decimal(p) / 100) for m, p in pairs]
    df = spark.createDataFrame(rows, "m double, p decimal(20,2)")
    got = df.select("m", "p", js_round_tenths_pct(F.col("m"), F.col("p")).alias("x")).collect()
    for r in got:
        m, p = r.m, float(r.p)
        assert r.x == math.floor((m - p) / m * 1000 + 0.5) / 10


def js_parse_int(text):
    """The leading-integer rule in Python: optional white space and sign, then digits."""
    if text is None:
        return 0
    m = re.match(r"^[ \t\n\x0b\f\r]*([+-]?\d+)", text)
    if not m:
        return 0
    v = int(m.group(1))
    return v if v != 0 and -2**31 <= v < 2**31 else 0


@CASES
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t+-0123456789abн/д.", max_size=8)), min_size=1,
                max_size=200))
def test_leading_int_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", leading_int(F.col("t")).alias("v")).collect():
        assert r.v == js_parse_int(r.t), r.t


@CASES
@given(st.lists(st.decimals(min_value=Decimal("-99999"), max_value=Decimal("99999"), places=4, allow_nan=False),
                min_size=1, max_size=200))
def test_half_up_on_decimal_form(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    for r in df.select("x", to_decimal_half_up(F.col("x"), 10, 2).alias("d")).collect():
        exact = Decimal(repr(r.x)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert r.d == exact, r.x


@CASES
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.integers(-2, 2), st.text(alphabet="ab", max_size=2)),
                min_size=1, max_size=120))
def test_first_per_key_matches_sorting(spark, rows):
    from tenderscope.operators.keyed import first_per_key

    df = spark.createDataFrame(rows, "k int, o int, p int, v string")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], ["o", "p"]).collect())
    best = {}
    for k, o, p, v in rows:
        cand = (o, p, o, p, v)
        if k not in best or cand < best[k][0]:
            best[k] = (cand, (k, o, p, v))
    assert got == sorted(b[1] for b in best.values())


@CASES
@given(st.dictionaries(st.integers(0, 20), st.one_of(st.none(), st.integers(0, 9)), max_size=15),
       st.dictionaries(st.integers(0, 20), st.one_of(st.none(), st.integers(0, 9)), max_size=15))
def test_upsert_and_counts_match_a_dict_model(spark, stored, incoming):
    from tenderscope.operators.keyed import change_counts, upsert

    schema = "k int, v int, tag string"
    target = spark.createDataFrame([(k, v, "old") for k, v in stored.items()], schema)
    new = spark.createDataFrame([(k, v, None) for k, v in incoming.items()], schema)
    merged = upsert(target, new, ["k"], ["v"], insert_values={"tag": F.lit("new")})
    model = {k: (v, "old") for k, v in stored.items()}
    for k, v in incoming.items():
        model[k] = (v, model[k][1] if k in model else "new")
    assert sorted(tuple(r) for r in merged.collect()) == sorted((k, v, t) for k, (v, t) in model.items())
    counts = change_counts(target, new, ["k"]).first()
    assert (counts.inserted, counts.updated) == (len(set(incoming) - set(stored)), len(set(incoming) & set(stored)))


def test_only_iso_text_is_a_date(spark):
    from tenderscope.functions.text import iso_instant

    texts = ["2026-02-05", " 2026-02-05T10:30:00+03:00 ", "10:30", "2026-2-5", "05.02.2026", "n/a", "", "2026-02-30", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_instant(F.col("t")).isNotNull().alias("ok"))
    assert [r.ok for r in df.collect()] == [True, True] + [False] * 7


def test_money_is_rounded_once(spark):
    from tenderscope.functions.numeric import to_decimal_half_up

    df = spark.createDataFrame([(50.00499999999999,), (2.675,), (0.005,)], "x double")
    assert [str(r.d) for r in df.select(to_decimal_half_up(F.col("x"), 20, 2).alias("d")).collect()] == [
        "50.00", "2.68", "0.01"]

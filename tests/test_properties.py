"""Properties checked against brute-force versions built in plain Python."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tenderscope.config import Settings
from tenderscope.operators import stats as S
from tenderscope.plans import niches
from tenderscope.plans.common import load
from tests.conftest import data_dir

S0 = Settings()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approximate_counts_within_tolerance(spark, sf):
    c = load(spark, data_dir(sf), "contracts")
    keys = ["region_code", "classifier_code", "period_month"]
    exact = S.classifier_stats(c, "ktru").select(*keys, "contracts_count", "unique_suppliers", "unique_customers",
                                                 "total_sum")
    approx = S.approx_stats(c, "ktru")
    assert approx.count() == exact.count() == approx.select(*keys).distinct().count()
    bad = 0
    rows = approx.alias("a").join(exact.alias("e"), keys).select(
        *[F.col(f"a.{m}").alias(f"a_{m}") for m in ("contracts_count", "unique_suppliers", "unique_customers", "total_sum")],
        *[F.col(f"e.{m}").alias(f"e_{m}") for m in ("contracts_count", "unique_suppliers", "unique_customers", "total_sum")],
    ).collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r.a_total_sum == r.e_total_sum
        for m in ("contracts_count", "unique_suppliers", "unique_customers"):
            a, e = r[f"a_{m}"], r[f"e_{m}"]
            if e > 0 and a < 1:
                bad += 1000
            if abs(a - e) > max(0.05 * e, 1 if e < 20 else 0):
                bad += 1
    assert bad <= 0.01 * len(rows)


def test_approximate_counts_keep_small_sketches(spark, capsys):
    """Most groups are small, so a group must not hold all registers from the start."""
    rows = [(1, datetime(2025, 3, 4), "", 5, ["7", ""], ["a"]), (1, datetime(2025, 3, 9), None, 6, ["7", None], ["a"])]
    contracts = spark.createDataFrame(
        rows, "region_code int, published_at timestamp, customer string, price int, suppliers array<string>, ktru array<string>"
    )
    found = S.approx_stats(contracts)
    row = found.first()
    assert (row.contracts_count, row.unique_suppliers, row.unique_customers, row.total_sum) == (2, 2, 1, 16)
    found.explain("extended")
    plan = capsys.readouterr().out
    assert "ObjectHashAggregate" in plan and "MS[" not in plan


def test_results_do_not_depend_on_partitioning(spark):
    loc = data_dir("sf0.01")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(niches.refresh_target_niches(spark, loc).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(niches.refresh_target_niches(spark, loc).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many

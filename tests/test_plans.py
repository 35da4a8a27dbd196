"""Physical plans: no nested-loop joins for array membership, no Python evaluation,
filters and column pruning reach the contract scan."""

import pytest

from tenderscope.plans import  niches, suppliers
from tests.conftest import data_dir

LOC = data_dir("sf0.01")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_contract_scan_is_pruned_and_filtered(spark):
    text = formatted(spark, niches.niche_competition(spark, LOC))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert any("GreaterThanOrEqual(price,10000.00)" in p and "GreaterThanOrEqual(published_at" in p for p in pushed)
    assert schema and all("source" not in r for r in schema)

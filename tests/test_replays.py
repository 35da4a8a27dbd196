"""Niche refreshes replayed from one read of the history equal separate ones."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from tenderscope.config import Settings
from tenderscope.operators import niches as N
from tenderscope.plans.qualification import replayed_refreshes
from tests.builders import AS_OF, money, table


def _history(spark, rows, days):
    """Made up for the test: few suppliers, repeated codes and suppliers, NULL elements, missing regions and dates."""
    dice = random.Random(7)
    return table(spark, "contracts", [
        {"reg_num": f"r{i}", "region_code": dice.choice([1, 2, 3, 4, None]), "price": money(dice.choice([5000, 50000, 60000])),
         "ktru": dice.choices(["A", "B", None], k=dice.randint(0, 3)),
         "suppliers": dice.choices(["s1", "s2", "s3", "s4", None], [9, 3, 1, 1, 1], k=dice.randint(0, 2)),
         "published_at": dice.choice([None, *[AS_OF - timedelta(days=dice.randrange(days))] * 30])}
        for i in range(rows)])


def test_each_replayed_week_equals_a_separate_refresh(spark):
    s = Settings(niche_months=1, min_niche_contracts=2, min_median_regions=2, median_factor=1.0)
    # Steps of a week, of a day, and one longer than the lookback.
    runs = [s.with_(as_of=AS_OF - timedelta(days=back)) for back in (80, 30, 23, 16, 15, 0)]
    contracts = _history(spark, 900, 130).cache()
    table_now = table(spark, "target_niches", [{"region_code": 9, "ktru_code": "A", "status": "verified"},
                                               {"region_code": 1, "ktru_code": "B", "status": "verified"}])
    found = 0
    for run, refresh in zip(runs, replayed_refreshes(spark, contracts, runs)):
        got, selected = refresh(table_now)
        assert not got.inputFiles()
        expected, _ = N.refresh_niches(table_now, contracts.where(F.col("published_at") <= F.lit(run.as_of)), run)
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
        found += selected.count()
        table_now = got.checkpoint()
    assert found > 5

"""Comparing the members of a cell with each other in blocks of bounded size.

A cell may hold any share of all rows. Its members are dealt into parts of
about ``part`` rows and every pair of parts becomes one group, so one task
never holds more than two parts and a hot cell is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tenderscope.llm.graph import salted_join


def part_pairs(members: DataFrame, part: int) -> GroupedData:
    """Group ``members`` (cell, id, ...) by pairs of parts of a cell.

    Adds ``part`` (the member's own), ``first`` and ``second`` (the pair).
    Members of one part meet in the group where ``first = second``; members of
    two parts meet where the pair names both.
    """
    cells = members.groupBy("cell").agg(F.ceil(F.count("*") / part).cast("int").alias("parts"))
    dealt = salted_join(members, cells, "cell", "id").withColumn(
        "part", F.pmod(F.xxhash64(F.lit("part"), "id"), F.col("parts")).cast("int")
    )
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return (
        met.withColumn("first", F.least("part", "other"))
        .withColumn("second", F.greatest("part", "other"))
        .drop("other", "parts")
        .groupBy("cell", "first", "second")
    )

"""The contract history as a table that daily loads add to.

The table is bucketed by contract number, so the few contracts of a load are
brought to the stored ones and not the other way round, and partitioned by
publication month like the written ``contracts`` tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.sources.schemas import CONTRACTS
from tenderscope.sources.tables import CONTRACT_MONTH, file_store, stored


@dataclass(frozen=True)
class ContractHistory:
    """The catalog table ``name`` over the files at ``path``."""

    name: str
    path: str
    buckets: int = 64

    def open(self, spark: SparkSession) -> DataFrame:
        """The stored contracts; registers the table first, empty if its folder is new."""
        if not spark.catalog.tableExists(self.name):
            store, folder = file_store(spark, self.path)
            store.mkdirs(folder)
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CONTRACTS.fields)
            spark.sql(
                f"CREATE TABLE {self.name} ({columns}, {CONTRACT_MONTH} DATE) USING parquet PARTITIONED BY ({CONTRACT_MONTH}) "
                f"CLUSTERED BY (reg_num) SORTED BY (reg_num) INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
            )
            spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        return spark.table(self.name)

    def close(self, spark: SparkSession) -> None:
        """Take the table out of the catalog; its files stay."""
        spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def absent(self, contracts: DataFrame) -> DataFrame:
        """The ``contracts`` whose number is not stored yet. Only they are shuffled."""
        known = self.open(contracts.sparkSession).select("reg_num")
        return contracts.repartition(self.buckets, "reg_num").join(known, "reg_num", "left_anti")

    def append(self, contracts: DataFrame) -> None:
        """Store the ``contracts`` (one row per number) that are absent, so appending twice adds nothing."""
        fresh = stored(self.absent(contracts).select(*CONTRACTS.names), "fresh-contracts")
        rows = fresh.withColumn(CONTRACT_MONTH, F.trunc("published_at", "month")).repartition(self.buckets, "reg_num")
        rows.write.insertInto(self.name)

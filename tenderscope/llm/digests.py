"""Exact duplicates, against an index of text digests that outlives the run.

The index is a Parquet table bucketed and sorted by digest. New digests are
compared with it by a sort-merge join that leaves the stored side where it
is, and only those it lacks are appended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.sources.tables import stored

# White space that separates words: space, tab, line feed to carriage return.
SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a text with each run of white space as one space; a null text counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " "), 256)


@dataclass(frozen=True)
class DigestIndex:
    """The table ``name`` (text_sha256, keep_id) over the files at ``path``."""

    name: str
    path: str
    buckets: int = 64

    def open(self, spark: SparkSession) -> DataFrame:
        """Register the index with the session, empty if its folder is new."""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (text_sha256 STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
        )
        return spark.table(self.name)

    def close(self, spark: SparkSession) -> None:
        """Take the index out of the catalog; its files stay."""
        spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def append_new(self, groups: DataFrame) -> DataFrame:
        """Add the ``groups`` (text_sha256, keep_id) whose digest the index lacks; the index with them."""
        table = self.open(groups.sparkSession)
        fresh = groups.select(*table.columns).join(table.select("text_sha256"), "text_sha256", "left_anti")
        # Stored before the insert, which changes the table that they are compared with. One task per bucket.
        bucket = F.pmod(F.hash("text_sha256"), F.lit(self.buckets))
        stored(fresh, "new-digests").repartition(self.buckets, bucket).write.insertInto(self.name)
        return groups.sparkSession.table(self.name)


def mark_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): which row stays for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256. Of equal texts
    the one already in ``index`` stays, else the smallest doc_id; the index
    then knows it. ``group_size`` counts the equal texts among ``docs``. Rows
    that repeat a doc_id with the same text are marked alike; a null doc_id
    stays only if all rows of its text have none.
    """
    marked = stored(docs.select("doc_id", text_digest().alias("text_sha256")), "digests")
    groups = stored(
        marked.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
        "digest-groups",
    )
    known = stored(groups.drop("keep_id").join(index.append_new(groups), "text_sha256"), "known-digests")
    return marked.join(known, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) that stay when each text is kept once.

    Keeps all columns. Texts that ``index`` knew before are dropped unless the
    row is the indexed one. Of rows that repeat doc_id and text one stays.
    """
    marks = stored(mark_copies(docs, index), "copy-marks")
    gone = marks.where("not kept").select(F.col("doc_id").alias("__id"), F.col("text_sha256").alias("__gone"))
    rows = docs.withColumn("__sha256", text_digest())
    same = rows["doc_id"].eqNullSafe(gone["__id"]) & (rows["__sha256"] == gone["__gone"])
    left = rows.join(gone, same, "left_anti")
    if marks.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").take(1):
        left = left.dropDuplicates(["doc_id", "__sha256"])
    return left.drop("__sha256")

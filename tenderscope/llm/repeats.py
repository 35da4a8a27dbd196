"""Passages that repeat across or within documents, found by difference-cover anchors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.llm.slices import id_slices

# Positions modulo PERIOD at which anchors stand. Every difference modulo
# PERIOD is a difference of two of them, so two copies of a passage have
# anchors at the same place in both, less than PERIOD words after its start.
PERIOD = 13
COVER = (0, 1, 3, 9)

_BASE = np.uint64(0x9E3779B97F4A7C15)


class _Words:
    """The words of some documents, in order, as 64-bit hashes."""

    def __init__(self, texts: pa.ChunkedArray):
        from xxhash import xxh3_64_intdigest

        counts, hashes = [], []
        for text in texts:
            words = (text.as_py() or b"").split()
            counts.append(len(words))
            hashes.append(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)))
        self.counts = np.array(counts, dtype=np.int64)
        self.hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        ends = np.cumsum(self.counts)
        self.start = np.repeat(ends - self.counts, self.counts)  # of each word's document
        self.end = np.repeat(ends, self.counts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``length`` words within a document."""
        size = max(0, len(self.hashes) - length + 1)
        runs = np.zeros(size, np.uint64)
        for step in range(length):
            runs = runs * _BASE + self.hashes[step : step + size]
        runs ^= runs >> np.uint64(29)
        at = np.flatnonzero(np.arange(size) + length <= self.end[:size])
        return at, runs[at]

    def anchors(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The runs that start at a place of the cover, counted from the document's start."""
        at, runs = self.windows(length)
        covered = np.isin((at - self.start[at]) % PERIOD, COVER)
        return at[covered], runs[covered]


def _repeated(runs: np.ndarray) -> np.ndarray:
    """Whether each run occurs more than once here."""
    _, place, counts = np.unique(runs, return_inverse=True, return_counts=True)
    return counts[place] > 1


def _hashes(table: pa.Table) -> np.ndarray:
    return table["hash"].to_numpy().view(np.uint64)


def remove_repeats(docs: DataFrame, length: int = 20, slice_bytes: int = 8 << 20) -> DataFrame:
    """Remove every word of ``docs`` (doc_id, text) covered by a passage that also starts earlier.

    A passage is ``length`` consecutive words of one document, words ending at
    ASCII white space. Earlier means a smaller doc_id, or an earlier start in
    the same document. Passages are judged on the input, not on what is left.
    Returns doc_id, text (the kept words joined by one space), n_words and
    n_removed.

    The documents are cut into slices of consecutive ids. Anchors, runs of
    ``length - PERIOD + 1`` words at the places of the cover, are compared
    between slices first. Only passages around an anchor that occurs twice are
    extended to their whole length and compared, again between slices: a slice
    learns which of its passages an earlier one holds. A slice sends each hash
    once, so a passage that stands in most documents is a few rows. Runs are
    told apart by 64-bit hashes.

    A null text has no words. Rows that repeat a doc_id are taken in order of
    their text, a null doc_id first.
    """
    short = length - PERIOD + 1
    if short < 1:
        raise ValueError(f"a passage needs at least {PERIOD} words")
    sliced = id_slices(docs.select("doc_id", F.col("text").cast("binary").alias("text")), slice_bytes)
    slices = sliced.groupBy("slice")
    hashed = "slice int, hash bigint"

    def sent(number: int, runs: np.ndarray) -> pa.Table:
        hashes = np.unique(runs).view(np.int64)
        return pa.table({"slice": pa.array(np.full(len(hashes), number, np.int32)), "hash": hashes})

    def anchors(texts: pa.Table) -> pa.Table:
        return sent(texts["slice"][0].as_py(), _Words(texts["text"]).anchors(short)[1])

    def passages(texts: pa.Table, shared: pa.Table) -> pa.Table:
        """The passages around an anchor that occurs in another slice or twice in this one."""
        if not texts.num_rows:
            return sent(0, np.zeros(0, np.uint64))
        words = _Words(texts["text"])
        at, runs = words.anchors(short)
        again = np.zeros(len(words.hashes) + 1, np.int64)
        again[at[np.isin(runs, _hashes(shared)) | _repeated(runs)] + 1] = 1
        seen = np.concatenate((np.cumsum(again), np.full(PERIOD, again.sum())))
        at, runs = words.windows(length)
        return sent(texts["slice"][0].as_py(), runs[seen[at + PERIOD] > seen[at]])

    def cleaned(texts: pa.Table, earlier: pa.Table) -> pa.Table:
        order = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        order = pa.concat_tables([order.filter(order["doc_id"].is_null()), order.filter(order["doc_id"].is_valid())])
        words = _Words(order["text"])
        at, runs = words.windows(length)
        first = np.zeros(len(runs), bool)
        first[np.unique(runs, return_index=True)[1]] = True
        again = at[~first | np.isin(runs, _hashes(earlier))]
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edges, again, 1)
        np.add.at(edges, again + length, -1)
        kept = np.cumsum(edges)[:-1] == 0
        ends = np.cumsum(words.counts)
        texts_left, removed = [], []
        for text, start, end in zip(order["text"], ends - words.counts, ends, strict=True):
            stay = kept[start:end]
            split = (text.as_py() or b"").split()
            texts_left.append(b" ".join(split if stay.all() else [split[i] for i in np.flatnonzero(stay)]))
            removed.append(len(stay) - int(stay.sum()))
        return pa.table(
            {
                "doc_id": order["doc_id"].cast(pa.int64()),
                "text": pa.array(texts_left, pa.binary()),
                "n_words": words.counts,
                "n_removed": pa.array(removed, pa.int64()),
            }
        )

    by_hash = Window.partitionBy("hash").orderBy("slice")
    neighbours = F.coalesce(F.lag("slice").over(by_hash), F.lead("slice").over(by_hash))
    shared = slices.applyInArrow(anchors, hashed).withColumn("other", neighbours).where("other is not null")
    found = slices.cogroup(shared.select("slice", "hash").groupBy("slice")).applyInArrow(passages, hashed)
    known = found.withColumn("other", F.lag("slice").over(by_hash)).where("other is not null")
    left = slices.cogroup(known.select("slice", "hash").groupBy("slice")).applyInArrow(
        cleaned, "doc_id bigint, text binary, n_words bigint, n_removed bigint"
    )
    return left.withColumn("text", F.col("text").cast("string"))

"""Tokenised documents in wavelet-matrix shards.

A shard holds the token ids of consecutive documents as one bit plane per id
bit. Counts of ones at regular steps make ``rank`` and ``select`` quick, so a
shard answers what stands at a position, how often an id occurs and where,
without being decoded. Every shard is one compressed Parquet file with a
single row, written and committed by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderscope.llm.slices import id_slices
from tenderscope.llm.tokens import word_encoder

# Bits between two stored counts of ones.
RANK_STEP = 512
SHARD_SCHEMA = """shard int, doc_ids array<bigint>, doc_tokens array<bigint>, n_tokens bigint,
    bits int, zeros array<bigint>, planes array<binary>, ranks array<binary>"""


@dataclass
class WaveletMatrix:
    """Token ids as bit planes, the highest bit first; ids with bit 0 go before those with bit 1."""

    size: int
    zeros: list[int]
    planes: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, planes, ranks = [], [], []
        largest = int(ids.max(initial=0))
        row = ids.astype(np.min_scalar_type(largest))
        for bit in reversed(range(max(1, largest.bit_length()))):
            ones = (row & row.dtype.type(1 << bit)) != 0
            plane = np.packbits(ones, bitorder="little")
            padded = np.pad(plane, (0, -len(plane) % (RANK_STEP // 8)))
            counts = np.bitwise_count(padded).reshape(-1, RANK_STEP // 8).sum(axis=1, dtype=np.int64)
            zeros.append(len(row) - int(np.count_nonzero(ones)))
            planes.append(plane)
            ranks.append(np.concatenate(([0], np.cumsum(counts))).astype("<u4"))
            row = np.concatenate((row.compress(~ones), row.compress(ones)))  # several times faster than row[ones]
        return cls(len(ids), zeros, planes, ranks)

    def ids(self) -> np.ndarray:
        """All ids in order, rebuilt from the lowest plane up."""
        low = np.zeros(self.size, dtype=np.min_scalar_type((1 << len(self.planes)) - 1))
        for bit, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes), strict=True)):
            ones = np.unpackbits(plane, count=self.size, bitorder="little").astype(bool)
            row = np.empty_like(low)
            row[np.flatnonzero(~ones)] = low[:zeros]
            row[np.flatnonzero(ones)] = low[zeros:] | low.dtype.type(1 << bit)
            low = row
        return low

    def _ones(self, level: int, end: int) -> int:
        """Ones before position ``end`` of a plane."""
        step = end // RANK_STEP
        plane = self.planes[level][step * RANK_STEP // 8 : -(-end // 8)]
        rest = np.unpackbits(plane, bitorder="little")[: end - step * RANK_STEP]
        return int(self.ranks[level][step]) + int(rest.sum())

    def access(self, position: int) -> int:
        """The id at ``position``."""
        found = 0
        for level, zeros in enumerate(self.zeros):
            bit = self.planes[level][position // 8] >> (position % 8) & 1
            ones = self._ones(level, position)
            position = zeros + ones if bit else position - ones
            found = found << 1 | int(bit)
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` stand after the last plane."""
        start, levels = 0, len(self.zeros)
        if token >> levels:
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            before, upto = self._ones(level, start), self._ones(level, end)
            if token >> (levels - 1 - level) & 1:
                start, end = zeros + before, zeros + upto
            else:
                start, end = start - before, end - upto
        return start, end

    def rank(self, token: int, end: int) -> int:
        """Occurrences of ``token`` before position ``end``."""
        start, stop = self._range(token, end)
        return stop - start

    def select(self, token: int, nth: int) -> int:
        """The position of occurrence ``nth`` (from 0) of ``token``."""
        start, stop = self._range(token, self.size)
        if not 0 <= nth < stop - start:
            raise IndexError(nth)
        position = start + nth
        for level in reversed(range(len(self.zeros))):
            zeros = self.zeros[level]
            one = position >= zeros
            wanted = position - zeros if one else position
            low, high = 0, self.size  # the position whose bit is number ``wanted`` of its kind
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                if (ones if one else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            position = low
        return position


def _matrix(shard: dict) -> WaveletMatrix:
    planes = [np.frombuffer(plane, np.uint8) for plane in shard["planes"]]
    ranks = [np.frombuffer(counts, "<u4") for counts in shard.get("ranks") or []]
    return WaveletMatrix(shard["n_tokens"], list(shard["zeros"]), planes, ranks)


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, shard_bytes: int = 8 << 20) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    Every text is encoded whole and followed by ``end_id``; a null text counts
    as empty. A shard takes the documents of one range of ids with about
    ``shard_bytes`` of text. Rows that repeat a doc_id are all kept, in order
    of their text; a null doc_id comes first. No documents give no shard.
    """

    def encode(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        rows = pa.concat_tables([rows.filter(rows["doc_id"].is_null()), rows.filter(rows["doc_id"].is_valid())])
        end = np.uint32(end_id).tobytes()
        ids = [text + end for text in word_encoder(tokenizer).encode(x.as_py() for x in rows["text"])]
        matrix = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4"))
        row = {
            "shard": rows["slice"][0].as_py(),
            "doc_ids": rows["doc_id"].to_pylist(),
            "doc_tokens": [len(x) // 4 for x in ids],
            "n_tokens": matrix.size,
            "bits": len(matrix.planes),
            "zeros": matrix.zeros,
            "planes": [plane.tobytes() for plane in matrix.planes],
            "ranks": [counts.tobytes() for counts in matrix.ranks],
        }
        return pa.Table.from_pylist([row], schema=_ARROW_SHARD)

    sliced = id_slices(docs.select("doc_id", F.col("text").cast("binary").alias("text")), shard_bytes)
    shards = sliced.groupBy("slice").applyInArrow(encode, SHARD_SCHEMA)
    shards.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


_ARROW_SHARD = pa.schema(
    {
        "shard": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "n_tokens": pa.int64(),
        "bits": pa.int32(),
        "zeros": pa.list_(pa.int64()),
        "planes": pa.list_(pa.binary()),
        "ranks": pa.list_(pa.binary()),
    }
)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a shard folder: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before; ``ids`` are
    little-endian unsigned 32-bit integers. The ids stay where they are
    decoded: the shards' starts, one short row each, are sent to them.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    starts = shards.select("shard", "n_tokens").select(
        "shard", (F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")).alias("shard_start")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ids = _matrix(shard).ids().astype("<u4").tobytes()
                sizes = np.array(shard["doc_tokens"], dtype=np.int64)
                ends = np.cumsum(sizes)
                columns = [
                    pa.array([shard["shard"]] * len(sizes), pa.int32()),
                    pa.array(shard["doc_ids"], pa.int64()),
                    pa.array(ends - sizes),
                    pa.array(sizes),
                    pa.array([ids[4 * (end - size) : 4 * end] for end, size in zip(ends, sizes, strict=True)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "start", "n_tokens", "ids"])

    decoded = shards.select("shard", "doc_ids", "doc_tokens", "n_tokens", "zeros", "planes").mapInArrow(
        decode, "shard int, doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
    return decoded.join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids"
    )


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of ``token`` in a shard folder: doc_id and position in the document."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                matrix = _matrix(shard)
                found = [matrix.select(token, nth) for nth in range(matrix.rank(token, matrix.size))]
                ends = np.cumsum(shard["doc_tokens"])
                docs = np.searchsorted(ends, found, side="right")
                places = [at - int(ends[doc]) + shard["doc_tokens"][doc] for at, doc in zip(found, docs, strict=True)]
                ids = pa.array([shard["doc_ids"][doc] for doc in docs], pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(places, pa.int64())], ["doc_id", "position"])

    return spark.read.schema(SHARD_SCHEMA).parquet(path).mapInArrow(search, "doc_id bigint, position bigint")


def count_token(spark: SparkSession, path: str, token: int) -> int:
    """How often ``token`` occurs in a shard folder, from the planes' counts alone."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = map(_matrix, batch.to_pylist())
            counts = [matrix.rank(token, matrix.size) for matrix in matrices]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["n"])

    return spark.read.schema(SHARD_SCHEMA).parquet(path).mapInArrow(count, "n bigint").agg(F.sum("n")).first()[0] or 0

"""Packing documents into token windows with minimum bin slack."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.llm.tokens import word_encoder
from tenderscope.sources.tables import stored


class Fill(NamedTuple):
    """``repeats`` windows in a row, each holding ``take[length]`` pieces of each length."""

    repeats: int
    take: dict[int, int]


def fill_windows(counts: Mapping[int, int], capacity: int) -> Iterator[Fill]:
    """Fill windows of ``capacity`` from ``counts`` pieces of each length, each as full as possible.

    A window starts with the longest piece left. Which sums the others can add
    up to is kept as a bitset that each length shifts, in groups of 1, 2, 4,
    ... pieces; walking back from the largest sum gives the counts. The same
    window is repeated while its pieces last, so the number of plans depends
    on the number of lengths, not of pieces.
    """
    left = {length: count for length, count in sorted(counts.items(), reverse=True) if count > 0}
    while left:
        longest = next(iter(left))
        room = capacity - longest
        sums, steps = 1, []
        for length, count in left.items():
            free, group = min(count - (length == longest), room // length), 1
            while free > 0 and not sums >> room & 1:
                group = min(group, free)
                steps.append((length, group, sums))
                sums |= (sums << length * group) & ((1 << room + 1) - 1)
                free, group = free - group, 2 * group
        take = {longest: 1}
        total = sums.bit_length() - 1
        for length, group, before in reversed(steps):
            if not before >> total & 1:
                take[length] = take.get(length, 0) + group
                total -= length * group
        repeats = min(left[length] // number for length, number in take.items())
        yield Fill(repeats, take)
        for length, number in take.items():
            left[length] -= repeats * number
            if not left[length]:
                del left[length]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) whole and cut them into pieces of at most ``capacity`` ids.

    Returns doc_id, start, length, doc_tokens and ids (little-endian unsigned
    32-bit). Every document ends with ``end_id``; a null text counts as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            rows = []
            for doc, text in enumerate(word_encoder(tokenizer).encode(x.as_py() for x in batch["text"])):
                ids = text + end
                rows += [(doc, at, len(ids), ids[at : at + 4 * capacity]) for at in range(0, len(ids), 4 * capacity)]
            doc, at, total, ids = zip(*rows, strict=True) if rows else ((), (), (), ())
            columns = [
                batch["doc_id"].cast(pa.int64()).take(pa.array(doc, pa.int64())),
                pa.array([start // 4 for start in at], pa.int64()),
                pa.array([len(piece) // 4 for piece in ids], pa.int64()),
                pa.array([tokens // 4 for tokens in total], pa.int64()),
                pa.array(ids, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])
        word_encoder(tokenizer).forget()

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(cut, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, start, length from 1 to ``capacity``, ...).

    Only the number of pieces of each length comes to the driver, at most
    ``capacity`` rows. It plans the windows from them; every piece then finds
    its window by its number among the pieces of its length. Repeated rows are
    packed like others. Columns named sequence_id or offset are replaced.
    """
    pieces = stored(pieces.drop("sequence_id", "offset").withColumn("__part", F.spark_partition_id()), "pieces")
    counts = stored(pieces.groupBy("__part", "length").agg(F.count("*").alias("__n")), "piece-counts")
    lengths = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("__n").alias("n")).collect()}

    # For each length: the piece number from which a plan holds, and where its pieces go.
    plans, used, window = [], dict.fromkeys(lengths, 0), 0
    for repeats, take in fill_windows(lengths, capacity):
        offset = 0
        for length, number in take.items():
            plans.append((length, used[length], number, window, offset))
            used[length] += repeats * number
            offset += length * number
        window += repeats
    plan = np.array(sorted(plans), dtype=np.int64).reshape(-1, 5)
    keys = plan[:, 0] << 48 | plan[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(np.int64), number.to_numpy(np.int64)
        _, first, each, window, offset = plan[np.searchsorted(keys, length << 48 | number, side="right") - 1].T
        turn, place = np.divmod(number - first, each)
        return pd.DataFrame({"sequence_id": window + turn, "offset": offset + place * length})

    earlier = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("__part", "length", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy("__part", "length").orderBy("doc_id", "start")
    return (
        pieces.withColumn("__row", F.row_number().over(within) - 1)
        .join(before, ["__part", "length"])
        .withColumn("__at", placed("length", F.col("__before") + F.col("__row")))
        .select(*[name for name in pieces.columns if name != "__part"], "__at.sequence_id", "__at.offset")
    )

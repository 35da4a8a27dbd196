"""Near copies by SimHash fingerprints, compared many at a time in bit planes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderscope.llm.blocks import part_pairs
from tenderscope.llm.graph import components, local_components
from tenderscope.sources.tables import stored

SEED = 42
# Fingerprints that one comparison group should hold, and the most in one part of it.
GROUP_SIZE = 2048
PART_SIZE = 4096
# Planes compared before the first look at which blocks are out of reach.
FIRST_PLANES = 24


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of the ``width``-word shingles of a text; 0 if it has no word.

    Words end at ASCII white space and A-Z count as a-z. A text of fewer words
    is one shingle. A bit is set if it is set in over half the shingles' XXH64.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    width = min(width, len(words))
    starts = list(accumulate((len(word) + 1 for word in words), initial=0))
    hashes = np.array(
        [xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip(starts, starts[width:])], dtype="<u8"
    )
    total = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """doc_id and fingerprint (long, two's complement) of every whole text of ``docs``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py() or b"", width) for text in batch["text"]], dtype=np.uint64)
            columns = [batch["doc_id"].cast(pa.int64()), pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fingerprint"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(hashed, "doc_id bigint, fingerprint bigint")


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``left`` and ``right`` (uint64) that differ in at most ``radius`` bits.

    The right side is stored as 64 bit planes, 64 fingerprints to a word. Each
    plane is compared with many left fingerprints at once, and the differences
    are added up in carry-save counters of a few bits. Words in which every
    fingerprint has passed the counters' range are abandoned.
    """
    bits = np.unpackbits(right.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padding = -len(right) % 64
    columns = np.ascontiguousarray(np.pad(bits, ((0, padding), (0, 0))).T)
    planes = np.packbits(columns, axis=1, bitorder="little").view(np.uint64)
    unused = np.packbits(np.arange(len(right) + padding) >= len(right), bitorder="little").view(np.uint64)
    full = ~np.uint64(0)
    for at in range(0, len(left), 512):
        queries = left[at : at + 512]
        query, word = (x.ravel() for x in np.indices((len(queries), len(unused))))
        over = unused[word]
        counters = [np.zeros_like(over) for _ in range(max(1, radius.bit_length()))]
        for plane in range(64):
            wanted = np.where(queries >> np.uint64(plane) & np.uint64(1) == 1, full, np.uint64(0))
            carry = planes[plane][word] ^ wanted[query]
            for counter in counters:
                carried = counter & carry
                counter ^= carry
                carry = carried
            over |= carry
            if plane >= FIRST_PLANES and plane % 8 == 0:
                near = over != full
                query, word, over = query[near], word[near], over[near]
                counters = [counter[near] for counter in counters]
        flags = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, place = np.nonzero(flags)
        a, b = query[row] + at, 64 * word[row] + place
        near = np.bitwise_count(left[a] ^ right[b]) <= radius
        yield a[near], b[near]


def band_keys(bits: int, radius: int) -> list[Column]:
    """Keys of ``bits`` bits or slightly more; fingerprints within ``radius`` bits share at least one.

    Of ``bands`` bands of a fingerprint, ``radius`` differing bits leave all but
    ``radius`` untouched. So each choice of the others gives a key, made of the
    first bits of its bands. More bands give longer keys and more of them.
    """
    bands = next(n for n in range(radius + 1, 65) if (n - radius) * (64 // n) >= bits or n == 64)
    width, take = 64 // bands, math.ceil(bits / (bands - radius))
    keys = []
    for number, chosen in enumerate(combinations(range(bands), bands - radius)):
        starts = [F.shiftrightunsigned("fingerprint", width * i).bitwiseAND((1 << take) - 1) for i in chosen]
        keys.append(F.xxhash64(F.lit(number), *starts))
    return keys


def near_copies(docs: DataFrame, width: int, radius: int) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, fingerprint and component_id.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest doc_id reachable over links. Fingerprints
    are compared with those that share a band key (see ``band_keys``).

    A null text counts as empty: fingerprint 0, linked like any other. Rows
    that repeat a doc_id are hashed each for itself, and equal fingerprints
    whose smallest doc_id is the same count as linked. A null doc_id has no
    place in the links: it gets its fingerprint's component.
    """
    marked = stored(fingerprints(docs, width), "fingerprints")
    classes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null"), "classes")
    keys = band_keys(math.ceil(math.log2(max(2, classes.count() / GROUP_SIZE))), radius)
    members = classes.withColumn("cell", F.explode(F.array(*keys)))

    def compare(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        prints = group["fingerprint"].to_numpy().view(np.uint64)
        part, first, second = group["part"].to_numpy(), group["first"][0].as_py(), group["second"][0].as_py()
        left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
        order = np.argsort(ids)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        label = np.arange(len(ids))
        for a, b in close_pairs(prints[left], prints[right], radius):
            a, b = label[place[left[a]]], label[place[right[b]]]
            label = local_components(len(ids), a, b)[label]
        root = ids[order][label]
        linked = root != ids[order]
        return pa.table({"a": ids[order][linked], "b": root[linked]})

    links = part_pairs(members, PART_SIZE).applyInArrow(compare, "a bigint, b bigint")
    found = components(links)
    named = classes.join(found, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(stored(named, "components"), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, width: int, radius: int) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) whose document stays when each group of near copies keeps one.

    Keeps all columns. The smallest doc_id of a group stays. Rows without a
    doc_id stay, and so do all rows of a doc_id that stays for one of them.
    """
    found = near_copies(docs, width, radius).groupBy("doc_id").agg(F.max("component_id").alias("__first"))
    gone = found.where("__first < doc_id").select("doc_id")
    return docs.join(stored(gone, "near-copies"), "doc_id", "left_anti").select(*docs.columns)

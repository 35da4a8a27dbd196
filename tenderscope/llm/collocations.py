"""Word phrases that occur together more often than their parts would suggest.

Phrases are counted in a trie whose leaves are hash containers. Most different
phrases of a corpus are rare, so a first pass finds out, by hashes alone, which
can be frequent at all; only those are counted as text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderscope.sources.tables import stored

UNLABELLED = "und"
BLANK = b" \t"
BREAKS = b".,;:!?\n\x0b\x0c\r"
# What each byte is: part of a word, between words, or the end of a piece.
KIND = np.zeros(256, dtype=np.uint8)
KIND[list(BLANK)] = 1
KIND[list(BREAKS)] = 2
LONGEST = 3
# Bytes of text that are split into words together, and bytes whose phrase hashes one task compares.
TEXT_BYTES = 4 << 20
PART_BYTES = 16 << 20
# The phrases that may be frequent are marked in a bitmap of 2**27 bits (16 MB), whatever the size of the corpus.
MARK_BITS = 27
# Bits of a word's number in a phrase's key.
WORD_BITS = 21
# Entries at which a container bursts, and at which the trie gives up its largest subtree.
BURST = 1 << 14
MOST_ENTRIES = 1 << 20


class Words(NamedTuple):
    """The words of some texts: the different ones, each place's number among them, and each place's piece."""

    known: pa.Array
    codes: np.ndarray
    pieces: np.ndarray

    def runs(self, length: int) -> np.ndarray:
        """The places from which ``length`` words stand in one piece."""
        if length == 1:
            return np.arange(len(self.codes))
        return np.flatnonzero(self.pieces[length - 1 :] == self.pieces[: 1 - length])


def split_words(texts: list[bytes]) -> Words:
    """Lower-case A-Z and split texts into pieces and words; no piece spans two texts."""
    raw = np.frombuffer(b"\n".join(texts).lower(), dtype=np.uint8)
    kind = KIND[raw]
    inside = kind == 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    offsets = np.concatenate([[0], np.cumsum(edges[1::2] - edges[::2])])
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(raw[inside])]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).dictionary_encode()
    return Words(words.dictionary, words.indices.to_numpy(), np.cumsum(kind == 2)[edges[::2]])


def chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """The words of a batch (lang, text as binary) by language, some megabytes of text at a time."""
    for language in batch["lang"].unique().to_pylist():
        waiting, size = [], 0
        for text in batch["text"].filter(pc.equal(batch["lang"], language)):
            waiting.append(text.as_py() or b"")
            size += len(waiting[-1])
            if size >= TEXT_BYTES:
                yield language, split_words(waiting)
                waiting, size = [], 0
        yield language, split_words(waiting)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def phrase_hashes(language: str, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """For phrases of 1 to ``LONGEST`` words: where they start, and their hashes."""
    from xxhash import xxh64_intdigest

    seed = xxh64_intdigest(language)
    known = np.array([xxh64_intdigest(word, seed) for word in words.known.to_pylist()], dtype=np.uint64)
    single = known[words.codes]
    found, so_far = [], np.zeros_like(single)
    for length in range(1, LONGEST + 1):
        so_far = _mixed(so_far[: len(single) - length + 1] + single[length - 1 :])
        starts = words.runs(length)
        found.append((starts, so_far[starts]))
    return found


def _added(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes in order, each with the sum of its counts."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)])
    return hashes[first], np.add.reduceat(counts[order].astype(np.int64), first) if len(first) else counts


def frequent_marks(texts: DataFrame, least: int) -> np.ndarray:
    """A bitmap of the hashes of all phrases that occur ``least`` times in ``texts`` (lang, text as binary).

    Every task sends its phrase hashes, cut by their first bits, to be added
    up. Each part of the hashes has its own stretch of the bitmap. A rare
    phrase may be marked by chance; it is counted in vain.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(0, int(size // PART_BYTES).bit_length()), MARK_BITS - 3)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, words in chunks(batch):
                hashes = np.concatenate([found for _, found in phrase_hashes(language, words)])
                hashes, counts = np.unique(hashes, return_counts=True)
                counts = np.minimum(counts, least).astype("<u4")
                parts = (hashes >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
                starts = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]])[: len(parts)])
                ends = [*starts[1:], len(parts)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(parts[starts]),
                        pa.array([hashes[a:b].tobytes() for a, b in zip(starts, ends, strict=False)], pa.binary()),
                        pa.array([counts[a:b].tobytes() for a, b in zip(starts, ends, strict=False)], pa.binary()),
                    ],
                    ["part", "hashes", "counts"],
                )

    def marked(part: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(part["hashes"].to_pylist()), dtype=np.uint64)
        counts = np.frombuffer(b"".join(part["counts"].to_pylist()), dtype="<u4")
        hashes, counts = _added(hashes, counts)
        places = (hashes[counts >= least] >> np.uint64(64 - MARK_BITS)).astype(np.int64)
        marks = np.zeros(1 << MARK_BITS - bits, dtype=bool)
        marks[places & len(marks) - 1] = True
        return pa.table({"part": part["part"][:1], "marks": pa.array([np.packbits(marks).tobytes()], pa.binary())})

    runs = texts.mapInArrow(hashed, "part bigint, hashes binary, counts binary")
    found = runs.groupBy("part").applyInArrow(marked, "part bigint, marks binary")
    bitmap = np.zeros(1 << MARK_BITS - 3, dtype=np.uint8)
    width = len(bitmap) >> bits
    for row in found.toLocalIterator():
        bitmap[row["part"] * width : (row["part"] + 1) * width] = np.frombuffer(row["marks"], dtype=np.uint8)
    return bitmap


class PhraseTrie:
    """Counts of phrase keys, in hash containers under a trie over the first word's number.

    A container that grows beyond ``BURST`` entries bursts into sixteen, by the
    next four bits of the first word's number.
    """

    def __init__(self):
        self.root: dict | list = {}
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.root = self._add(self.root, keys, counts, 2 * WORD_BITS)

    def _add(self, node: dict | list, keys: np.ndarray, counts: np.ndarray, shift: int) -> dict | list:
        if isinstance(node, dict):
            before = len(node)
            for key, count in zip(keys.tolist(), counts.tolist(), strict=True):
                node[key] = node.get(key, 0) + count
            self.size += len(node) - before
            if len(node) <= BURST or shift + 4 > 3 * WORD_BITS:
                return node
            self.size -= len(node)
            keys, counts, node = np.array(list(node)), np.array(list(node.values())), [{} for _ in range(16)]
        digit = keys >> shift & 15
        for child in np.unique(digit):
            own = digit == child
            node[child] = self._add(node[child], keys[own], counts[own], shift + 4)
        return node

    def take_largest(self) -> tuple[np.ndarray, np.ndarray]:
        """Remove the root's largest subtree, or all if it never burst; its keys and counts."""
        if isinstance(self.root, dict):
            taken, self.root = self.root, {}
        else:
            sizes = [sum(map(len, _containers(child))) for child in self.root]
            place = int(np.argmax(sizes))
            taken, self.root[place] = self.root[place], {}
        entries = list(_containers(taken))
        self.size -= sum(map(len, entries))
        keys = np.array([key for entry in entries for key in entry], dtype=np.int64)
        return keys, np.array([count for entry in entries for count in entry.values()], dtype=np.int64)


def _containers(node: dict | list) -> Iterator[dict]:
    if isinstance(node, dict):
        yield node
    else:
        for child in node:
            yield from _containers(child)


class PhraseCounter:
    """Counts the marked phrases of one language and gives them up as sorted runs."""

    def __init__(self, language: str, bitmap: np.ndarray):
        self.language, self.bitmap = language, bitmap
        self.trie, self.total = PhraseTrie(), 0
        self.numbers: dict[bytes, int] = {}

    def add(self, words: Words) -> None:
        """Count the phrases of some words that the bitmap marks."""
        self.total += len(words.codes)
        marked = []
        for starts, hashes in phrase_hashes(self.language, words):
            place = hashes >> np.uint64(64 - MARK_BITS)
            marked.append(starts[self.bitmap[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8) & 1 == 1])
        used = np.zeros(len(words.known), dtype=bool)
        for length, starts in enumerate(marked, 1):
            for place in range(length):
                used[words.codes[starts + place]] = True
        used = np.flatnonzero(used)
        number = np.zeros(len(words.known), dtype=np.int64)
        names = words.known.take(pa.array(used)).to_pylist()
        number[used] = [self.numbers.setdefault(name, len(self.numbers) + 1) for name in names]
        keys = []
        for length, starts in enumerate(marked, 1):
            key = np.zeros(len(starts), dtype=np.int64)
            for place in range(length):
                key |= number[words.codes[starts + place]] << WORD_BITS * (LONGEST - 1 - place)
            keys.append(key)
        self.trie.add(*np.unique(np.concatenate(keys), return_counts=True))

    def runs(self, most: int) -> Iterator[pa.RecordBatch]:
        """Give up subtrees, each as one run in order, until at most ``most`` entries are left."""
        if len(self.numbers) + TEXT_BYTES // 2 >= 1 << WORD_BITS:  # the next texts might bring more words than keys can name
            most = 0
        while self.trie.size > most:
            keys, counts = self.trie.take_largest()
            names = pa.array([b"", *self.numbers], pa.large_binary())
            parts = [names.take(pa.array(keys >> WORD_BITS * (LONGEST - 1 - place) & (1 << WORD_BITS) - 1)) for place in range(LONGEST)]
            phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))
            phrases = pc.utf8_rtrim(phrases.cast(pa.large_string()), " ") if len(phrases) else phrases.cast(pa.large_string())
            order = pc.sort_indices(phrases)
            yield self._rows(phrases.take(order), pa.array(counts).take(order))
        if most == 0:
            self.numbers = {}

    def end(self) -> Iterator[pa.RecordBatch]:
        """All runs left, and the number of words under the empty phrase."""
        yield from self.runs(0)
        yield self._rows(pa.array([""]), pa.array([self.total]))

    def _rows(self, phrases: pa.Array, counts: pa.Array) -> pa.RecordBatch:
        names = pa.repeat(pa.scalar(self.language), len(phrases))
        return pa.RecordBatch.from_arrays([names, phrases.cast(pa.string()), counts.cast(pa.int64())], ["lang", "phrase", "a"])


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Rows (lang, phrase, a) for every phrase of 1 to ``LONGEST`` words of ``docs`` (lang, text) that occurs ``least`` times.

    The empty phrase stands for the number of words of its language. A task's
    trie holds a bounded number of entries; beyond it whole subtrees leave as
    sorted runs, which are added up by phrase.
    """
    texts = docs.select(
        F.coalesce("lang", F.lit(UNLABELLED)).alias("lang"), F.col("text").cast("binary").alias("text")
    )
    bitmap = frequent_marks(texts, least)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, PhraseCounter] = {}
        for batch in batches:
            for language, words in chunks(batch):
                counter = counters.setdefault(language, PhraseCounter(language, bitmap))
                counter.add(words)
                yield from counter.runs(MOST_ENTRIES)
        for counter in counters.values():
            yield from counter.end()

    runs = texts.mapInArrow(counted, "lang string, phrase string, a bigint")
    return runs.groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where((F.col("a") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, least: int = 10, covered: int = 50, most: int = 2000) -> DataFrame:
    """The strongest phrases of two or three words in each language of ``docs`` (lang, text).

    Texts are lower-cased (A-Z) and split at punctuation and line ends into
    pieces, and those at blanks into words. A phrase is a candidate if it
    occurs ``least`` times within pieces. Cut in two parts that occur l and r
    times, its score is floor(1,000,000 a a / (l r)) at the cut where that is
    lowest. A candidate goes if a longer one around it occurs at least
    ``covered`` percent as often. Returns the first ``most`` of each language:
    lang, rank, phrase, a, l, r, n (words of the language) and score.

    A null text counts as empty, a null lang as ``und``; repeated rows count
    each for itself. Equal scores go by a, then by phrase in byte order.
    Other columns of ``docs`` play no part.
    """
    counts = stored(phrase_counts(docs, least), "phrase-counts")
    sizes = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    words = F.split("phrase", " ")
    phrases = counts.where("phrase <> ''").withColumn("words", F.size(words))
    candidates = phrases.where("words > 1")

    longer = candidates.where(F.col("words") == LONGEST).select(
        "lang", "a", F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase")
    )
    around = longer.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    left = candidates.join(around, ["lang", "phrase"], "left").where(
        f"around is null or 100 * around < {int(covered)} * a"
    )

    cuts = left.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k",
        F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("rest"),
    )
    firsts = phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rests = phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    # Decimals hold the products exactly; the quotient is at most 1,000,000.
    score = F.expr(
        "(cast(1000000 as decimal(7,0)) * (cast(a as decimal(15,0)) * cast(a as decimal(15,0))))"
        " div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"
    )
    scored = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "cut.*").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= most).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

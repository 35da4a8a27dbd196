"""Language identification by cross-parsing against labelled text.

A text is cut into the longest phrases that occur in a language's sample. The
fewer phrases it takes, the closer the text is to the sample. A suffix
automaton accepts every substring of the sample, so the phrases are found by
walking it and starting again at each dead end.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# Labelled texts that a language's sample takes a passage of at most, and characters of a passage.
SAMPLE_TEXTS = 60
PASSAGE_CHARS = 500
# Characters that one walk parses before it starts again.
WALK = 256
# Characters that are parsed together.
TEXT_CHARS = 1 << 20
# Gaps that a state may be tried in before those in front are given up.
MOST_TRIES = 16
# Bits of a move that name its letter.
LETTER_BITS = 16


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """The moves of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    moves: list[dict[str, int]] = [{}]
    length, link, last = [0], [-1], 0
    for letter in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and letter not in moves[at]:
            moves[at][letter] = new
            at = link[at]
        if at >= 0:
            target = moves[at][letter]
            if length[target] > length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and moves[at].get(letter) == target:
                    moves[at][letter] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return moves


def plain(text: str) -> str:
    """Lower-case letters, with one space for everything between them."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def packed_moves(sample: str, letters: list[str], columns: int) -> tuple[np.ndarray, np.ndarray]:
    """The moves of a sample's automaton in one row, and where each letter leads from the start.

    A state is a place in the row from which its moves lie as far as their
    letters' numbers. The rows of states are laid into each other's gaps, so
    the size follows the number of moves, not of letters. Each move holds its
    letter's number, which tells it from those of other states.
    """
    moves = suffix_automaton(sample)
    number = {letter: place for place, letter in enumerate(letters)}
    taken, place_of, places = bytearray(2 * sum(map(len, moves)) + 4 * columns), {}, set()
    first = 0
    for state in sorted(range(len(moves)), key=lambda state: -len(moves[state])):
        own = [number[letter] for letter in moves[state]]
        if not own:
            continue
        # The first free gap that fits; gaps that few states fit are given up.
        tries, gap, least = 0, taken.index(0, first), min(own)
        while gap < least or gap - least in places or any(taken[gap - least + letter] for letter in own):
            tries, gap = tries + 1, taken.index(0, gap + 1)
            if gap + 2 * columns > len(taken):
                taken.extend(bytes(len(taken)))
        first = gap if tries > MOST_TRIES else first
        place_of[state] = gap - least
        places.add(gap - least)
        for letter in own:
            taken[gap - least + letter] = 1
    end = len(taken)  # states without a move
    row = np.full(end + columns, (1 << LETTER_BITS) - 1, dtype=np.int64)
    for state, place in place_of.items():
        for letter, target in moves[state].items():
            row[place + number[letter]] = place_of.get(target, end) << LETTER_BITS | number[letter]
    start = np.full(columns, place_of.get(0, end), dtype=np.int64)
    for letter, target in moves[0].items():
        start[number[letter]] = place_of.get(target, end)
    return row, start


class LanguageModel:
    """One automaton per language, as tables that many texts walk at once."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        letters = sorted(set("".join(samples.values())) | {" "})
        self.other, self.pad = len(letters), len(letters) + 1
        self.columns = len(letters) + 2
        self.space = letters.index(" ")
        self.code = np.full(0x110000, self.space, dtype=np.uint8 if self.columns < 256 else np.uint16)
        self.code[[chr(point).isalpha() for point in range(0x110000)]] = self.other
        self.code[[ord(letter) for letter in letters]] = range(len(letters))
        self.tables = [packed_moves(samples[language], letters, self.columns) for language in self.languages]
        self.weights = [math.log2(len(samples[language]) + 2) for language in self.languages]

    def letters(self, text: str) -> np.ndarray:
        """The codes of a text's lower-case letters, with one space for everything between them."""
        codes = self.code[np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")]
        spaces = codes == self.space
        spaces[1:] &= spaces[:-1]
        spaces[:1] = codes[:1] == self.space
        return codes[~spaces]

    def phrases(self, codes: list[np.ndarray]) -> np.ndarray:
        """Phrases of each text by language, weighted by what it takes to name one."""
        walks = np.array([-(-len(code) // WALK) for code in codes])
        grid = np.full((int(walks.sum()), WALK), self.pad, dtype=self.code.dtype)
        flat, row = grid.ravel(), 0
        for code, count in zip(codes, walks, strict=True):
            flat[row * WALK : row * WALK + len(code)] = code
            row += count
        steps = np.ascontiguousarray(grid.T)
        owner = np.repeat(np.arange(len(codes)), walks)
        found = np.zeros((len(codes), len(self.languages)))
        padding = np.bincount(owner, (grid == self.pad).sum(axis=1), len(codes))
        for language, ((moves, start), weight) in enumerate(zip(self.tables, self.weights, strict=True)):
            state, count = np.full(len(grid), start[self.other]), np.ones(len(grid), dtype=np.int64)
            for column in steps:
                move = moves[state + column]
                new = (move & (1 << LETTER_BITS) - 1) != column
                count += new
                state = np.where(new, start[column], move >> LETTER_BITS)
            found[:, language] = (np.bincount(owner, count, len(codes)) - padding) * weight
        return found

    def predict(self, texts: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Each text's language and how far it leads; of equals the first, ``und`` without a letter."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(self.letters(text))
            size += len(text)
            if size >= TEXT_CHARS:
                yield from self._predict(waiting)
                waiting, size = [], 0
        yield from self._predict(waiting)

    def _predict(self, codes: list[np.ndarray]) -> Iterator[tuple[str, float]]:
        if not codes:
            return
        found = self.phrases(codes)
        order = np.sort(found, axis=1)
        second = order[:, min(1, len(self.languages) - 1)]
        lead = 1 - order[:, 0] / np.maximum(second, 1e-9) if len(self.languages) > 1 else np.ones(len(codes))
        for code, best, score in zip(codes, np.argmin(found, axis=1), lead, strict=True):
            yield (self.languages[best], float(score)) if (code != self.space).any() else (UNKNOWN, 0.0)


@lru_cache(maxsize=1)
def _model(samples: tuple[tuple[str, str], ...]) -> LanguageModel:
    """The model of some samples, built once per Python worker."""
    return LanguageModel(dict(samples))


def language_samples(labelled: DataFrame) -> dict[str, str]:
    """A bounded sample of ``labelled`` (text, lang) per language.

    At most ``SAMPLE_TEXTS`` different texts with a letter, chosen by their
    hash, give a passage of up to ``PASSAGE_CHARS`` letters and spaces from
    anywhere in them. Copies of a text count once, so that a common one does
    not fill the sample.
    """
    texts = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.xxhash64("text").alias("hash")
    )
    chosen = Window.partitionBy("lang").orderBy("hash")
    few = texts.select("lang", "hash").distinct().withColumn("n", F.row_number().over(chosen)).where(F.col("n") <= SAMPLE_TEXTS)
    letters = F.trim(F.regexp_replace("text", r"\P{L}+", " "))
    places = F.greatest(F.lit(1), F.char_length(letters) - PASSAGE_CHARS + 1)
    passage = F.substring(letters, (F.pmod("hash", places) + 1).cast("int"), F.lit(PASSAGE_CHARS))
    # As many rows per language as the sample has passages, which every task gets anyway.
    passages = texts.join(F.broadcast(few), ["lang", "hash"]).groupBy("lang", "n").agg(F.min(passage).alias("text"))
    parts: dict[str, list[str]] = {}
    for row in passages.orderBy("lang", "n").toLocalIterator():
        parts.setdefault(row["lang"], []).append(plain(row["text"]))
    joined = {language: " ".join(found).strip() for language, found in parts.items()}
    return {language: text for language, text in joined.items() if text}


def identify_languages(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs`` (text, ...), from the whole text alone.

    ``score`` runs from 0 (two languages fit equally well) to 1. A text that is
    null or has no letter gets ``und`` and 0, and so does every text if there
    are no samples. Repeated rows are judged each for itself. Columns with the
    added names are replaced.
    """
    known = tuple(sorted(samples.items()))

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        whole = (text.as_py() or "" for text in texts)
        found = list(_model(known).predict(whole)) if known else [(UNKNOWN, 0.0)] * len(texts)
        languages = pa.array([language for language, _ in found], pa.string())
        return pa.StructArray.from_arrays([languages, pa.array([score for _, score in found], pa.float64())], ["lang_pred", "score"])

    # Called nondeterministic so that a filter on the answer doesn't ask a second time.
    judged = docs.drop("lang_pred", "score").withColumn("__found", predict.asNondeterministic()("text"))
    return judged.select("*", "__found.lang_pred", "__found.score").drop("__found")

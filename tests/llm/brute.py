"""Plain-Python answers that the text operators must match, and rows to try them on."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, id int, size string"


def made_up_documents(seed: int = 7, count: int = 120) -> list[tuple]:
    """Made-up rows: shared passages, copies, near copies, null, empty, blank and long texts, clashing columns."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(1, 6))) for _ in range(400)]
    passages = [" ".join(rng.choices(words, k=rng.randint(18, 60))) for _ in range(6)]
    texts: list[str | None] = [None, "", " \t\n", "...", "?! 12", "one", "One two", "é Ω 中文", "a b \x1c c", None]
    while len(texts) < count:
        kind = rng.random()
        if kind < 0.2 and texts[-1]:
            texts.append(re.sub(" ", "  ", texts[-1]))
        elif kind < 0.4:
            text = rng.choice(passages).split()
            text[rng.randrange(len(text))] = "changed"
            texts.append(" ".join(text))
        else:
            parts = [" ".join(rng.choices(words, k=rng.randint(1, 90))), rng.choice(passages)]
            texts.append(rng.choice(["\n", " ", "\r\n\t"]).join(rng.sample(parts, k=rng.randint(1, 2))))
    texts[20] = " ".join(rng.choices(words, k=9000))
    texts[21] = "word " * 50
    ids = rng.sample(range(-50, 5000), len(texts))
    sources = [None, "b", "a", "", "é", "b", "b", "b"]
    return [
        (i, text, rng.choice(["en", "fr", None]), rng.choice(sources), None, "clash", 1, "clash")
        for i, text in zip(ids, texts, strict=True)
    ]


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def without_repeats(rows: list[tuple], length: int) -> dict[int, tuple[int, int, str]]:
    """doc_id: words, removed words and what is left, by looking at every window in turn."""
    seen, found = set(), {}
    for doc, text in sorted((row[0], row[1]) for row in rows):
        own = words(text)
        gone = [False] * len(own)
        for start in range(len(own) - length + 1):
            window = tuple(own[start : start + length])
            if window in seen:
                gone[start : start + length] = [True] * length
            seen.add(window)
        found[doc] = (len(own), sum(gone), " ".join(w for w, g in zip(own, gone, strict=True) if not g))
    return found


def simhash(text: str | None, width: int) -> int:
    from xxhash import xxh64_intdigest

    own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not own:
        return 0
    width = min(width, len(own))
    hashes = [xxh64_intdigest(" ".join(own[i : i + width]).encode(), 42) for i in range(len(own) - width + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(ids: list[int], linked) -> dict[int, int]:
    """The smallest id that each id reaches, given a test for direct links."""
    root = {i: i for i in ids}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: top(i) for i in ids}


def digest(text: str | None) -> str:
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()


def made_up_vectors(seed: int = 3, count: int = 300, size: int = 64) -> list[tuple]:
    """Made-up vectors: copies, scaled copies, near copies in chains, and ones that link with nothing."""
    rng = np.random.default_rng(seed)
    rows = [rng.normal(size=size) for _ in range(count)]
    for i in range(0, count, 3):
        noise = rng.normal(size=size)
        rows[i] = rows[i // 2] + noise * np.linalg.norm(rows[i // 2]) / np.linalg.norm(noise) * rng.uniform(0, 0.4)
    rows[5], rows[7] = rows[6], rows[6] * 3
    odd = [None, [], [0.0] * size, [float("nan")] * size, [None] + [1.0] * (size - 1), [1.0] * 3, [float("inf")] * size]
    return [(i * 3, [float(x) for x in row], 0) for i, row in enumerate(rows)] + [
        (10_000 + i, vector, None) for i, vector in enumerate(odd)
    ]

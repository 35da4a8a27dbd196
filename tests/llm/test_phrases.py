"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter

import pytest

from tenderscope.llm import collocations as C


def made_up_texts(seed: int = 5) -> list[tuple]:
    """Made-up texts over few words, so that many phrases repeat, with odd rows among them."""
    rng = random.Random(seed)
    words = ["New", "York", "city", "the", "of", "é", "中文", "a\x1cb", "x"]
    rows = [(None, "en"), ("", "en"), (" ,;\t. ", None), ("The the THE the", None), ("one", "fr")]
    for _ in range(300):
        parts = rng.choices(words, weights=[3, 3, 2, 9, 6, 1, 1, 1, 2], k=rng.randint(1, 40))
        text = "".join(word + rng.choice([" ", " ", "  ", "\t", ", ", "\n", " ! "]) for word in parts)
        rows.append((text, rng.choice(["en", "en", "de", None])))
    rows.append((" ".join(rng.choices(words, k=5000)), "en"))
    return [(text, lang, i, "clash") for i, (text, lang) in enumerate(rows + rows[5:8])]


def expected(rows: list[tuple], least: int, most: int) -> list[tuple]:
    counts, sizes = Counter(), Counter()
    for text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            own = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(own)
            for length in (1, 2, 3):
                counts.update((lang or "und", tuple(own[i : i + length])) for i in range(len(own) - length + 1))
    found = []
    for (lang, phrase), a in counts.items():
        if len(phrase) == 1 or a < least:
            continue
        if len(phrase) == 2 and any(
            other == lang and len(longer) == 3 and n >= least and phrase in (longer[:2], longer[1:]) and 100 * n >= 50 * a
            for (other, longer), n in counts.items()
        ):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            left, right = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.append((lang, -score, -a, " ".join(phrase).encode(), left, right))
    answer, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= most:
            answer.append((lang, rank[lang], phrase.decode(), -a, left, right, sizes[lang], -score))
    return answer


@pytest.mark.parametrize("least, most, entries", [(10, 2000, 1 << 20), (3, 20, 40)])
def test_collocations(spark, monkeypatch, least, most, entries):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "text string, lang string, rank int, phrase string").repartition(3)
    monkeypatch.setattr(C, "MOST_ENTRIES", entries)
    found = [tuple(row) for row in C.collocations(docs, least, 50, most).orderBy("lang", "rank").collect()]
    assert found == expected(rows, least, most)
    assert len(found) > 30


def test_containers_burst_and_leave_in_whole_subtrees():
    rng = random.Random(1)
    keys = C.np.array([rng.randrange(1, 3000) << 2 * C.WORD_BITS | rng.randrange(9) for _ in range(60_000)])
    trie = C.PhraseTrie()
    for at in range(0, len(keys), 7000):
        trie.add(*C.np.unique(keys[at : at + 7000], return_counts=True))
    assert isinstance(trie.root, list)
    found = Counter()
    while trie.size:
        part, counts = trie.take_largest()
        assert not found.keys() & set(part.tolist())
        found.update(dict(zip(part.tolist(), counts.tolist(), strict=True)))
    assert found == Counter(keys.tolist())


def test_no_texts(spark):
    assert C.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0

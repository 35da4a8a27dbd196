"""Languages on held-out texts, and licences on written notices."""

import random
import re

import pytest

from tenderscope.llm.language import LanguageModel, identify_languages, language_samples, suffix_automaton
from tenderscope.llm.licences import MARKS, RULES, SENTENCES, recognise_licences


def test_automaton_accepts_exactly_the_substrings():
    text = "abracadabra banana"
    moves = suffix_automaton(text)

    def accepted(part: str) -> bool:
        state = 0
        for letter in part:
            if letter not in moves[state]:
                return False
            state = moves[state][letter]
        return True

    rng = random.Random(2)
    assert all(accepted(text[a:b]) for a in range(len(text)) for b in range(a, len(text) + 1))
    for _ in range(2000):
        part = "".join(rng.choices("abrcdn ", k=rng.randint(1, 5)))
        assert accepted(part) == (part in text)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose from the syllables of two invented languages."""
    rng = random.Random(4)
    syllables = {"xa": ["ka", "to", "mi", "ren", "su"], "xb": ["sch", "er", "ung", "ta", "ßo"]}

    def prose(language: str) -> str:
        return " ".join("".join(rng.choices(syllables[language], k=3)).capitalize() for _ in range(rng.randint(5, 900)))

    rows = [(i, prose(language), language, i % 4 == 0, "clash") for i, language in enumerate(["xa", "xb"] * 60)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, held_out boolean, score string")


def test_held_out_languages(spark, labelled):
    samples = language_samples(labelled.where("not held_out"))
    found = identify_languages(labelled.where("held_out"), samples).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 < r["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %&"), (4, "中文"), (5, "Kato " * 30000)], "doc_id int, text string")
    answers = {r["doc_id"]: r["lang_pred"] for r in identify_languages(odd, samples).collect()}
    assert [answers[i] for i in (1, 2, 3, 5)] == ["und", "und", "und", "xa"]
    assert answers[4] in ("xa", "xb")
    assert {r["lang_pred"] for r in identify_languages(odd, {}).collect()} == {"und"}
    assert identify_languages(odd.limit(0), samples).count() == 0


def phrases_of(text: str, sample: str) -> int:
    """Longest phrases of ``sample`` that ``text`` is cut into; a letter that the sample lacks is one."""
    count, phrase = 1, ""
    for letter in text:
        if phrase + letter in sample:
            phrase += letter
        else:
            count, phrase = count + 1, letter if letter in sample else ""
    return count


def test_phrases_are_counted_in_walks():
    rng = random.Random(6)
    samples = {"xa": " ".join("".join(rng.choices("abcde", k=5)) for _ in range(300)), "xb": "".join(map(chr, range(0x4E00, 0x5A00))) * 2}
    model = LanguageModel(samples)
    texts = ["".join(rng.choices("abcdez 中一丁", k=rng.randint(1, 900))) for _ in range(50)] + ["a", "q", "一丁七"]
    codes = [model.letters(text) for text in texts]
    found = model.phrases(codes)
    for text, counts in zip(texts, found, strict=True):
        letters = re.sub(" +", " ", text).lstrip()
        walks = [letters[at : at + 256] for at in range(0, len(letters), 256)]
        for language, weight, count in zip(model.languages, model.weights, counts, strict=True):
            assert count == pytest.approx(weight * sum(phrases_of(walk, samples[language]) for walk in walks))


def test_tables_do_not_grow_with_the_alphabet():
    rng = random.Random(8)
    letters = [chr(point) for point in range(0x4E00, 0x4E00 + 3000)]
    model = LanguageModel({"xz": "".join(rng.choices(letters, k=30_000))})
    assert sum(table.nbytes for table in model.tables[0]) < 20_000_000


def test_a_text_that_opens_with_digits_teaches_its_language(spark):
    rows = [("0123456789" * 100 + " " + "kato miren suka " * 40, "xa"), ("schung erta " * 50, "xb")]
    samples = language_samples(spark.createDataFrame(rows, "text string, lang string"))
    assert "kato miren suka" in samples["xa"] and "schung erta" in samples["xb"]


def test_copies_do_not_fill_a_sample(spark):
    rows = [(f"{word} {word}", "xa") for word in ("kato", "miren", "suka", "tomi", "renka")]
    copied = [(text, "xa") for text, _ in rows for _ in range(100)]
    assert language_samples(spark.createDataFrame(copied, "text string, lang string")) == language_samples(
        spark.createDataFrame(rows, "text string, lang string")
    )


def test_rules_use_known_sentences():
    import re

    assert {name for rule, _ in RULES for name in rule.split()} <= set(SENTENCES.values())
    assert all(re.search(MARKS, sentence) for sentence in SENTENCES)


def test_licences(spark):
    by_name = {}
    for sentence, name in SENTENCES.items():
        by_name.setdefault(name, sentence)
    wrapped = by_name["mit-grant"].replace(" copy", "\n    copy") + "\n\n" + by_name["mit-notice"]
    bsd = "\n".join([by_name["bsd-grant"], "1. " + by_name["bsd-source"], "2. " + by_name["bsd-binary"]])
    texts = {
        1: (None, None),
        2: ("", None),
        3: ("A licence is a thing of beauty.", None),
        4: ("Some title without an end\nReleased under the MIT License.\nmore", ["MIT"]),
        5: (wrapped, ["MIT"]),
        6: (bsd, ["BSD-2-Clause"]),
        7: (bsd + "\n3. " + by_name["bsd-endorse"], ["BSD-3-Clause"]),
        8: ("Licensed under CC BY-NC 4.0. Released under the MIT License.", ["CC-BY-NC-4.0", "MIT"]),
        9: (by_name["mit-notice"], None),
    }
    docs = spark.createDataFrame([(i, text, "clash") for i, (text, _) in texts.items()], "doc_id int, text string, licences string")
    found = {r["doc_id"]: r["licences"] for r in recognise_licences(docs).collect()}
    assert found == {i: licences for i, (_, licences) in texts.items() if licences}
    assert recognise_licences(docs.limit(0)).count() == 0


def test_wrapped_standard_notices(spark):
    import textwrap

    by_name = {}
    for sentence, name in SENTENCES.items():
        by_name.setdefault(name, sentence)
    # Copyright lines made up for the test.
    owner = "Copyright (c) 2020 J. Example\n"
    notices = {
        "MIT": ["MIT License\n\n" + owner, by_name["mit-grant"], "", by_name["mit-notice"]],
        "ISC": [owner, by_name["isc-grant"]],
        "GPL-2.0-or-later": [owner, by_name["gpl-2-or-later"], "", "This program is distributed in the hope"],
        "GPL-3.0-or-later": [owner, by_name["gpl-3-or-later"]],
        "MPL-2.0": [by_name["mpl-2-named"] + " If a copy of the MPL was not distributed with this file, You can obtain one."],
    }
    rows = []
    for name, parts in notices.items():
        for width in (30, 66, 79):
            lines = [line for part in parts for line in (part.rstrip().split("\n") if part.startswith(("MIT L", owner)) else textwrap.wrap(part, width) or [""])]
            rows += [(name, "\n".join(lines)), (name, "/*\n" + "\n".join(f" * {line}".rstrip() for line in lines) + "\n */\nint x;")]
    rows.append(("MIT", "// SPDX-License-Identifier: MIT\nint x;"))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id int, text string")
    found = {r["doc_id"]: r["licences"] for r in recognise_licences(docs).collect()}
    assert found == {i: [name] for i, (name, _) in enumerate(rows)}


def test_notices_that_share_sentences(spark):
    by_name = {name: sentence for sentence, name in SENTENCES.items()}
    two = "\n".join(by_name[name] for name in ("bsd-grant", "bsd-source", "bsd-binary"))
    three = two + "\n" + by_name["bsd-endorse"]
    texts = [two + "\n\n" + three, three + "\n\n" + two, three + "\n\n" + three]
    found = recognise_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    both = ["BSD-2-Clause", "BSD-3-Clause"]
    assert {r["doc_id"]: r["licences"] for r in found} == {0: both, 1: both, 2: ["BSD-3-Clause"]}

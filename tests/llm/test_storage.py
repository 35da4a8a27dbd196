"""Token shards, packing, sharding and mixing: exact round trips and stated balances."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from tenderscope.llm.jobs import vocabulary_file
from tenderscope.llm.mixing import mix_sources, mixed_documents, word_count
from tenderscope.llm.packing import fill_windows, pack_pieces, token_pieces
from tenderscope.llm.sharding import balanced_shards
from tenderscope.llm.tokens import WordEncoder
from tenderscope.llm.wavelet import WaveletMatrix, count_token, find_token, read_documents, write_token_shards
from tests.llm import brute


@pytest.fixture(scope="module")
def rows():
    return brute.made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, brute.SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def token_ids(rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_file())
    return {row[0]: [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1] for row in rows}


def test_word_by_word_encoding_is_the_tokenizers():
    from tokenizers import Tokenizer

    rng = np.random.default_rng(5)
    parts = [*"ab'sIß \t\n\x0b\x1c\x85 ́ÉΣςİ1½.,$…中😀‍﻿", "<|endoftext|>", "'re", "L'été,", "OK!!"]
    encoder, tokenizer = WordEncoder(vocabulary_file()), Tokenizer.from_file(vocabulary_file())
    texts = ["".join(rng.choice(parts, rng.integers(0, 20))) for _ in range(2000)]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(text.encode() for text in texts)]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("size,largest", [(0, 1), (1, 1), (513, 2), (3000, 49407)])
def test_wavelet_matrix(size, largest):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, largest, size).astype(np.uint32) % max(1, largest // 7 + 1)
    matrix = WaveletMatrix.build(ids)
    assert np.array_equal(matrix.ids(), ids)
    for at in range(0, size, 37):
        token = int(ids[at])
        nth = int((ids[:at] == token).sum())
        assert matrix.access(at) == token
        assert matrix.rank(token, at) == nth
        assert matrix.select(token, nth) == at
    assert matrix.rank(60000, size) == 0


def test_token_shards(spark, docs, token_ids, tmp_path):
    path = str(tmp_path / "shards")
    write_token_shards(docs, path, vocabulary_file(), 1, shard_bytes=20_000)
    files = [name for name in os.listdir(path) if name.endswith(".parquet")]
    found = sorted(read_documents(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted(token_ids)
    assert [r["start"] for r in found] == np.cumsum([0, *[r["n_tokens"] for r in found[:-1]]]).tolist()
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in found} == token_ids
    assert len(files) > 2
    token = Counter(t for ids in token_ids.values() for t in ids).most_common(3)[-1][0]
    places = {(i, at) for i, ids in token_ids.items() for at, t in enumerate(ids) if t == token}
    assert {tuple(r) for r in find_token(spark, path, token).collect()} == places
    assert count_token(spark, path, token) == len(places)


def test_ids_are_not_sent_around_when_shards_are_read(spark, tmp_path, capsys):
    path = str(tmp_path / "shards")
    write_token_shards(spark.createDataFrame([(1, "one"), (2, "two")], "doc_id long, text string"), path, vocabulary_file(), 1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for a folder too large to be broadcast
    try:
        read_documents(spark, path).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "hashpartitioning" not in plan


def first_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Windows that a piece-by-piece packing needs, the longest pieces first."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= length), len(rooms))
        rooms[at:at + 1] = [(rooms[at] if at < len(rooms) else capacity) - length]
    return len(rooms)


def test_packing_keeps_every_token_once(docs, token_ids):
    capacity = 128
    pieces = pack_pieces(token_pieces(docs, vocabulary_file(), 1, capacity), capacity).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece["doc_id"]].append(piece)
        by_sequence[piece["sequence_id"]].append(piece)
    for i, ids in token_ids.items():
        own = sorted(by_doc[i], key=lambda p: p["start"])
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == ids
        assert [p["start"] for p in own] == np.cumsum([0, *[p["length"] for p in own[:-1]]]).tolist()
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == np.cumsum([0, *[p["length"] for p in own[:-1]]]).tolist()
        assert sum(p["length"] for p in own) <= capacity
    assert len(by_sequence) <= first_fit_decreasing([piece["length"] for piece in pieces], capacity)


def test_windows_are_filled_as_closely_as_any_choice_could():
    rng = np.random.default_rng(1)
    for _ in range(30):
        counts = Counter(rng.integers(1, 21, 12).tolist())
        left = Counter(counts)
        for fill in fill_windows(counts, 20):
            longest = max(length for length, count in left.items() if count)
            others = Counter(left) - Counter({longest: 1})
            sums = {longest}
            for length in others.elements():
                sums |= {s + length for s in sums if s + length <= 20}
            assert sum(length * number for length, number in fill.take.items()) == max(sums)
            left -= Counter({length: fill.repeats * number for length, number in fill.take.items()})
        assert not +left


def test_shards_are_contiguous_and_even(spark, rows):
    sized = [(row[0], len((row[1] or "").encode()) + 1, "clash") for row in rows if len(row[1] or "") < 3000]
    found = balanced_shards(spark.createDataFrame(sized, "doc_id bigint, size bigint, slot string"), 4).collect()
    found.sort(key=lambda r: r["doc_id"])
    assert [r["doc_id"] for r in found] == sorted(row[0] for row in sized)
    assert [r["shard"] for r in found] == sorted(r["shard"] for r in found)
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(size for _, size, _ in sized)


def expected_targets(sizes: dict) -> dict:
    """Give shares by weight; cut a source at twice its size and share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:
        rest = total - sum(2 * sizes[s] for s in full)
        level = rest / (sum(weight[s] for s in names if s not in full) or 1)
        over = {s for s in names if s not in full and weight[s] * level > 2 * sizes[s]}
        if not over:
            return {s: 2.0 * sizes[s] if s in full else weight[s] * level for s in names}
        full |= over


def test_mix_meets_its_targets(docs, rows):
    sized = docs.drop("size").withColumn("size", word_count())
    mix = mix_sources(sized, block_words=300)
    found = mix.collect()
    sizes, taken, shards = Counter(), Counter(), Counter()
    for r in found:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert r["taken"] == sum(d["words"] for d in r["draws"]) <= 2 * r["size"]
        assert r["size"] == len(brute.words(r["text"]))
        shards.update(d["shard"] for d in r["draws"])
    assert sorted(r["doc_id"] for r in found) == sorted(row[0] for row in rows)
    targets = expected_targets(sizes)
    for r in found:
        assert r["target"] == pytest.approx(targets[r["source"]])
        assert r["source_size"] == sizes[r["source"]]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    assert set(shards) == set(range(8))
    again = {r["doc_id"]: r["draws"] for r in mix_sources(sized.repartition(7), block_words=300).collect()}
    assert again == {r["doc_id"]: r["draws"] for r in found}
    drawn = mixed_documents(mix).collect()
    wanted = Counter(r["doc_id"] for r in found for d in r["draws"] if 2 * d["words"] >= r["size"])
    assert Counter(r["doc_id"] for r in drawn) == wanted
    assert {(r["doc_id"], r["text"]) for r in drawn} <= {(row[0], row[1]) for row in rows}
    assert sum(1 for r in found for d in r["draws"] if d["words"] < r["size"]) <= len(targets)


def test_empty_tables_and_repeated_rows(spark, rows, tmp_path):
    none = spark.createDataFrame([], brute.SCHEMA)
    twice = spark.createDataFrame([*rows[:12], *rows[:12], (None, "nobody's text", *rows[0][2:])], brute.SCHEMA)
    for name, part, count in (("none", none, 0), ("twice", twice, 25)):
        write_token_shards(part, str(tmp_path / name), vocabulary_file(), 1)
        assert read_documents(spark, str(tmp_path / name)).count() == count
        assert pack_pieces(token_pieces(part, vocabulary_file(), 1, 2048), 2048).count() >= count
        sized = part.drop("size").withColumn("size", word_count())
        assert balanced_shards(sized, 8).count() == count
        assert mix_sources(sized).count() == count

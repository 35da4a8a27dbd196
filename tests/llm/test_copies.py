"""Exact copies, near copies, repeated passages and near-identical vectors against plain Python."""

from collections import defaultdict

import numpy as np
import pytest

from tenderscope.llm.digests import DigestIndex, mark_copies
from tenderscope.llm.graph import components
from tenderscope.llm.repeats import COVER, PERIOD, remove_repeats
from tenderscope.llm.simhash import band_keys, close_pairs, near_copies
from tenderscope.llm.vectors import near_vectors
from tests.llm import brute


@pytest.fixture(scope="module")
def rows():
    return brute.made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, brute.SCHEMA).repartition(3)


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("slice_bytes", [1 << 23, 4000])
def test_repeated_passages(docs, rows, slice_bytes):
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in remove_repeats(docs, 20, slice_bytes).collect()}
    expected = brute.without_repeats(rows, 20)
    assert found == expected
    assert sum(removed for _, removed, _ in expected.values()) > 500


def test_near_copies(docs, rows):
    found = {r["doc_id"]: r for r in near_copies(docs, 3, 3).collect()}
    prints = {row[0]: brute.simhash(row[1], 3) for row in rows}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in found.items()} == prints
    expected = brute.reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r["component_id"] for i, r in found.items()} == expected


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_bit_planes_find_all_close_pairs(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    for i in range(1, 200):
        for bit in rng.choice(64, rng.integers(0, 7), replace=False):
            prints[i] = prints[i // 2] ^ np.uint64(1 << int(bit)) if bit % 2 else prints[i]
    found = {pair for a, b in close_pairs(prints[:170], prints, radius) for pair in zip(a.tolist(), b.tolist(), strict=True)}
    assert found == {(a, b) for a in range(170) for b in range(300) if int(prints[a] ^ prints[b]).bit_count() <= radius}


@pytest.mark.parametrize("bits", [1, 7, 16, 20, 30])
def test_close_fingerprints_share_a_key(spark, bits):
    rng = np.random.default_rng(bits)
    rows = []
    for i in range(200):
        value = int(rng.integers(0, 1 << 63))
        near = value
        for bit in rng.choice(64, 3, replace=False):
            near ^= 1 << int(bit)
        rows += [(i, value), (i, near - (1 << 64) if near >> 63 else near)]
    keyed = spark.createDataFrame(rows, "pair int, fingerprint bigint").select("pair", *[k.alias(f"k{i}") for i, k in enumerate(band_keys(bits, 3))])
    keys = defaultdict(list)
    for row in keyed.collect():
        keys[row["pair"]].append(set(row[1:]))
    assert all(a & b for a, b in keys.values())


def test_exact_copies_across_runs(spark, docs, rows, tmp_path):
    index = DigestIndex("digests_of_a_test", str(tmp_path / "index"), 4)
    early = docs.where("doc_id % 2 = 0")
    known = {}
    for part, taken in ((early, [r for r in rows if r[0] % 2 == 0]), (docs, rows)):
        groups = defaultdict(list)
        for row in taken:
            groups[brute.digest(row[1])].append(row[0])
        for key, ids in groups.items():
            known.setdefault(key, min(ids))
        found = {r["doc_id"]: tuple(r)[1:] for r in mark_copies(part, index).collect()}
        digests = {row[0]: brute.digest(row[1]) for row in taken}
        assert found == {i: (known[d], len(groups[d]), known[d] == i, d) for i, d in digests.items()}
    stored = {r["text_sha256"]: r["keep_id"] for r in index.open(spark).collect()}
    assert stored == known
    spark.sql(f"DROP TABLE {index.name}")


def test_near_vectors(spark):
    rows = brute.made_up_vectors()
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in near_vectors(vectors).collect()}
    sound = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v, label in rows if label == 0]
    unit = {i: v / np.linalg.norm(v) for i, v in sound}
    links = {i: sum(float(unit[i] @ unit[j]) >= 0.95 for j in unit if j != i) for i in unit}
    assert {i: r["n_links"] for i, r in found.items()} == {i: links.get(i, 0) for i, _, _ in rows}
    expected = brute.reachable(list(unit), lambda a, b: float(unit[a] @ unit[b]) >= 0.95)
    assert {i: r["component_id"] for i, r in found.items()} == {i: expected.get(i, i) for i, _, _ in rows}
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())


def test_links_across_cell_borders(spark, monkeypatch):
    monkeypatch.setattr("tenderscope.llm.vectors.PART_SIZE", 150)
    rng = np.random.default_rng(8)
    flat = rng.normal(size=(1500, 3)) @ rng.normal(size=(3, 64))
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(flat)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    unit = flat / np.linalg.norm(flat, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert {r["vec_id"]: r["n_links"] for r in found} == dict(enumerate(links.tolist()))


def test_vectors_of_several_lengths(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0, 4.0, 5.0]), (3, [1.0, 2.1]), (4, [3.0, 4.0, 5.1]), (5, [3.0, 4.1, 5.0]), (6, [1.0])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {
        1: (1, 1), 2: (2, 2), 3: (1, 1), 4: (2, 2), 5: (2, 2), 6: (0, 6)
    }


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 400)] + [(500, 500), (7, 3)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 400)}


def test_empty_tables_and_repeated_rows(spark, rows, tmp_path):
    none = spark.createDataFrame([], brute.SCHEMA)
    twice = spark.createDataFrame([*rows[:12], *rows[:12], (None, "nobody's text", *rows[0][2:])], brute.SCHEMA)
    index = DigestIndex("digests_of_odd_rows", str(tmp_path / "index"), 2)
    for part, count in ((none, 0), (twice, 25)):
        assert remove_repeats(part).count() == count
        assert near_copies(part, 3, 3).count() == count
        assert mark_copies(part, index).count() == count
        vectors = part.selectExpr("doc_id as vec_id", "array(cast(doc_id as float)) as embedding")
        assert near_vectors(vectors).count() == count
    spark.sql(f"DROP TABLE {index.name}")

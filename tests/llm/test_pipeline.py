"""The corpus pipeline on rows made up for the test."""

from collections import Counter

import corpus_pipeline
from tests.llm import brute


def test_pipeline_stages(spark, tmp_path):
    rows = [(i, text, lang, source, len(text or "")) for i, text, lang, source, *_ in brute.made_up_documents()]
    rows += [rows[40], rows[41], (None, "A text of nobody", "en", None, 16), (rows[50][0], "Another text", "fr", "a", 12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, "")
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        left[name] = docs.collect()
        if name != "packing":
            assert docs.columns == before.columns
    lettered = [row for row in rows if any(c.isalpha() for c in row[1] or "")]
    assert Counter(r["text"] for r in left["languages"]) == Counter(row[1] for row in lettered)
    first = {}
    for row in lettered:
        key = brute.digest(row[1])
        first[key] = min(first.get(key, row[0]), row[0]) if row[0] is not None else None
    assert Counter((brute.digest(r["text"]), r["doc_id"]) for r in left["exact copies"]) == Counter(first.items())
    prints = {r["doc_id"]: brute.simhash(r["text"], 3) for r in left["exact copies"] if r["doc_id"] not in (None, rows[50][0])}
    groups = brute.reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    kept = {r["doc_id"] for r in left["near copies"]}
    assert kept - {None, rows[50][0]} == set(groups.values())
    words = sum(len(brute.words(r["text"])) for r in left["near copies"])
    largest = {}  # a source misses its target by half a document at most
    for r in left["near copies"]:
        largest[r["source"]] = max(largest.get(r["source"], 0), len(brute.words(r["text"])))
    mixed = sum(len(brute.words(r["text"])) for r in left["source mix"])
    assert abs(mixed - 1.5 * words) <= 5 + sum(largest.values()) / 2
    assert {(r["doc_id"], r["text"]) for r in left["source mix"]} <= {(r["doc_id"], r["text"]) for r in left["near copies"]}
    assert sum(p["length"] for p in left["packing"] if p["start"] == 0) > 0
    assert sum(p["doc_tokens"] for p in left["packing"] if p["start"] == 0) == sum(p["length"] for p in left["packing"])


def test_documents_without_labels_stay(spark):
    rows = [(1, "Some text", None), (2, "中文", None), (3, "12 %&", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_languages(spark, docs, "").collect()} == {1, 2}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0

"""Slices of consecutive ids hold what they may, wherever the long texts lie."""

from tenderscope.llm.slices import id_slices


def test_no_slice_exceeds_its_goal_by_more_than_a_document(spark):
    # Made up for the test: 60 long texts in a row among short, empty and null ones.
    sizes = {i: 40_000 if 300 <= i < 360 else i % 7 for i in range(1000)}
    rows = [(i * 10, None if size == 3 else "x" * size) for i, size in sizes.items()]
    found = id_slices(spark.createDataFrame([*rows, (None, "y")], "doc_id long, text string").repartition(5), 100_000).collect()
    held: dict[int, list] = {}
    for row in found:
        held.setdefault(row.slice, []).append((row.doc_id or 0, len(row.text or "")))
    assert max(sum(size for _, size in docs) for docs in held.values()) < 140_000
    assert sorted(held) == list(range(len(held))) and len(held) >= 20
    for earlier, later in zip(sorted(held), sorted(held)[1:]):
        assert max(held[earlier])[0] < min(held[later])[0]
    assert next(row.slice for row in found if row.doc_id is None) == 0


def test_empty_tables_and_repeated_ids(spark):
    assert id_slices(spark.createDataFrame([], "doc_id long, text string"), 10).count() == 0
    same = spark.createDataFrame([(5, "x" * 9)] * 4 + [(6, None)], "doc_id long, text string")
    assert len({row.slice for row in id_slices(same, 10).collect() if row.doc_id == 5}) == 1

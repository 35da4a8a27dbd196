"""Near-identical vectors: spherical k-means cells, then blocked cosine products in each cell."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderscope.llm.graph import components, local_components
from tenderscope.sources.tables import stored

# Vectors that the cell centres are fitted on, for each centre.
SAMPLE_PER_CELL = 64
# About the most vectors of one part of a cell, and rows of one product.
PART_SIZE = 8192
PRODUCT_ROWS = 256


def unit_rows(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of equal length as rows of length 1 in double precision."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(rows: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means: unit centres that the rows are grouped around by cosine."""
    centres = rows[np.linspace(0, len(rows) - 1, cells).astype(int)]
    for _ in range(rounds):
        home = np.argmax(rows @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return np.unique(centres, axis=0)


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    Vectors whose cosine is at least ``least`` are linked, whatever the other
    columns say. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest vec_id reachable over links, and only the
    vector of that id is kept.

    Equal vectors are compared once. Cells are dealt into parts of about
    ``PART_SIZE`` vectors, and every two parts are compared with each other. A
    vector goes only to the comparisons with cells that a vector linked to it
    can lie in: the sine of the angle between linked vectors is at most
    sqrt(1 - least^2), so no link is missed. Vectors that spread evenly in many
    dimensions can have links in every cell and are then all compared.

    Only vectors with equally many components are compared. A vector that is
    null, zero, or holds null or non-finite components has no links. Rows that
    repeat a vec_id are one node of the links. An empty table gives an empty
    result.
    """
    vectors = vectors.select("vec_id", "embedding")
    sound = vectors.where(
        "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
        " and exists(embedding, x -> x <> 0)"
    )
    classes = stored(sound.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    length = F.size("embedding")
    # The first cell and the centres of the vectors of each length.
    fitted: dict[int, tuple[int, np.ndarray]] = {}
    total = 0
    for size, count in sorted(classes.groupBy(length).count().collect()):
        cells = min(math.ceil(math.sqrt(count) / 8), math.ceil(count / PART_SIZE))
        centres = np.zeros((1, size))
        if cells > 1:
            sample = classes.where(length == size).select("embedding").orderBy(F.xxhash64("embedding"), "embedding")
            centres = fit_centres(unit_rows(sample.limit(cells * SAMPLE_PER_CELL).toArrow()["embedding"], size), cells)
        fitted[size] = total, centres
        total += len(centres)
    reach = math.sqrt(1 - max(0.0, least) ** 2)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]]:
        """Vectors of one length at a time, with their length, cosines to its centres and nearest centre."""
        for batch in batches:
            sizes = pc.list_value_length(batch["embedding"]).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                alike = batch.filter(pa.array(sizes == size))
                scores = unit_rows(alike["embedding"], size) @ fitted[size][1].T
                yield alike, size, scores, np.argmax(scores, axis=1)

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, size, _, home in scored(batches):
            yield pa.RecordBatch.from_arrays([pa.array(fitted[size][0] + home)], ["cell"])

    members = classes.where("id is not null").select("embedding", "id", "copies", F.xxhash64(F.lit("part"), "id").alias("deal"))
    held = np.zeros(total, dtype=np.int64)
    for row in members.select("embedding").mapInArrow(homes, "cell bigint").groupBy("cell").count().collect():
        held[row["cell"]] = row["count"]
    parts = np.maximum(1, -(-held // PART_SIZE))
    first_part = np.cumsum(parts) - parts

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, size, scores, home in scored(batches):
            start, centres = fitted[size]
            gaps = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[home]
            lead = scores[np.arange(len(home)), home][:, None] - scores
            own = first_part[start + home] + batch["deal"].to_numpy() % parts[start + home]
            owner = np.repeat(np.arange(len(centres)), parts[start : start + len(centres)])
            row, other = np.nonzero((lead <= reach * gaps + 1e-7)[:, owner])
            own, other = own[row], other + first_part[start]
            taken = batch.select(["embedding", "id", "copies"]).take(pa.array(row))
            columns = [pa.array(part) for part in (np.minimum(own, other), np.maximum(own, other), own)]
            yield pa.RecordBatch.from_arrays([*columns, *taken.columns], ["first", "second", "part", "embedding", "id", "copies"])

    def compare(group: pa.Table) -> pa.Table:
        rows, ids = unit_rows(group["embedding"], len(group["embedding"][0])), group["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        rows, ids = rows[order], ids[order]
        copies, part = (group[name].to_numpy()[order] for name in ("copies", "part"))
        first, second = group["first"][0].as_py(), group["second"][0].as_py()
        left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
        others = rows[right]
        links, label = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for at in range(0, len(left), PRODUCT_ROWS):
            # Within one part, each pair is met once.
            start = at if first == second else 0
            near = rows[left[at : at + PRODUCT_ROWS]] @ others[start:].T >= least
            a, b = np.nonzero(np.triu(near, 1) if first == second else near)
            a, b = left[a + at], right[b + start]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            label = local_components(len(ids), label[a], label[b])[label]
        found = links > 0
        return pa.table({"id": ids[found], "links": links[found], "root": ids[label][found]})

    kind = vectors.schema["embedding"].dataType.simpleString()
    schema = f"first bigint, second bigint, part bigint, embedding {kind}, id bigint, copies bigint"
    pairs = members.mapInArrow(place, schema).groupBy("first", "second")
    links = stored(pairs.applyInArrow(compare, "id bigint, links bigint, root bigint"), "links")
    found = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = (
        classes.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(found, F.col("id") == F.col("node"), "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return vectors.join(stored(named, "vector-classes"), "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )

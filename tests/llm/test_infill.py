"""Fill-in-the-middle texts against a plain-Python version."""

import hashlib
import re

from pyspark.sql import functions as F

from tenderscope.llm.infill import fill_in_middle, restored
from tests.llm import brute


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if draws[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored(spark):
    made_up = [(row[0], row[1]) for row in brute.made_up_documents()]
    odd = [" a", "a \n", " ", "<P> marked", "x<M>", "< P>", "😀 é 中 文", "\x1c b\x85c", "word " * 40_000, None, ""]
    made_up += [(9000 + 31 * turn + i, text) for turn in range(9) for i, text in enumerate(odd)]
    made_up += [(None, "without a number"), made_up[11], made_up[11]]
    docs = spark.createDataFrame([(*row, 0, "clash") for row in made_up], "doc_id bigint, text string, n int, form string")
    found = fill_in_middle(docs).withColumn("back", restored(F.col("text"), F.col("form"))).collect()
    rows = sorted((str(r["doc_id"]), r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["text"], r["back"]) for r in found)
    answer = sorted((str(doc), *expected(doc, text), text or "") for doc, text in made_up)
    assert [tuple(map(str, row)) for row in rows] == [tuple(map(str, row)) for row in answer]
    assert {row[2] for row in rows} == {"plain", "spm", "psm"}
    assert fill_in_middle(docs.limit(0)).count() == 0

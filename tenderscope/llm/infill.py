"""Fill-in-the-middle training texts: a text's middle moves behind what surrounds it."""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# A token is a word with the white space before it, or white space that no word follows.
TOKENS = r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+"


CUTS = StructType().add("n", LongType()).add("first", LongType()).add("second", LongType())


@lru_cache(maxsize=1)
def _tokens():
    import regex

    return regex.compile(TOKENS)


@F.pandas_udf(CUTS)
def token_cuts(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Tokens of each text, and where the draws ``one`` and ``other`` (modulo n + 1 tokens) cut it, in order.

    One match of the whole text keeps where each of its tokens ends.
    """
    rows = []
    for value, a, b in zip(text, one, other, strict=True):
        ends = [0, *_tokens().fullmatch(value).ends(1)] if value else [0]
        first, second = sorted((a % len(ends), b % len(ends)))
        rows.append((len(ends) - 1, ends[first], ends[second]))
    return pd.DataFrame(rows, columns=["n", "first", "second"])


def restored(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made of."""
    parts = F.split(output, "<[PSM]>", -1)
    prefix, suffix = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``rate`` percent of ``docs`` (doc_id, text, ...) for learning to fill in a missing middle.

    Two random cuts between tokens part a text in prefix, middle and suffix.
    Of the rearranged texts, ``suffix_first`` percent name the suffix first.
    Replaces ``text`` by the result and adds n (tokens), form (``plain``,
    ``psm`` or ``spm``), prefix_chars and middle_chars (null if plain).

    The draws depend on ``seed`` and doc_id alone, so rows that repeat a doc_id
    are cut alike if their texts are equal; a null doc_id draws like an empty
    one. An empty or null text stays plain and empty, and a text that holds one
    of the marks stays plain. Columns with the added names are replaced.
    """
    docs = docs.drop("n", "form", "prefix_chars", "middle_chars")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | text.rlike("<[PSM]>") | (draws[2] % 100 >= rate)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    cut = docs.withColumn("text", text).withColumn("form", form).withColumn("__cut", token_cuts(text, draws[0], draws[1]))
    first, length = F.col("__cut.first"), F.col("__cut.second") - F.col("__cut.first")
    prefix = F.substring("text", F.lit(1), first.cast("int"))
    middle = F.substring("text", (first + 1).cast("int"), length.cast("int"))
    suffix = F.substring("text", (F.col("__cut.second") + 1).cast("int"), F.char_length("text"))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    moved = F.col("form") != "plain"
    return cut.select(
        *[output.alias("text") if name == "text" else F.col(name) for name in docs.columns],
        F.col("__cut.n").alias("n"), "form",
        F.when(moved, first).alias("prefix_chars"), F.when(moved, length).alias("middle_chars"),
    )

"""From stored documents to packed training windows.

Documents without a language go, each text stays once, each group of near
copies keeps one document, the sources are mixed to their target weights, and
the mix is packed into token windows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.llm import jobs
from tenderscope.llm.digests import DigestIndex, drop_copies
from tenderscope.llm.language import UNKNOWN, identify_languages, language_samples
from tenderscope.llm.mixing import mix_sources, mixed_documents, word_count
from tenderscope.llm.packing import pack_pieces, token_pieces
from tenderscope.llm.simhash import drop_near_copies
from tenderscope.sources.tables import run_dir, stored


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents in which no language can be told: null texts and texts without a letter.

    Without labelled text to learn languages from, the same documents go.
    """
    samples = language_samples(docs.select("text", "lang"))
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = identify_languages(docs, samples).where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)
    with jobs.small_batches(spark):
        return stored(known, "known-languages")


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each text once, against a digest index that starts empty."""
    return drop_copies(docs, DigestIndex(f"digests_{uuid.uuid4().hex[:12]}", run_dir(spark, "digest-index")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of three-word shingles differ in at most three bits."""
    with jobs.small_batches(spark):
        return drop_near_copies(docs, 3, 3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw from each source what its weight asks for; a document stands whole, once for every time it is drawn."""
    drawn = mixed_documents(mix_sources(docs.withColumn("size", word_count())))
    return drawn.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of every drawn document in windows of 2,048."""
    pieces = token_pieces(docs, jobs.vocabulary_file(), jobs.END_ID, jobs.WINDOW)
    with jobs.small_batches(spark):
        return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), jobs.WINDOW)


STAGES = [
    ("languages", keep_languages),
    ("exact copies", keep_one_of_equal_texts),
    ("near copies", keep_one_of_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order to the documents of a folder; each reads what the last one wrote."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

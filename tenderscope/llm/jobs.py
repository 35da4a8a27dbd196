"""The text operators applied to a folder of stored tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderscope.llm import (
    collocations,
    digests,
    infill,
    language,
    licences,
    mixing,
    packing,
    personal,
    repeats,
    sharding,
    simhash,
    vectors,
    wavelet,
)
from tenderscope.sources.tables import run_dir, stored, table_path

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
WINDOW = 2048
# Documents that Python tasks receive at a time, by number and by size.
BATCH_ROWS = 500
BATCH_BYTES = "8m"


def vocabulary_file() -> str:
    """The word-end BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Pass texts to Python in small batches while the steps within run, which bounds its memory."""
    sizes = {"spark.sql.execution.arrow.maxRecordsPerBatch": BATCH_ROWS, "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
    before = {name: spark.conf.get(name) for name in sizes}
    for name, size in sizes.items():
        spark.conf.set(name, size)
    try:
        yield
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents; sets the session to pass texts to Python in small batches, which bounds its memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(table_path(folder, "documents"))


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as wavelet-matrix token shards and read them back: place, length and checksum."""
    path = f"{run_dir(spark, 'token-shards')}/shards"
    wavelet.write_token_shards(documents(spark, folder), path, vocabulary_file(), END_ID)
    read = wavelet.read_documents(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight contiguous shards of all documents with near-equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.balanced_shards(rows, 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_identical_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95, and the one that stays of each."""
    return vectors.near_vectors(spark.read.parquet(table_path(folder, "embeddings")), 0.95)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in token windows of 2,048."""
    pieces = packing.token_pieces(documents(spark, folder), vocabulary_file(), END_ID, WINDOW)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(pieces, WINDOW).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix takes of every document, with sources weighted 5, 2, 1 in turn."""
    rows = stored(documents(spark, folder).select("doc_id", "source", mixing.word_count().alias("size")), "sizes")
    mix = mixing.mix_sources(rows)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "draws")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that carry a known licence sentence, and the licences they name."""
    return licences.recognise_licences(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    rows = documents(spark, folder).select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    samples = language.language_samples(rows.where(~F.col("held_out")).select("text", "lang"))
    found = language.identify_languages(rows.select("doc_id", "held_out", "text"), samples)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 20 words that stand earlier are removed."""
    left = repeats.remove_repeats(documents(spark, folder), 20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose SimHash fingerprints of three-word shingles differ in at most three bits."""
    found = simhash.near_copies(documents(spark, folder), 3, 3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with the same text, by way of a new digest index."""
    index = digests.DigestIndex(f"digests_{uuid.uuid4().hex[:12]}", run_dir(spark, "digest-index"))
    marks = digests.mark_copies(documents(spark, folder), index)
    index.close(spark)
    return marks


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.collocations(documents(spark, folder), least=10, covered=50, most=2000)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, and how much of each kind the strict patterns find."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = personal.personal_spans(docs, personal.learn_spans(docs))
    sure = F.filter("spans", lambda span: span["sure"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(sure, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for filling in its middle, with checksums of the result and of the text restored from it."""
    moved = infill.fill_in_middle(documents(spark, folder), seed=42, rate=50, suffix_first=80)
    back = infill.restored(F.col("text"), F.col("form"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"),
    )

"""The operators applied to the tables of a folder: each function takes ``(spark, folder)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm import (
    fingerprints, language, mixing, near_texts, planned_packing, repeats, retrieval_packing, shards, token_matrix, toxicity, vector_codes,
    vectors)
from paystream.session import shared_dir

SHARDS = 40
WORD_TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder.  Batches for Python are bounded by bytes, as texts may be very long."""
    shared_dir(spark)  # registers a checkpoint folder if the session has none
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the documents that aren't held out."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(docs.filter(~F.coalesce(held_out, F.lit(False))))
    return language.identify_languages(docs.withColumn("held_out", held_out), model, keep=("doc_id", "held_out"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited forms."""
    return fingerprints.compare_edits(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 in turn takes."""
    docs = read(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"))
    return mixing.mix_sources(docs, tie=("doc_id", "text_hash")).select("doc_id", "size", "source_size", "target", "taken")


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 contiguous shards of nearly equal bytes.

    They are ordered by a hash of their text, which puts a cross-section of
    the corpus into each shard and copies of a text next to each other."""
    docs = read(spark, folder, "documents").select(
        "doc_id", shards.text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    placed = shards.balanced_shards(docs, "size", ["text_hash", "text_crc32", "doc_id"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def word_tokenizer() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names, which every node must have."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def token_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids, packed into windows of 2048."""
    return token_matrix.pack_token_matrix(read(spark, folder, "documents"), word_tokenizer())


def related_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4096 ids, next to related ones; a checksum stands for each piece's ids."""
    packed = retrieval_packing.pack_related(read(spark, folder, "documents"), word_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of toxicity of each document, learned from the labelled ones."""
    docs = read(spark, folder, "documents")
    return toxicity.grade_severity(docs, toxicity.fit_severity(docs, read(spark, folder, "labels")))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of the same label with a cosine of at least 0.98: links, and one kept vector for each group."""
    return vectors.near_vectors(read(spark, folder, "embeddings"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose sets of four-word shingles are at least 80 % alike: one kept document for each group."""
    return near_texts.near_texts(read(spark, folder, "documents"), length=4).drop("text_hash")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document when all strings of 200 bytes that occur more than once are removed."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    spans = repeats.repeated_spans(docs).select(
        "text_hash", F.size("starts").alias("n_spans"), F.octet_length("kept").alias("n_kept"), F.sha2("kept", 256).alias("sha256"))
    whole = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.octet_length(whole).cast("bigint").alias("n_bytes"), F.sha2(whole, 256).alias("whole_sha256"))
            .join(spans, "text_hash", "left")
            .select("doc_id", "n_bytes", F.coalesce(F.col("n_bytes") - F.col("n_kept"), F.lit(0)).alias("n_removed"),
                    F.coalesce("n_spans", F.lit(0)).cast("bigint").alias("n_spans"), F.coalesce("sha256", "whole_sha256").alias("kept_sha256")))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings as codes of four bytes, what each loses, and the loss summed over each label."""
    coded, codebooks = vector_codes.vector_codes(read(spark, folder, "embeddings").select("vec_id", "label", "embedding"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    codes = coded.select("row.vec_id", "row.label", code.alias("code"), "error").checkpoint()
    losses = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    return (codes.join(losses, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def fewest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in few sequences of at most 4096 ids; a checksum stands for each piece's ids."""
    packed = planned_packing.pack_planned(read(spark, folder, "documents"), word_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

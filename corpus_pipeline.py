"""From raw documents to training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents that it
keeps, with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.llm import language, mixing, near_texts, queries, repeats, retrieval_packing
from paystream.session import new_work_dir

#: A text with a smaller share of known n-grams is in none of the known languages.
LEAST_SCORE = 0.3


def _sized(docs: DataFrame) -> DataFrame:
    """The number of characters brought up to date after a change of the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts in none of the languages that the labels name."""
    model = language.fit_languages(docs)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("text"))
    return language.identify_languages(rows, model, keep=("row",)).filter(F.col("score") >= LEAST_SCORE).select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: five-word shingles, 80 % alike."""
    return near_texts.one_of_each(docs)


def fresh_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 200 bytes and more that occur elsewhere, and documents of which nothing is left."""
    return _sized(repeats.without_repeats(docs)).filter(F.col("text").rlike(mixing.WORD))


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take as many words of each source as its weight asks for, repeating small sources up to three times."""
    return _sized(mixing.mixed_texts(docs))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 4096 token ids, next to related ones."""
    return retrieval_packing.pack_related(docs, queries.word_tokenizer())


STAGES = [
    ("language", known_languages),
    ("near-duplicates", distinct_texts),
    ("repeated passages", fresh_passages),
    ("source mix", weighted_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each one's result is written to the shared folder and read by the next."""
    docs = queries.read(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs

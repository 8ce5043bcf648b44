"""Mixing sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm.totals import running_totals

WORD = r"[^\x20\x09-\x0D]+"
#: The places after each word.
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
#: No text is used more often than this.
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Words of a text; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def rotating_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weigh the sources, in code-point order with the null source last, by the cycle's values in turn."""
    ranked = running_totals(sources.withColumn("_one", F.lit(1)), "_one", ["_no_source", "_source"])
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return ranked.select("_no_source", "_source", "source_size",
                         F.get(weights, (F.col("position") % len(cycle)).cast("int")).alias("weight"))


def share_out(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target``: the total size shared by weight, no source above ``max_epochs`` times its own size.

    What a source can't take is shared again among the others by weight, until
    all fit.  Each pass over the sources returns two sums to the driver."""
    cap = F.col("source_size") * max_epochs
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    per_weight, previous = 0.0, -1.0
    while per_weight > previous:
        previous = per_weight
        full = cap <= F.col("weight") * F.lit(previous)
        taken, open_weight = sources.agg(F.coalesce(F.sum(F.when(full, cap)), F.lit(0)),
                                         F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        per_weight = max(previous, (total - taken) / open_weight) if open_weight else previous
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(per_weight)))


def mix_sources(rows: DataFrame, source: str = "source", size: str = "size", tie: tuple[str, ...] = ("doc_id",),
                seed: int = 0, weigh=rotating_weights, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How much of each row a mix with the given source weights takes.

    ``weigh`` gets one row a source (``_no_source``, ``_source``,
    ``source_size``) and adds ``weight``.  Every source's rows get hash-random
    keys, are range-sorted by them, and are cut at the source's exact budget by
    running totals of their sizes; whole epochs come before the cut.  Adds
    ``source_size``, ``target`` and ``taken``, which counts repeats and sums
    to the target, rounded, in each source.  The last row before a cut may be
    taken in part.  Rows of size 0 take nothing.  The keys depend on the seed and
    the ``tie`` columns only, so reruns agree; rows equal in all of them are
    interchangeable.  Other columns are dropped, and an empty table stays empty."""
    keyed = rows.select(
        *dict.fromkeys((*tie, source)), F.col(size).alias("_size"),
        F.col(source).isNull().alias("_no_source"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("_source"),
        F.xxhash64(F.lit(seed), *tie).alias("_key"))
    sources = keyed.groupBy("_no_source", "_source").agg(F.sum("_size").alias("source_size")).checkpoint()
    targets = share_out(weigh(sources).checkpoint(), max_epochs)
    placed = running_totals(keyed, "_size", ["_key", *tie], ("_no_source", "_source"))
    budget = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("bigint")
    rest = budget - epochs * F.col("source_size")
    cut = F.greatest(F.lit(0), F.least(F.col("_size"), rest - F.col("before")))
    return (placed.join(targets, ["_no_source", "_source"])
            .withColumn("taken", (F.col("_size") * epochs + cut).cast("bigint"))
            .drop("_no_source", "_source", "_key", "before", "position", "weight")
            .withColumnRenamed("_size", size))


def mixed_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **settings) -> DataFrame:
    """All columns of the rows that a mix takes: a row for each time, the last cut after the words taken from it.

    Texts without words aren't taken."""
    keyed = docs.select(
        F.struct("*").alias("row"), F.col(text).alias("text"), F.col(source).alias("source"),
        F.coalesce(F.col(doc_id).cast("bigint"), F.lit(0)).alias("_id"), F.xxhash64(text).alias("_hash"), word_count(F.col(text)).alias("_words"))
    taken = mix_sources(keyed.select("_id", "_hash", "_words", "source"), size="_words", tie=("_id", "_hash"), **settings)
    taken = taken.filter("taken > 0").groupBy("_id", "_hash").agg(F.sum("taken").alias("_taken"))
    whole, rest = F.floor(F.col("_taken") / F.col("_words")), F.col("_taken") % F.col("_words")
    parts = F.when(rest > 0, F.concat(F.array_repeat(F.col("_words"), whole.cast("int")), F.array(rest))).otherwise(F.array_repeat(F.col("_words"), whole.cast("int")))
    cut = F.array_join(F.slice(F.split("text", WORD_END), 1, F.col("_part").cast("int")), "")
    taken_text = F.when(F.col("_part") < F.col("_words"), cut).otherwise(F.col("text"))
    return (keyed.dropDuplicates(["_id", "_hash"]).join(taken, ["_id", "_hash"]).withColumn("_part", F.explode(parts))
            .select(*(taken_text.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns)))

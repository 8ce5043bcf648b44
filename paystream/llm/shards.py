"""Contiguous shards of equal size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm.totals import running_totals

#: Bytes that a stored row takes besides its text.
ROW_OVERHEAD = 16


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) and the overhead of its row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(ROW_OVERHEAD)).cast("bigint")


def balanced_shards(rows: DataFrame, size: str, order: list[str], shards: int) -> DataFrame:
    """Cut the rows, in ``order``, into ``shards`` contiguous runs of nearly equal total ``size``.

    Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, from
    0 without gaps).  A row belongs to the shard in which its middle byte
    falls, so no shard is off its target by more than one row.  Sizes must be
    above 0.  With fewer rows than shards, some shards stay empty.  Rows that
    tie in every ``order`` column are told apart arbitrarily, so put all
    columns that matter into it.  An empty table gives an empty table."""
    placed = running_totals(rows, size, order)
    total = rows.agg(F.coalesce(F.sum(size), F.lit(0)).cast("double").alias("_total"))
    middle = F.col("before") + F.col(size) / 2
    placed = (placed.join(F.broadcast(total))  # one row
              .withColumn("shard", F.least(F.floor(middle * shards / F.col("_total")), F.lit(shards - 1)).cast("int")))
    firsts = placed.groupBy("shard").agg(F.min("position").alias("_first"))  # one row a shard
    return (placed.join(F.broadcast(firsts), "shard")
            .withColumn("slot", F.col("position") - F.col("_first"))
            .drop("_total", "_first", "before", "position"))

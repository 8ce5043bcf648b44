"""Topic captures: keyed records with their coordinates.

A capture may hold the same record twice (same topic, partition and offset);
those copies are one record.  Kafka is used when a broker is configured, and a
folder of Parquet files partitioned by topic otherwise, with the same columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystream.sources.tables import read_table, stream_table

RECORD_COORDS = ["topic", "partition", "offset"]


def topic_records(spark: SparkSession, root: str, topics: Iterable[str] | None = None) -> DataFrame:
    """Raw captured records of the given topics, copies included.

    The topic filter reaches the Parquet scan.  Copies are identical rows, so
    jobs remove them as late as possible, with ``distinct()`` on their own
    (usually much narrower and smaller) output: one hash aggregate with
    map-side partial aggregation, instead of shuffling every raw record."""
    df = read_table(spark, root, "topic_records")
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df


def one_per_record(records: DataFrame) -> DataFrame:
    """Each captured record once (copies are rows equal in every column)."""
    return records.distinct()


def peek_topic(records: DataFrame, topic: str, n: int = 500) -> DataFrame:
    """Bounded read from the earliest offset: the first ``n`` records of a
    topic by partition and offset, with the record time in epoch milliseconds."""
    return (records.filter(F.col("topic") == topic)
            .select("key", "value", "partition", "offset",
                    F.unix_millis("ts").alias("timestamp"))
            .orderBy("partition", "offset")
            .limit(n))


def write_records(records: DataFrame, target: str, fmt: str = "parquet",
                  topic_col: str = "topic", mode: str = "append") -> None:
    """Publish ``(topic, key, value[, headers])`` rows.

    With ``fmt='kafka'`` ``target`` is the bootstrap server list and each row
    goes to the topic in its ``topic`` column; otherwise rows are written under
    ``target`` in a folder for each topic (``topic_folder``).  The topic itself stays
    a column, as a folder's name can't tell an empty topic from none."""
    if fmt == "kafka":
        (records.withColumnRenamed(topic_col, "topic")
         .write.format("kafka").option("kafka.bootstrap.servers", target).save())
        return
    records.withColumn("topic_folder", F.col(topic_col)).write.mode(mode).partitionBy("topic_folder").parquet(target)


def rank_top(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its own
    best ``n``), so only ``n`` rows per task reach the final merge; the rank is
    numbered on those few rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def read_topics(spark: SparkSession, topics: Iterable[str], start: str = "earliest",
                bootstrap: str | None = None, root: str | None = None) -> DataFrame:
    """Subscribe to topics as a stream of string key/value records with their
    coordinates (topic, partition, offset, ts).

    With ``bootstrap`` the records come from Kafka, starting from the
    ``earliest`` or ``latest`` offsets; otherwise they come from a folder
    ``root`` of captured records (new files are picked up as they arrive)."""
    topics = list(topics)
    if bootstrap:
        raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
               .option("subscribe", ",".join(topics)).option("startingOffsets", start).load())
        return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"), F.col("timestamp").alias("ts"))
    return stream_table(spark, root, "topic_records").filter(F.col("topic").isin(topics))


def merge_streams(*streams: DataFrame) -> DataFrame:
    """Bag union of record streams (duplicates kept, no order across inputs)."""
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out

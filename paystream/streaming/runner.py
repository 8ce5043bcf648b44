"""Small helpers shared by the streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Sink:
    """A folder of per-batch Parquet folders ``batch_id=N``."""
    path: str

    def write(self, df: DataFrame, batch_id: int, once_by: list[str] | None = None) -> None:
        """Store a batch.  With ``once_by``, only rows whose values of these columns
        (never null) no earlier batch has stored, and one of each.

        The last of the columns is a number that grows with arrival, such as an
        offset, so that only the stored files of the batch's range are read."""
        if once_by:
            df = df.dropDuplicates(once_by)
            low, high = df.agg(F.min(once_by[-1]), F.max(once_by[-1])).first()
            earlier = self.read(df.sparkSession, df.schema).filter(
                (F.col("batch_id") < batch_id) & F.col(once_by[-1]).between(F.lit(low), F.lit(high))).select(*once_by)
            df = df.join(earlier, once_by, "left_anti")
        df.write.mode("overwrite").parquet(f"{self.path.rstrip('/')}/batch_id={batch_id}")

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        try:
            return spark.read.schema(full).parquet(self.path)
        except Exception as exc:  # no batch has written yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return spark.createDataFrame([], full)
            raise


def multi_sink_writer(outputs: list[tuple]):
    """foreachBatch function writing one micro-batch to several sinks.

    ``outputs`` holds ``(transform, sink)`` pairs, or triples with the columns by
    which the sink stores each row once; the batch is cached once and
    each transform of it is written to its sink under the batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for transform, sink, *once_by in outputs:
                sink.write(transform(batch), batch_id, *once_by)
        finally:
            batch.unpersist()
    return write


def latest_by_batch(df: DataFrame, keys: list[str]) -> DataFrame:
    """For an upserting sink: the row of each key from its latest batch
    (one keyed aggregate with map-side partial aggregation)."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    last = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_last"))
    return last.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in cols])


def run_available(writer, checkpoint: str, trigger: dict | None = None):
    """Start a query on ``writer`` (a DataStreamWriter) with its checkpoint and
    wait until it has processed all data available at start."""
    q = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    q.awaitTermination()
    return q


class KeyedLog:
    """A keyed table kept as a log of changes plus occasional compacted bases.

    Each micro-batch appends only its own changes (``changes/batch_id=N``,
    overwritten on replay), so the cost of a batch follows the batch, not the
    table.  The current table is the last change per key by ``order`` over the
    newest base and the changes after it; ``compact`` writes a new base so that
    reads stay short."""

    def __init__(self, path: str, key: str, order: list[str]):
        self.path = path.rstrip("/")
        self.key = key
        self.order = order

    def append(self, changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{self.path}/changes/batch_id={batch_id}")

    def _bases(self, spark: SparkSession) -> list[int]:
        """Bases whose write was completed; a stop leaves one without its success marker."""
        names = [n for n in list_names(spark, f"{self.path}/base") if n.startswith("upto=")]
        return sorted(int(n.split("=", 1)[1]) for n in names if "_SUCCESS" in list_names(spark, f"{self.path}/base/{n}"))

    def current(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        bases = self._bases(spark)
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        try:
            changes = spark.read.schema(full).parquet(f"{self.path}/changes")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            changes = spark.createDataFrame([], full)
        rows = changes
        if bases:
            rows = (changes.filter(F.col("batch_id") > bases[-1]).drop("batch_id")
                    .unionByName(spark.read.schema(schema).parquet(f"{self.path}/base/upto={bases[-1]}")))
        else:
            rows = changes.drop("batch_id")
        cols = [c for c in rows.columns if c != self.key]
        last = rows.groupBy(self.key).agg(F.max_by(F.struct(*cols), F.struct(*self.order)).alias("_r"))
        return last.select(self.key, *[F.col(f"_r.{c}").alias(c) for c in cols])

    def compact(self, spark: SparkSession, schema: T.StructType, upto: int) -> None:
        """Write the current table, including changes up to batch ``upto``, as a new base."""
        self.current(spark, schema).write.mode("overwrite").parquet(f"{self.path}/base/upto={upto}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder, on any file system that Hadoop can reach; none when it doesn't exist."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(path)] if fs.exists(path) else []

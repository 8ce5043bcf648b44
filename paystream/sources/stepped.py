"""Stored tables that jobs change step by step, such as a day or a relay run at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystream.streaming.runner import list_names


class SteppedTable:
    """A Parquet table in which each step replaces only the partitions that it touches.

    A step's new partitions are first written to a folder of their own and then
    put in place (``table`` below ``path``).  A stop in between loses nothing: the
    step is complete, and ``recover`` puts it in place again.  A stop before leaves the
    table as it was, and the step is not among ``steps``.  Rows are written with
    evenly sized files, however many rows a partition has."""

    def __init__(self, spark: SparkSession, path: str, columns: str, partition: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = T.StructType.fromDDL(f"{columns}, {partition} long")
        self.partition = partition

    def _write(self, rows: DataFrame, path: str, replaces: str = "static") -> None:
        (rows.select(*self.schema.names).write.mode("overwrite").option("partitionOverwriteMode", replaces)
         .partitionBy(self.partition).parquet(path))

    def create(self, rows: DataFrame) -> None:
        """Store the first rows."""
        self._write(rows.hint("rebalance", self.partition), f"{self.path}/table")

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/table")

    def partitions(self, rows: DataFrame) -> DataFrame:
        """The stored rows of all partitions that ``rows`` name; the others aren't read."""
        touched = [r[0] for r in rows.select(self.partition).distinct().collect()]  # at most one row for each partition
        return self.read().filter(F.col(self.partition).isin(touched))

    def steps(self) -> list[str]:
        """The complete steps in order of their names."""
        names = list_names(self.spark, f"{self.path}/steps")
        return sorted(n for n in names if "_SUCCESS" in list_names(self.spark, f"{self.path}/steps/{n}"))

    def apply(self, step: str, rows: DataFrame) -> None:
        """Replace the partitions of ``rows``, which must hold all that is to stay in them."""
        self._write(rows.hint("rebalance", self.partition), f"{self.path}/steps/{step}")
        self._put(step)

    def recover(self) -> None:
        """Put the last complete step in place, in case the run that made it stopped before it had."""
        for step in self.steps()[-1:]:
            self._put(step)

    def _put(self, step: str) -> None:
        staged = self.spark.read.schema(self.schema).parquet(f"{self.path}/steps/{step}")
        self._write(staged, f"{self.path}/table", "dynamic")

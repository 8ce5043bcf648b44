"""The outbox relay over a stored outbox, run after run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators import outbox as O
from paystream.sources.stepped import SteppedTable
from paystream.streaming.runner import list_names

_OUTBOX = "id long, aggregate_type string, aggregate_id string, type string, payload string, sent boolean, created_at timestamp, event_type string"
_TRIES = "outbox_id long, publish_seq long, topic string, key string, value string, published boolean"


def all_published(records: DataFrame) -> DataFrame:
    """Publish to a topic that takes every record."""
    return records.withColumn("published", F.lit(True))


class OutboxRelay:
    """Publishes pending outbox rows and marks them sent, each row once over all runs.

    Below ``folder`` lie the outbox and ``tries``, with one row for each record that
    a run tried to publish; those with ``published`` are the topics' content, each
    with its ``topic``.  A run's tries appear all at once, so what is published is on
    record from the same moment.  A run that stopped between publishing and marking
    goes on from there: it reads its tries and marks them, and publishes nothing again.

    The outbox is stored in ranges of ``range_rows`` ids.  Pending rows are mostly the
    newest, so marking rewrites few ranges."""

    def __init__(self, spark: SparkSession, folder: str, range_rows: int = 1_000_000):
        self.spark = spark
        self.outbox = SteppedTable(spark, f"{folder}/outbox", _OUTBOX, "id_range")
        self.folder = f"{folder}/tries"
        self.range_rows = range_rows

    def _placed(self, rows: DataFrame, key: str = "id") -> DataFrame:
        return rows.withColumn("id_range", F.floor(F.col(key) / self.range_rows).cast("long"))

    def create(self, outbox: DataFrame) -> None:
        self.outbox.create(self._placed(outbox))

    def run(self, number: int, publish: Callable[[DataFrame], DataFrame] = all_published) -> None:
        """Try every pending row once.

        ``publish`` gets the records, in no order but with their place ``publish_seq``
        in relay order, and adds ``published``.  Rows for which it isn't true stay
        pending and don't stop the others.  Running a finished number again changes nothing."""
        self.outbox.recover()
        path, step = f"{self.folder}/run={number}", f"{number:09d}"
        if "_SUCCESS" not in list_names(self.spark, path):
            publish(O.relay_outbox(self.outbox.read())).select(*[c.split()[0] for c in _TRIES.split(", ")]).write.mode("overwrite").parquet(path)
        if step not in self.outbox.steps():
            sent = self._placed(self.spark.read.schema(_TRIES).parquet(path).filter("published"), "outbox_id")
            self.outbox.apply(step, O.mark_sent(self.outbox.partitions(sent), sent))

    def tries(self) -> DataFrame:
        """All tries of all runs, with the ``run``'s number."""
        return self.spark.read.schema(f"{_TRIES}, run int").parquet(self.folder)

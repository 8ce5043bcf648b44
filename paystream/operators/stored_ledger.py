"""A payments ledger that is kept between days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators import ingest as I
from paystream.session import new_work_dir
from paystream.sources.stepped import SteppedTable
from paystream.streaming.runner import list_names

COLUMNS = ["id", "type", "amount", "currency", "account_id", "payload", "created_at"]
_STORED = ("request_id long, id string, type string, amount double, currency string, account_id string, payload string, "
           "created_at timestamp")


#: The partition of the latest changes; the buckets are numbered from the next one on.
_CHANGES = 0
#: Changes are merged into the buckets once they make up a quarter of the rows there.
_MERGE_AT = 4


def _latest(rows: DataFrame) -> DataFrame:
    """For each id the row of its latest request, or the stored one if no request names it."""
    last = F.max_by(F.struct("request_id", *COLUMNS[1:]), F.coalesce("request_id", F.lit(-(2 ** 63))))
    return rows.groupBy("id").agg(last.alias("last")).select("id", "last.*")


class StoredLedger:
    """Applies accepted payment requests, a UTC day at a time, to the ledger stored under ``path``.

    A day is merged into a partition of latest changes, so that its cost follows the
    changes and not the ledger; the ledger is the latest row of each id in all partitions.
    Once there are many changes, the day's step merges them into the others: ``buckets``
    partitions, to which ids are dealt by hash.  Choose their number so that one holds some
    hundred MB; it can't change later.  Each row remembers the request it came from, as the
    latest request of an id wins even if its day is applied first."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 4):
        self.table = SteppedTable(spark, path, _STORED, "bucket")
        self.buckets = buckets

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(self.buckets)) + _CHANGES + 1)

    def create(self, ledger: DataFrame) -> None:
        """Store a ledger that no request has reached yet."""
        self.table.create(self._placed(ledger.withColumn("request_id", F.lit(None).cast("long"))))

    def current(self) -> DataFrame:
        return _latest(self.table.read()).select(*COLUMNS)

    def apply_day(self, changes: DataFrame, day: str) -> None:
        """Apply the accepted requests of one day.  Applying them again changes nothing."""
        stored, changes = self.table.read(), changes.select("request_id", *COLUMNS)
        sizes = {r["bucket"]: r["count"] for r in stored.groupBy("bucket").count().collect()}  # a row for each partition
        changed = sizes.pop(_CHANGES, 0)
        if _MERGE_AT * changed < sum(sizes.values()):
            earlier = stored.filter(F.col("bucket") == _CHANGES).drop("bucket")
            rows = _latest(earlier.unionByName(changes)).withColumn("bucket", F.lit(_CHANGES))
        else:
            # the day's own changes replace the merged ones, as a partition can't be left without rows
            rows = self._placed(_latest(stored.drop("bucket").unionByName(changes))).unionByName(
                _latest(changes).withColumn("bucket", F.lit(_CHANGES)))
        self.table.apply(day, rows)

    def catch_up(self, requests: DataFrame) -> None:
        """Apply every UTC day of the requests that hasn't been applied, in order, after a stop as well.

        The requests are read once and the accepted ones written by day."""
        self.table.recover()
        day = F.date_format("received_at", "yyyy-MM-dd")
        new = requests.filter(~day.isin(self.table.steps()))
        accepted = I.ledger_rows(I.accepted_requests(new, "payment"), "payment")
        work = new_work_dir(self.table.spark, "accepted-payments")
        accepted.withColumn("day", F.date_format("created_at", "yyyy-MM-dd")).write.partitionBy("day").parquet(work)
        for name in sorted(n for n in list_names(self.table.spark, work) if n.startswith("day=")):
            self.apply_day(self.table.spark.read.schema(accepted.schema).parquet(f"{work}/{name}"), name.removeprefix("day="))

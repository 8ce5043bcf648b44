"""Ingest jobs over the request bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators import alerts as A
from paystream.operators import ingest as I
from paystream.operators import transactions as X
from paystream.operators.stored_ledger import StoredLedger
from paystream.plans.publish import publish
from paystream.session import new_work_dir, prepare
from paystream.sources.tables import read_table
from paystream.streaming.runner import list_names


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "txn_requests")


def _ledger(spark: SparkSession, root: str, kind: str) -> DataFrame:
    acc = I.accepted_requests(requests(spark, root), kind)
    return I.upsert(None, I.ledger_rows(acc, kind), key="id", order="request_id")


def ingest_payments(spark: SparkSession, root: str) -> DataFrame:
    """The payments ledger after all requests: one row per accepted id."""
    return _ledger(spark, root, "payment").select(
        "id", "type", "amount", "currency", "account_id", "payload", "created_at")


def ingest_transfers(spark: SparkSession, root: str) -> DataFrame:
    return _ledger(spark, root, "transfer").select(
        "id", "type", "amount", "from_account", "to_account", "payload", "created_at")


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    return I.rejected_requests(requests(spark, root))


def outbox_from_requests(spark: SparkSession, root: str) -> DataFrame:
    """One outbox row per accepted request of either endpoint (one pass)."""
    return I.outbox_rows(I.accepted_requests(requests(spark, root)))


def request_to_alert(spark: SparkSession, root: str, threshold: float = A.DEFAULT_THRESHOLD) -> DataFrame:
    """Accepted requests relayed through the outbox and read by the threshold
    detector: one alert per alerting request."""
    outbox = outbox_from_requests(spark, root)
    relayed = outbox.select(F.col("type").alias("topic"), F.lit(0).alias("partition"),
                            F.col("request_id").alias("offset"), F.col("aggregate_id").alias("key"),
                            F.col("payload").alias("value"), F.col("created_at").alias("ts"))
    alerts = A.threshold_alerts(relayed, threshold)
    return alerts.select(F.col("offset").alias("request_id"), F.col("key").alias("transaction_id"),
                         F.lit(A.ALERT_TYPE).alias("alert_type"), F.col("type").alias("source_type"), "amount")


def conform_ledger_schema(spark: SparkSession, root: str) -> DataFrame:
    """The payments ledger in the newer schema, written as a new snapshot."""
    return publish(spark, I.conform_payments(ingest_payments(spark, root)), "payments_v2")


def ledger_upsert_incremental(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The stored payments ledger after each day's accepted requests were applied to it.

    ``store`` names the folder that keeps the ledger between runs; a run goes on
    after the last day applied there.  By default a new one starts from ``payments_ledger``."""
    ledger = StoredLedger(prepare(spark), store or new_work_dir(spark, "payments-ledger"))
    if not list_names(spark, f"{ledger.table.path}/table"):
        ledger.create(read_table(spark, root, "payments_ledger"))
    ledger.catch_up(requests(spark, root))
    return ledger.current()


def account_positions_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily account statement from the transfers ledger."""
    return I.account_positions(ingest_transfers(spark, root))


def double_charges(spark: SparkSession, root: str) -> DataFrame:
    """Payments of the ledger, stored ones included, that were probably charged a second time under a new id."""
    accepted = I.accepted_requests(requests(spark, root), "payment")
    ledger = I.upsert(read_table(spark, root, "payments_ledger"), I.ledger_rows(accepted, "payment"), key="id", order="request_id")
    return X.double_charges(ledger)


def transaction_features(spark: SparkSession, root: str) -> DataFrame:
    """What was known about the account just before each accepted payment and transfer."""
    return X.transaction_features(I.accepted_requests(requests(spark, root)))


def trace_suspicious_funds(spark: SparkSession, root: str) -> DataFrame:
    """Transfers that may pass on the funds of a suspicious one, each with the way back to it."""
    return X.trace_funds(ingest_transfers(spark, root), new_work_dir(spark, "traced-funds"))

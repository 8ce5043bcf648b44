"""Outbox and change-capture jobs over the outbox snapshot and its capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators import outbox as O
from paystream.operators.alerts import ALERT_TOPIC
from paystream.operators.ingest import accepted_requests
from paystream.operators.relay import OutboxRelay
from paystream.plans.publish import publish
from paystream.session import new_work_dir, prepare
from paystream.sources.tables import read_table
from paystream.streaming.runner import list_names


def _outbox(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "outbox")


def _cdc(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "outbox_cdc")


def pending_outbox(spark: SparkSession, root: str) -> DataFrame:
    return O.pending_outbox(_outbox(spark, root), 100)


def relay_outbox(spark: SparkSession, root: str) -> DataFrame:
    return O.relay_outbox(_outbox(spark, root))


def backfill_outbox_sent(spark: SparkSession, root: str) -> DataFrame:
    """The backfilled outbox, written as a new snapshot."""
    return publish(spark, O.backfill_defaults(_outbox(spark, root), {"sent": False}), "outbox_backfilled")


def route_outbox_cdc(spark: SparkSession, root: str) -> DataFrame:
    """Routed records, written to the topic each names with the extra fields
    also carried as record headers."""
    routed = O.route_outbox_cdc(_cdc(spark, root)).distinct()
    with_headers = routed.withColumns({"headers": O.record_headers(routed), "topic_folder": F.col("topic")})
    return publish(spark, with_headers, "routed_records", ["topic_folder"]).drop("headers", "topic_folder")


def outbox_cdc_state(spark: SparkSession, root: str) -> DataFrame:
    return O.outbox_cdc_state(_cdc(spark, root))


def outbox_cdc_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return O.diff_snapshots(_outbox(spark, root), outbox_cdc_state(spark, root), "id", O.OUTBOX_COLUMNS)


def cdc_high_amount_rule(spark: SparkSession, root: str) -> DataFrame:
    """Fired rule messages, published to the alert topic."""
    fired = O.cdc_high_amount(_cdc(spark, root)).distinct().withColumn("alert_topic", F.lit("alerts.suspect"))
    return publish(spark, fired, "cdc_rule_alerts", ["alert_topic"]).drop("alert_topic")


def outbox_delivery_gaps(spark: SparkSession, root: str) -> DataFrame:
    sent = _outbox(spark, root).filter(F.col("sent") == F.lit(True))
    records = read_table(spark, root, "topic_records")
    return O.missing_rows(sent, records, ["type", "aggregate_id", "payload"], ["topic", "key", "value"]) \
        .toDF("topic", "key", "value")


# Expected-result SQL (DuckDB dialect) stating what the jobs above return, over the
# raw tables registered as views under their names.

PENDING_OUTBOX_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at ASC NULLS LAST, id) AS INTEGER) AS rank,
       id, aggregate_type, aggregate_id, type, payload, created_at
FROM outbox WHERE sent = false
ORDER BY created_at ASC NULLS LAST, id LIMIT 100
"""

RELAY_OUTBOX_SQL = """
SELECT id AS outbox_id, row_number() OVER (ORDER BY created_at ASC NULLS LAST, id) AS publish_seq,
       type AS topic, aggregate_id AS key, payload AS value
FROM outbox WHERE sent = false
"""

BACKFILL_OUTBOX_SENT_SQL = """
SELECT id, aggregate_type, aggregate_id, type, payload, coalesce(sent, false) AS sent, created_at, event_type
FROM outbox
"""

ROUTE_OUTBOX_CDC_SQL = """
SELECT DISTINCT "offset" AS source_offset, payload.after.id AS outbox_id, payload.after.type AS topic,
       payload.after.aggregate_id AS key, payload.after.payload AS value, payload.after.type AS event_type,
       payload.after.aggregate_id AS aggregate_id
FROM outbox_cdc WHERE payload.op IN ('c', 'r') AND payload.after IS NOT NULL
"""

OUTBOX_CDC_STATE_SQL = """
WITH ev AS (
  SELECT coalesce(payload.after.id, payload.before.id) AS id, payload.op AS op, payload.after AS a,
         row_number() OVER (PARTITION BY coalesce(payload.after.id, payload.before.id)
                            ORDER BY payload.source.lsn DESC, "offset" DESC) AS rn
  FROM outbox_cdc WHERE coalesce(payload.after.id, payload.before.id) IS NOT NULL)
SELECT id, a.aggregate_type, a.aggregate_id, a.type, a.payload, a.sent,
       CAST(a.created_at AS TIMESTAMPTZ) AS created_at, a.event_type
FROM ev WHERE rn = 1 AND op <> 'd'
"""

OUTBOX_DELIVERY_GAPS_SQL = """
SELECT trim(regexp_replace(type, '\\s+', ' ', 'g')) AS topic,
       trim(regexp_replace(aggregate_id, '\\s+', ' ', 'g')) AS key,
       trim(regexp_replace(payload, '\\s+', ' ', 'g')) AS value
FROM outbox WHERE sent = true
EXCEPT
SELECT trim(regexp_replace(topic, '\\s+', ' ', 'g')), trim(regexp_replace(key, '\\s+', ' ', 'g')),
       trim(regexp_replace(value, '\\s+', ' ', 'g'))
FROM topic_records
"""


def outbox_after_relay(spark: SparkSession, root: str) -> DataFrame:
    """The outbox snapshot after a relay run in which every publish
    succeeded: pending rows are marked sent, everything else is unchanged."""
    ob = _outbox(spark, root)
    return O.mark_sent(ob, O.relay_records(ob))


def relay_outbox_job(spark: SparkSession, root: str, store: str | None = None, number: int = 1) -> DataFrame:
    """One relay run over a stored outbox: publish every pending row (numbered
    in relay order) to the topic it names and mark exactly those rows sent.

    ``store`` names the folder that keeps the outbox between runs; by default a new
    one starts from the ``outbox`` snapshot."""
    relay = _relay(spark, root, store)
    relay.run(number)
    return relay.tries().filter((F.col("run") == number) & F.col("published")).select("outbox_id", "publish_seq", "topic", "key", "value")


def _relay(spark: SparkSession, root: str, store: str | None = None) -> OutboxRelay:
    relay = OutboxRelay(prepare(spark), store or new_work_dir(spark, "outbox-relay"))
    if not list_names(spark, f"{relay.outbox.path}/table"):
        relay.create(_outbox(spark, root))
    return relay


def relay_with_failures(spark: SparkSession, root: str, runs: int = 3, store: str | None = None) -> DataFrame:
    """Every try of successive relay runs in which the publishes logged in
    ``publish_failures`` fail: those rows stay pending for the next run."""
    relay = _relay(spark, root, store)
    failures = read_table(spark, root, "publish_failures")
    for number in range(1, runs + 1):
        failed = failures.filter(F.col("run") == number).select("outbox_id", F.lit(False).alias("published")).distinct()
        relay.run(number, lambda records, failed=failed: records.join(failed, "outbox_id", "left")
                  .withColumn("published", F.coalesce("published", F.lit(True))))
    return relay.tries().select("run", "outbox_id", "topic", "key", "value", "published")


def cdc_relay_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Each outbox row's record once, whether change capture, the poller or both relayed it, written to its topic."""
    merged = O.merge_relays(_cdc(spark, root), _outbox(spark, root)).withColumn("topic_folder", F.col("topic"))
    return publish(spark, merged, "merged_records", ["topic_folder"]).drop("topic_folder")


def cdc_payment_alerts(spark: SparkSession, root: str) -> DataFrame:
    """High-amount messages for captured transactions, published to the alert topic."""
    fired = O.captured_payment_alerts(_cdc(spark, root)).withColumn("alert_topic", F.lit(ALERT_TOPIC))
    return publish(spark, fired, "captured_payment_alerts", ["alert_topic"]).drop("alert_topic")


def relay_lag_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily time from writing outbox rows to marking them sent."""
    return O.relay_lag(_cdc(spark, root))


def dual_write_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Transactions with more accepted requests than outbox rows, or fewer."""
    accepted = accepted_requests(read_table(prepare(spark), root, "txn_requests")).select("kind", F.col("id").alias("transaction_id"))
    written = _outbox(spark, root).select(F.lower("aggregate_type").alias("kind"), F.col("aggregate_id").alias("transaction_id"))
    return O.count_gaps(accepted, written, ["kind", "transaction_id"], ("requests", "events"))

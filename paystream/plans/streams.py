"""Streaming jobs run over a folder of input tables.

Each function streams the named table files of ``root`` through its job
until all available input is processed, with checkpoints and sinks in a new
folder under the session's shared folder (``spark.checkpoint.dir``), and
returns the job's final result read back from its sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystream.operators import alerts as A
from paystream.operators import outbox as O
from paystream.operators.relay import OutboxRelay
from paystream.session import new_work_dir, prepare
from paystream.sources.tables import append_table, read_table, stream_table
from paystream.streaming import jobs as S
from paystream.streaming.runner import Sink, latest_by_batch


def _work(spark: SparkSession, name: str) -> str:
    prepare(spark)
    return new_work_dir(spark, name)


def _stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, root, name, files_per_trigger)


def threshold_alert_stream(spark: SparkSession, root: str, threshold: float = 10000.0) -> DataFrame:
    w = _work(spark, "threshold-alerts")
    table = Sink(f"{w}/alerts_table")
    S.start_threshold_alerts(_stream(spark, root, "topic_records"), Sink(f"{w}/alerts_topic"), table,
                             f"{w}/checkpoint", threshold).awaitTermination()
    return table.read(spark, S.ALERT_ROW_SCHEMA).select("topic", "partition", "offset", "key", "type", "amount")


def alert_dedupe_stream(spark: SparkSession, root: str) -> DataFrame:
    w = _work(spark, "alert-dedupe")
    S.start_alert_dedupe(_stream(spark, root, "topic_records"), f"{w}/out", f"{w}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{w}/out")


def alert_dedupe_stream_exact(spark: SparkSession, root: str) -> DataFrame:
    """Alerts without those redelivered within 24 hours of record time, whatever the order of arrival."""
    w = _work(spark, "exact-alert-dedupe")
    decisions = Sink(f"{w}/decisions")
    S.start_exact_alert_dedupe(_stream(spark, root, "topic_records"), decisions, f"{w}/checkpoint").awaitTermination()
    return S.kept_alerts(spark, decisions)


def dashboard_panels_exact(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's panels over exactly the last fifteen minutes of events, after the last refresh."""
    w = _work(spark, "exact-dashboard")
    S.start_exact_dashboard(_stream(spark, root, "backend_log"), f"{w}/out", f"{w}/checkpoint",
                            trigger={"availableNow": True}).awaitTermination()
    return S.latest_version(spark, f"{w}/out/panels").select("panel", "minute_start", "endpoint", "event_count", "average")


def login_rate_limit_stream(spark: SparkSession, root: str) -> DataFrame:
    w = _work(spark, "login-limiter")
    sink = Sink(f"{w}/decisions")
    S.start_login_limiter(_stream(spark, root, "login_attempts"), sink, f"{w}/checkpoint").awaitTermination()
    schema = T.StructType.fromDDL(S.LIMIT_OUT)
    return latest_by_batch(sink.read(spark, schema), ["attempt_id"])


def challenge_redeem_stream(spark: SparkSession, root: str) -> DataFrame:
    w = _work(spark, "challenge-redeem")
    sink = Sink(f"{w}/decisions")
    S.start_challenge_redeem(_stream(spark, root, "challenges"), _stream(spark, root, "challenge_attempts"),
                             sink, f"{w}/checkpoint").awaitTermination()
    return latest_by_batch(sink.read(spark, T.StructType.fromDDL(S.REDEEM_OUT)), ["attempt_id"])


def velocity_window_stream(spark: SparkSession, root: str, threshold: float = 10000.0) -> DataFrame:
    w = _work(spark, "velocity-windows")
    sink = Sink(f"{w}/windows")
    S.start_velocity_windows(_stream(spark, root, "topic_records"), sink, f"{w}/checkpoint").awaitTermination()
    final = latest_by_batch(sink.read(spark, S.VELOCITY_OUT), ["account_id", "window_start"])
    return final.filter(F.col("window_sum") > F.lit(threshold)).select(
        "account_id", "window_start", "window_end", "window_sum", "txn_count")


def backend_events_stream(spark: SparkSession, root: str) -> DataFrame:
    w = _work(spark, "backend-events")
    S.start_backend_events(_stream(spark, root, "backend_log"), f"{w}/out", f"{w}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{w}/out").select(
        "partition", "offset", "ts", "status_code", "amount", "latency_ms", "endpoint", "user_id", "risk_level",
        "pipeline", "index")


def dashboard_stream(spark: SparkSession, root: str) -> DataFrame:
    """The three panels after the last refresh: events per minute over the
    trailing fifteen minutes (gaps filled), and average latency and amount of
    the busiest endpoints in them."""
    w = _work(spark, "dashboard")
    S.start_dashboard(_stream(spark, root, "backend_log"), f"{w}/out", f"{w}/checkpoint",
                      trigger={"availableNow": True}).awaitTermination()
    return S.latest_version(spark, f"{w}/out/panels")


def outbox_relay_stream(spark: SparkSession, root: str) -> DataFrame:
    """The relayed records; their rows are marked sent in a new outbox snapshot."""
    w = _work(spark, "outbox-relay")
    records, marks = Sink(f"{w}/records"), Sink(f"{w}/sent")
    S.start_outbox_relay(_stream(spark, root, "outbox"), records, marks, f"{w}/checkpoint",
                         {"availableNow": True}).awaitTermination()
    sent = marks.read(spark, T.StructType.fromDDL("outbox_id long, sent boolean"))
    O.mark_sent(read_table(spark, root, "outbox"), sent).write.parquet(f"{w}/outbox")
    schema = T.StructType.fromDDL("outbox_id long, topic string, key string, value string")
    return records.read(spark, schema).drop("batch_id")


def chat_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    w = _work(spark, "chat-ingest")
    messages = Sink(f"{w}/messages")
    rooms = read_table(spark, root, "chat_rooms")
    S.start_chat_ingest(_stream(spark, root, "chat_inbound"), rooms, messages, Sink(f"{w}/conversations"),
                        Sink(f"{w}/events"), f"{w}/checkpoint").awaitTermination()
    schema = T.StructType.fromDDL("inbound_id long, conversation_id long, is_new_conversation boolean, "
                                  "content string, sender string, sent_at timestamp_ntz")
    return messages.read(spark, schema).select(*schema.names)


def tag_container_logs_stream(spark: SparkSession, root: str) -> DataFrame:
    w = _work(spark, "log-shipping")
    S.start_log_shipping(_stream(spark, root, "container_logs"), f"{w}/out", f"{w}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{w}/out")


def _ingest_run(spark: SparkSession, root: str) -> str:
    """Run the request ingest job over the folder; returns its output folder."""
    w = _work(spark, "request-ingest")
    S.start_request_ingest(_stream(spark, root, "txn_requests"), f"{w}/out", f"{w}/checkpoint").awaitTermination()
    return f"{w}/out"


def ingest_payments_job(spark: SparkSession, root: str) -> DataFrame:
    """The payments ledger as the ingest job leaves it (quarantine, outbox and
    both ledgers are written along the way)."""
    out = _ingest_run(spark, root)
    return S.latest_ledger(spark, out, "payments").select(
        "id", "type", "amount", "currency", "account_id", "payload", "created_at")


def ingest_transfers_job(spark: SparkSession, root: str) -> DataFrame:
    out = _ingest_run(spark, root)
    return S.latest_ledger(spark, out, "transfers").select(
        "id", "type", "amount", "from_account", "to_account", "payload", "created_at")


def ingest_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table written by the ingest job."""
    out = _ingest_run(spark, root)
    return spark.read.parquet(f"{out}/quarantine").drop("batch_id")


def outbox_from_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """The outbox rows appended by the ingest job."""
    out = _ingest_run(spark, root)
    return spark.read.parquet(f"{out}/outbox").drop("batch_id")


def request_to_alert_job(spark: SparkSession, root: str, threshold: float = 10000.0) -> DataFrame:
    """End to end: ingest writes ledgers and outbox rows; the relay publishes
    the pending outbox rows as records (keyed by request); the threshold
    detector reads the records and the alert rows are appended to the alerts
    table, which is returned."""

    out = _ingest_run(spark, root)
    relay = OutboxRelay(spark, f"{out}/relay")
    relay.create(spark.read.parquet(f"{out}/outbox").withColumnRenamed("request_id", "id").withColumn("event_type", F.lit(None).cast("string")))
    relay.run(1)
    records = relay.tries().filter("published").select("topic", F.lit(0).alias("partition"), F.col("outbox_id").alias("offset"),
                                                       "key", "value", F.lit(None).cast("timestamp").alias("ts"))
    alerts = A.threshold_alerts(records, threshold).select(
        F.col("offset").alias("request_id"), F.col("key").alias("transaction_id"),
        F.lit(A.ALERT_TYPE).alias("alert_type"), F.col("type").alias("source_type"), "amount")
    append_table(alerts, f"{out}/alerts")
    return spark.read.parquet(f"{out}/alerts")


def outbox_cdc_state_job(spark: SparkSession, root: str) -> DataFrame:
    """The outbox rebuilt by the change-merging job from the captured changes."""
    w = _work(spark, "cdc-state")
    S.start_cdc_state(_stream(spark, root, "outbox_cdc"), f"{w}/state", f"{w}/checkpoint").awaitTermination()
    return S.current_cdc_state(spark, f"{w}/state")


def persist_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """The alerts table as the persisting consumer leaves it."""
    w = _work(spark, "alert-persistence")
    table = Sink(f"{w}/alerts")
    S.start_alert_persistence(_stream(spark, root, "topic_records"), table, Sink(f"{w}/skipped"),
                              f"{w}/checkpoint").awaitTermination()
    schema = T.StructType.fromDDL(S.ALERT_TABLE_SCHEMA)
    return table.read(spark, schema).select(*schema.names)

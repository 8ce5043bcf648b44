"""Streaming jobs.  Each ``start_*`` function wires a streaming source to its
sinks and returns the started query; sources are any streaming DataFrames of
the raw table schemas (Kafka topics or file streams)."""

from __future__ import annotations

import json
from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from paystream.functions.numbers import parse_int32
from paystream.functions.sequences import fixed_windows
from paystream.operators import alerts as A
from paystream.operators import backend_events as B
from paystream.operators import chat as C
from paystream.operators import ingest as I
from paystream.operators import velocity as V
from paystream.operators.container_logs import tag_lines
from paystream.sources.topics import rank_top
from paystream.streaming.runner import KeyedLog, Sink, latest_by_batch, list_names, multi_sink_writer

COORDS = ["topic", "partition", "offset"]


def _same(batch: DataFrame) -> DataFrame:
    return batch


def _trigger(trigger: dict | None) -> dict:
    return trigger or {"availableNow": True}


# --- threshold alerts ------------------------------------------------------

def start_threshold_alerts(records: DataFrame, alert_topic: Sink, alerts_table: Sink, checkpoint: str,
                           threshold: float = A.DEFAULT_THRESHOLD, trigger: dict | None = None):
    """Merge the transaction topics, flag amounts reaching the threshold and
    write alert records (to the alert topic) and alert rows (to the alerts
    table).  The job keeps no state, so records may be late by any time;
    captured copies carry the same record coordinates, by which the sinks
    store each row once."""
    alerts = A.threshold_alerts(records.filter(F.col("topic").isin(*A.TRANSACTION_TOPICS)), threshold)

    def to_topic(b: DataFrame) -> DataFrame:
        return b.select(F.lit(A.ALERT_TOPIC).alias("topic"), "key", "value",
                        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
                        F.col("offset").alias("source_offset"))

    def to_rows(b: DataFrame) -> DataFrame:
        return b.select("topic", "partition", "offset", "key", "type", "amount", "value", "ts")

    return (alerts.writeStream.foreachBatch(multi_sink_writer([
        (to_topic, alert_topic, ["source_topic", "source_partition", "source_offset"]), (to_rows, alerts_table, COORDS)]))
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start())


def start_alert_persistence(records: DataFrame, alerts_table: Sink, skipped: Sink, checkpoint: str,
                            trigger: dict | None = None):
    """Consume alert records and append each readable one to the alerts
    table; unreadable ones (null, empty, plain text) are written with their
    reason to ``skipped`` and never stop the job.  Each record is stored once, by its coordinates."""
    alerts = records.filter(F.col("topic") == A.ALERT_TOPIC)
    return (alerts.writeStream.foreachBatch(multi_sink_writer([
        (A.to_alert_rows, alerts_table, ["kafka_topic", "kafka_partition", "kafka_offset"]), (A.dead_letters, skipped, COORDS)]))
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start())


ALERT_TABLE_SCHEMA = ("kafka_partition int, kafka_offset bigint, event_id string, alert_type string, "
                      "source_type string, amount double, payload string, kafka_topic string, created_at timestamp")


ALERT_ROW_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("key", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("amount", T.DoubleType()),
    T.StructField("value", T.StringType()), T.StructField("ts", T.TimestampType())])


# --- alert de-duplication ----------------------------------------------------

def start_alert_dedupe(records: DataFrame, out: str, checkpoint: str, horizon: str = "24 hours",
                       trigger: dict | None = None):
    """Keep the first delivery of each alert (same key and value); records
    without a key are kept once each.  State lasts ``horizon`` of record time."""
    alerts = records.filter(F.col("topic") == A.ALERT_TOPIC)
    dk = F.coalesce(F.concat(F.lit("k:"), F.col("key")),
                    F.concat(F.lit("c:"), F.col("partition").cast("string"), F.lit(":"), F.col("offset").cast("string")))
    kept = (alerts.withColumn("_dk", dk).withWatermark("ts", horizon)
            .dropDuplicatesWithinWatermark(["_dk", "value"]).drop("_dk"))
    return (kept.select("partition", "offset", "key", "value", "ts").writeStream.format("parquet")
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start(out))


ALERT_DECISION = "partition int, offset long, key string, value string, ts timestamp, kept boolean"


def start_exact_alert_dedupe(records: DataFrame, decisions: Sink, checkpoint: str, horizon_hours: int = 24,
                             trigger: dict | None = None):
    """Drop alerts whose key was kept at most ``horizon_hours`` of record time earlier.

    The outcome is that of records decided in order of time, partition and offset,
    however late they arrive: a late record takes back the decisions that it changes.
    Each batch decides its own records again together with the later ones of their keys,
    and the alert kept last before them; the latest decision on a record counts
    (``kept_alerts``).  No state is held between batches, and only stored files that
    reach into the horizon are read.  Records without a key are all kept."""
    place = ["partition", "offset"]

    def decide(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("partition", "offset", "key", "value", "ts").dropDuplicates(place).persist()
        try:
            keyed = rows.filter("key is not null")
            oldest = keyed.agg(F.min("ts")).first()[0]
            reach = F.expr(f"INTERVAL {horizon_hours} HOURS")
            stored = decisions.read(spark, T.StructType.fromDDL(ALERT_DECISION)).filter(
                (F.col("batch_id") < batch_id) & F.col("key").isNotNull() & (F.col("ts") >= F.lit(oldest).cast("timestamp") - reach))
            first = keyed.groupBy("key").agg(F.min("ts").alias("_first"))
            again = (latest_by_batch(stored, place).join(first, "key")
                     .filter((F.col("ts") >= F.col("_first")) | (F.col("kept") & (F.col("ts") >= F.col("_first") - reach))))
            both = keyed.unionByName(again.select(*keyed.columns)).dropDuplicates(place)
            placed = fixed_windows(both, "key", ["ts", *place], horizon_hours * 3600)
            first_of = F.row_number().over(Window.partitionBy("key", "window_start").orderBy("ts", *place)) == 1
            decided = placed.withColumn("kept", first_of).drop("window_start").unionByName(rows.filter("key is null").withColumn("kept", F.lit(True)))
            decisions.write(decided, batch_id)
        finally:
            rows.unpersist()

    return (records.filter(F.col("topic") == A.ALERT_TOPIC).writeStream.foreachBatch(decide)
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start())


def kept_alerts(spark, decisions: Sink) -> DataFrame:
    """The alerts that ``start_exact_alert_dedupe`` keeps as of its last batch."""
    latest = latest_by_batch(decisions.read(spark, T.StructType.fromDDL(ALERT_DECISION)), ["partition", "offset"])
    return latest.filter("kept").select("partition", "offset", "key", "value", "ts")


# --- keyed state in hash buckets ---------------------------------------------

BUCKET_STATE = "keys array<string>, states array<string>"


def _bucket_of(df: DataFrame, key: Column, buckets: int | None) -> Column:
    """Hash bucket of a key: state is kept per bucket (each holding the state
    of many keys) so that a micro-batch makes one Python call per bucket, not
    one per key.  The default is four buckets per shuffle partition; the
    number must stay the same for the life of a checkpoint."""
    n = buckets or 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64(key), F.lit(n))


def _load(state) -> dict:
    if not state.exists:
        return {}
    keys, states = state.get
    return {k: json.loads(v) for k, v in zip(keys, states)}


def _save(state, per_key: dict, timeout_ms: int) -> None:
    if not per_key:
        state.remove()
        return
    state.update((list(per_key), [json.dumps(v) for v in per_key.values()]))
    state.setTimeoutTimestamp(max(timeout_ms, state.getCurrentWatermarkMs()) + 1)


def _us(s: pd.Series) -> np.ndarray:
    if s.dt.tz is None:
        s = s.dt.tz_localize("UTC")
    return ((s - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1)).to_numpy(dtype=np.int64)


# --- sliding login limiter -----------------------------------------------

LIMIT_OUT = "attempt_id long, login_key string, ts timestamp, allowed boolean"


def _limiter_fn(limit: int, window_us: int):
    """Per key: ``frozen`` allowed times that can still count, and the
    ``open`` attempts (not older than the watermark) that may be re-decided
    when an earlier attempt arrives late."""
    def fn(bucket, pdfs, state):
        if state.hasTimedOut:
            state.remove()
            return
        per_key = _load(state)
        pdf = pd.concat(list(pdfs), ignore_index=True)
        wm_us = state.getCurrentWatermarkMs() * 1000
        out_id, out_key, out_ts, out_ok = [], [], [], []
        if len(pdf):
            pdf = pdf.assign(_t=_us(pdf["ts"])).sort_values(["login_key", "_t", "attempt_id"], kind="mergesort")
            for key, g in pdf.groupby("login_key", sort=False):
                st = per_key.get(key, {"frozen": [], "open": []})
                rows = sorted([(t, i) for t, i, _ in st["open"]] + list(zip(g["_t"].tolist(), g["attempt_id"].tolist())))
                allowed = deque(sorted(st["frozen"]))
                still_open, frozen = [], list(st["frozen"])
                for t, i in rows:
                    while allowed and allowed[0] < t - window_us:
                        allowed.popleft()
                    ok = len(allowed) < limit
                    if ok:
                        allowed.append(t)
                    out_id.append(i), out_key.append(key), out_ts.append(t), out_ok.append(ok)
                    if t >= wm_us:
                        still_open.append([t, i, ok])
                    elif ok:
                        frozen.append(t)
                per_key[key] = {"frozen": frozen, "open": still_open}
        for key in list(per_key):
            st = per_key[key]
            settled = [t for t, _, ok in st["open"] if t < wm_us and ok]
            frozen = [t for t in st["frozen"] + settled if t >= wm_us - window_us]
            still_open = [o for o in st["open"] if o[0] >= wm_us]
            if not still_open and not frozen:
                del per_key[key]
            else:
                per_key[key] = {"frozen": frozen, "open": still_open}
        newest = max([t for st in per_key.values() for t in st["frozen"] + [o[0] for o in st["open"]]] or [0])
        _save(state, per_key, (newest + window_us) // 1000)
        if out_id:
            yield pd.DataFrame({"attempt_id": np.array(out_id, dtype=np.int64), "login_key": out_key,
                                "ts": pd.to_datetime(np.array(out_ts, dtype=np.int64), unit="us", utc=True),
                                "allowed": np.array(out_ok, dtype=bool)})
    return fn


def start_login_limiter(attempts: DataFrame, decisions: Sink, checkpoint: str, limit: int = 5,
                        window_seconds: int = 60, delay: str = "1 minute", buckets: int | None = None,
                        trigger: dict | None = None):
    """Sliding-window login limiter over arriving attempts.

    Per key the state holds the attempts that may still be reordered (those
    not older than the watermark) and the allowed times that can still count
    against them; a batch re-decides the open attempts in (ts, attempt_id)
    order and emits their decisions.  The sink keeps, per attempt, the
    decision of the latest batch, which is final once the watermark passes it."""
    fn = _limiter_fn(limit, window_seconds * 1_000_000)
    decided = (attempts.select("attempt_id", "login_key", "ts", _bucket_of(attempts, F.col("login_key"), buckets).alias("_bucket"))
               .withWatermark("ts", delay)
               .groupBy("_bucket")
               .applyInPandasWithState(fn, LIMIT_OUT, BUCKET_STATE, "Update", GroupStateTimeout.EventTimeTimeout))
    return (decided.writeStream.outputMode("update")
            .foreachBatch(multi_sink_writer([(_same, decisions)]))
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start())


# --- challenge redemption ---------------------------------------------------

REDEEM_OUT = "attempt_id long, token string, ts timestamp, success boolean"


def _redeem_fn(ttl_us: int):
    """Per token: the challenge (answer, issue time) once seen, and its
    attempts (id, time, parsed answer) until no decision of them can change."""
    def fn(bucket, pdfs, state):
        if state.hasTimedOut:
            state.remove()
            return
        per_key = _load(state)
        pdf = pd.concat(list(pdfs), ignore_index=True)
        wm_us = state.getCurrentWatermarkMs() * 1000
        out = []
        if len(pdf):
            pdf = pdf.assign(_t=_us(pdf["event_ts"]))
            for key, g in pdf.groupby("_key", sort=False):
                st = per_key.get(key, {"c": None, "a": []})
                ch = g[g["kind"] == "challenge"]
                if len(ch):
                    st["c"] = [int(ch["answer"].iloc[0]), int(ch["_t"].iloc[0])]
                at = g[g["kind"] == "attempt"]
                for i, t, v in zip(at["attempt_id"].tolist(), at["_t"].tolist(), at["answer_value"].tolist()):
                    st["a"].append([int(i), int(t), None if pd.isna(v) else int(v)])
                winner = None
                if st["c"] is not None:
                    answer, issued = st["c"]
                    good = [(t, i) for i, t, v in st["a"] if v is not None and v == answer and t <= issued + ttl_us]
                    winner = min(good)[1] if good else None
                token = None if key.startswith("\u0000") else key
                out.extend((i, token, t, i == winner) for i, t, _ in st["a"])
                per_key[key] = st
        for key in list(per_key):
            st = per_key[key]
            ends = ([st["c"][1] + ttl_us] if st["c"] else []) + [t + ttl_us for _, t, _ in st["a"]]
            if max(ends) < wm_us:
                del per_key[key]
        newest = max([max(([st["c"][1]] if st["c"] else []) + [t for _, t, _ in st["a"]]) for st in per_key.values()]
                     or [0])
        _save(state, per_key, (newest + ttl_us) // 1000)
        if out:
            yield pd.DataFrame({"attempt_id": np.array([o[0] for o in out], dtype=np.int64),
                                "token": [o[1] for o in out],
                                "ts": pd.to_datetime(np.array([o[2] for o in out], dtype=np.int64), unit="us", utc=True),
                                "success": np.array([o[3] for o in out], dtype=bool)})
    return fn


def start_challenge_redeem(challenges: DataFrame, attempts: DataFrame, decisions: Sink, checkpoint: str,
                           ttl_seconds: int = 120, delay: str = "10 minutes", buckets: int | None = None,
                           trigger: dict | None = None):
    """Decide challenge answers as challenges and attempts arrive.

    Both streams are keyed by token; a token's state (its challenge and its
    attempts) lives until the watermark passes the last time at which a
    decision of it could still change, after which later attempts fail
    without state.  Attempts without a token are keyed on their own id."""
    c = challenges.select(F.col("token").alias("_key"), F.lit("challenge").alias("kind"),
                          F.lit(None).cast("bigint").alias("attempt_id"), "answer",
                          F.lit(None).cast("int").alias("answer_value"), F.col("issued_at").alias("event_ts"))
    a = attempts.select(F.coalesce("token", F.concat(F.lit("\u0000"), F.col("attempt_id").cast("string"))).alias("_key"),
                        F.lit("attempt").alias("kind"), "attempt_id",
                        F.lit(None).cast("int").alias("answer"),
                        parse_int32(F.col("answer_raw")).alias("answer_value"), F.col("ts").alias("event_ts"))
    # each input has its own watermark, and the slower one counts: neither may outrun the other
    events = (c.withWatermark("event_ts", delay).unionByName(a.withWatermark("event_ts", delay))
              .withColumn("_bucket", _bucket_of(attempts, F.col("_key"), buckets)))
    decided = events.groupBy("_bucket").applyInPandasWithState(
        _redeem_fn(ttl_seconds * 1_000_000), REDEEM_OUT, BUCKET_STATE, "Update", GroupStateTimeout.EventTimeTimeout)
    return (decided.writeStream.outputMode("update")
            .foreachBatch(multi_sink_writer([(_same, decisions)]))
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start())


# --- velocity windows ------------------------------------------------------

VELOCITY_OUT = T.StructType([
    T.StructField("account_id", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("window_sum", T.DoubleType()),
    T.StructField("txn_count", T.LongType())])


def start_velocity_windows(records: DataFrame, windows: Sink, checkpoint: str, lateness: str = "12 hours",
                           length: str = "5 minutes", slide: str = "1 minute", trigger: dict | None = None):
    """Per account, sums over hopping windows, updated as records arrive; the
    sink keeps the latest value of each window."""
    txns = (records.filter(F.col("topic").isin(*A.TRANSACTION_TOPICS))
            .withWatermark("ts", lateness).dropDuplicatesWithinWatermark(COORDS))
    counted = V.counted_transactions(txns)
    agg = (counted.groupBy("account_id", F.window("ts", length, slide).alias("w"))
           .agg(F.sum("amount").alias("window_sum"), F.count(F.lit(1)).alias("txn_count"))
           .select("account_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "window_sum", "txn_count"))
    return (agg.writeStream.outputMode("update")
            .foreachBatch(multi_sink_writer([(_same, windows)]))
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start())


# --- backend events ----------------------------------------------------------

def start_backend_events(log: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Normalise backend events continuously into daily index partitions.
    The file sink commits each batch once; late events are kept."""
    return (B.normalize_backend_events(log).writeStream.format("parquet").partitionBy("index")
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start(out))


DASH_AGG = T.StructType([
    T.StructField("minute_start", T.TimestampType()), T.StructField("endpoint", T.StringType()),
    T.StructField("events", T.LongType()), T.StructField("latency_sum", T.LongType()),
    T.StructField("latency_n", T.LongType()), T.StructField("amount_sum", T.DoubleType()),
    T.StructField("amount_n", T.LongType())])


def dashboard_panels(minutes: DataFrame, n: int = 10) -> DataFrame:
    """The three dashboard panels from per-minute, per-endpoint sums: events
    per minute (gaps filled), and average latency and amount of the ``n``
    busiest endpoints, in one table with a ``panel`` column."""
    per_minute = minutes.groupBy("minute_start").agg(F.sum("events").alias("n"))
    step = F.expr("INTERVAL 1 MINUTE")
    nxt = F.lead("minute_start").over(Window.orderBy("minute_start"))
    hist = (per_minute.withColumn("_last", F.coalesce(nxt - step, F.col("minute_start")))
            .select("minute_start", "n", F.explode(F.sequence("minute_start", "_last", step)).alias("_m"))
            .select(F.col("_m").alias("minute_start"),
                    F.when(F.col("_m") == F.col("minute_start"), F.col("n")).otherwise(F.lit(0)).alias("event_count")))
    per = (minutes.filter(F.col("endpoint").isNotNull()).groupBy("endpoint")
           .agg(F.sum("events").alias("event_count"),
                (F.sum("latency_sum") / F.sum("latency_n")).alias("avg_latency_ms"),
                (F.sum("amount_sum") / F.sum("amount_n")).alias("avg_amount")))
    top = rank_top(per, [F.col("event_count").desc(), F.col("endpoint").asc()], n)
    h = hist.select(F.lit("events_per_minute").alias("panel"), "minute_start",
                    F.lit(None).cast("string").alias("endpoint"), F.lit(None).cast("int").alias("rank"),
                    F.col("event_count").cast("bigint").alias("event_count"),
                    F.lit(None).cast("double").alias("avg_latency_ms"), F.lit(None).cast("double").alias("avg_amount"))
    t = top.select(F.lit("busiest_endpoints").alias("panel"), F.lit(None).cast("timestamp").alias("minute_start"),
                   "endpoint", "rank", F.col("event_count").cast("bigint").alias("event_count"),
                   "avg_latency_ms", "avg_amount")
    return h.unionByName(t)


def start_dashboard(log: DataFrame, out: str, checkpoint: str, lookback_minutes: int = 15, n: int = 10,
                    trigger: dict | None = None):
    """Keep the dashboard current: per-minute, per-endpoint counts and sums
    are maintained by a streaming aggregation (update mode, state bounded by a
    watermark of the look-back); every refresh merges the updated minutes into
    a table holding only the trailing look-back window and rewrites the panels
    from it.  Both are written as versions named after the batch."""
    ev = B.normalize_backend_events(log).withWatermark("ts", f"{lookback_minutes} minutes")
    agg = (ev.groupBy(F.window("ts", "1 minute").alias("w"), "endpoint")
           .agg(F.count(F.lit(1)).alias("events"), F.sum("latency_ms").cast("bigint").alias("latency_sum"),
                F.count("latency_ms").alias("latency_n"), F.sum("amount").alias("amount_sum"),
                F.count("amount").alias("amount_n"))
           .select(F.col("w.start").alias("minute_start"), "endpoint", "events", "latency_sum", "latency_n",
                   "amount_sum", "amount_n"))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = _latest_version(spark, f"{out}/minutes", before=batch_id)
        batch = batch.persist()
        try:
            if previous is not None and batch.isEmpty():
                return
            fresh = batch.withColumn("_v", F.lit(batch_id))
            rows = fresh if previous is None else previous.withColumn("_v", F.lit(-1)).unionByName(fresh)
            newest = rows.agg(F.max("minute_start")).first()[0]
            horizon = F.lit(newest) - F.expr(f"INTERVAL {lookback_minutes} MINUTES")
            cols = [f.name for f in DASH_AGG.fields if f.name not in ("minute_start", "endpoint")]
            trailing = (rows.filter(F.col("minute_start") > horizon)
                        .groupBy("minute_start", "endpoint").agg(F.max_by(F.struct(*cols), F.col("_v")).alias("r"))
                        .select("minute_start", "endpoint", *[F.col(f"r.{c}").alias(c) for c in cols]))
            trailing.write.mode("overwrite").parquet(_snapshot_path(f"{out}/minutes", batch_id))
            kept = spark.read.parquet(_snapshot_path(f"{out}/minutes", batch_id))
            dashboard_panels(kept, n).write.mode("overwrite").parquet(_snapshot_path(f"{out}/panels", batch_id))
        finally:
            batch.unpersist()

    return (agg.writeStream.outputMode("update").foreachBatch(refresh).option("checkpointLocation", checkpoint)
            .trigger(**_trigger(trigger or {"processingTime": "60 seconds"})).start())


def exact_panels(events: DataFrame, n: int = 10) -> DataFrame:
    """The dashboard's panels in one table: events per minute, and the average
    latency and amount of the ``n`` busiest endpoints."""
    per_minute = B.events_per_minute(events).select(
        F.lit("events_per_minute").alias("panel"), "minute_start", F.lit(None).cast("string").alias("endpoint"), "event_count",
        F.lit(None).cast("double").alias("average"))
    busiest = B.busiest_endpoints(events, n, latency_by_endpoint=F.avg("latency_ms"), amount_by_endpoint=F.avg("amount"))
    panels = busiest.select("endpoint", "event_count", F.expr(
        "stack(2, 'latency_by_endpoint', latency_by_endpoint, 'amount_by_endpoint', amount_by_endpoint) as (panel, average)"))
    return per_minute.unionByName(panels.withColumn("minute_start", F.lit(None).cast("timestamp")))


def start_exact_dashboard(log: DataFrame, out: str, checkpoint: str, lookback_minutes: int = 15, n: int = 10,
                          trigger: dict | None = None):
    """Refresh the dashboard's panels from the single events of the trailing window.

    The window ends at the newest event, to the microsecond, so sums of whole minutes
    wouldn't do.  Each refresh adds its events to those of the last one, drops what has
    left the window, and writes both the events and the panels as a new version.  As the
    newest event only moves on, no event that counts in the end is dropped early, and
    the order of arrival doesn't matter."""
    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = _latest_version(spark, f"{out}/events", before=batch_id)
        fresh = B.normalize_backend_events(batch).select("partition", "offset", "ts", "endpoint", "latency_ms", "amount").persist()
        try:
            rows = fresh if previous is None else previous.unionByName(fresh)
            newest = F.lit(rows.agg(F.max("ts")).first()[0]).cast("timestamp")
            trailing = rows.filter(F.col("ts") >= newest - F.expr(f"INTERVAL {lookback_minutes} MINUTES")).dropDuplicates(["partition", "offset"])
            trailing.write.mode("overwrite").parquet(_snapshot_path(f"{out}/events", batch_id))
        finally:
            fresh.unpersist()
        kept = spark.read.schema(trailing.schema).parquet(_snapshot_path(f"{out}/events", batch_id))
        exact_panels(kept, n).write.mode("overwrite").parquet(_snapshot_path(f"{out}/panels", batch_id))

    return (log.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
            .trigger(**_trigger(trigger or {"processingTime": "60 seconds"})).start())


# --- outbox relay ------------------------------------------------------------

def start_outbox_relay(outbox: DataFrame, records: Sink, sent_marks: Sink, checkpoint: str,
                       trigger: dict | None = None):
    """Relay appended outbox rows that are pending (sent exactly false) to the
    topic each names and record which ids were sent."""
    pending = outbox.filter(F.col("sent") == F.lit(False))

    def to_records(b: DataFrame) -> DataFrame:
        return b.select(F.col("id").alias("outbox_id"), F.col("type").alias("topic"),
                        F.col("aggregate_id").alias("key"), F.col("payload").alias("value"))

    def to_marks(b: DataFrame) -> DataFrame:
        return b.select(F.col("id").alias("outbox_id"), F.lit(True).alias("sent"))

    return (pending.writeStream.foreachBatch(multi_sink_writer([(to_records, records), (to_marks, sent_marks)]))
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger or {"processingTime": "10 seconds"}))
            .start())


# --- chat ------------------------------------------------------------------------

def start_chat_ingest(frames: DataFrame, rooms: DataFrame, messages: Sink, conversations: Sink, events: Sink,
                      checkpoint: str, trigger: dict | None = None):
    """Resolve inbound frames against the existing rooms (a stream-static
    join), then store messages, new conversations and chat events, each once
    however often its frame arrives."""
    id_base = rooms.select(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
    resolved = C.resolve_conversations(frames, rooms, F.lit(id_base), route_null_keys=False)
    def stored(b: DataFrame) -> DataFrame:
        return b.drop("type")

    outputs = [(stored, messages, ["inbound_id"]), (C.new_conversations, conversations, ["id"]),
               (C.chat_events, events, ["inbound_id"])]
    return (resolved.writeStream.foreachBatch(multi_sink_writer(outputs))
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start())


# --- container logs ------------------------------------------------------------

def start_log_shipping(lines: DataFrame, out: str, checkpoint: str, service_name: str = "backend",
                       service_env: str = "dev", trigger: dict | None = None):
    """Ship container log lines as they arrive, unchanged, tagged with the
    service name and environment; the file sink commits each batch once."""
    return (tag_lines(lines, service_name, service_env).writeStream.format("parquet")
            .option("checkpointLocation", checkpoint).trigger(**_trigger(trigger)).start(out))


# --- request ingest ---------------------------------------------------------------

def _snapshot_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/version={batch_id:012d}"


LEDGER_COLUMNS = {
    "payments": "id string, request_id long, type string, amount double, currency string, "
                "account_id string, payload string, created_at timestamp",
    "transfers": "id string, request_id long, type string, amount double, from_account string, "
                 "to_account string, payload string, created_at timestamp",
}


def _ledger_schema(name: str) -> T.StructType:
    return T.StructType.fromDDL(LEDGER_COLUMNS[name])


def ledger_log(out: str, name: str) -> KeyedLog:
    """The ledger ``name`` written by ``start_request_ingest``: keyed by id,
    the change from the latest request wins."""
    return KeyedLog(f"{out}/{name}", "id", ["request_id"])


def start_request_ingest(requests: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                         compact_every: int = 100):
    """Ingest request bodies continuously.

    Each micro-batch binds and validates its requests, writes rejected ones
    with their reasons to ``out/quarantine``, one outbox row per accepted
    request to ``out/outbox``, and the accepted rows to each ledger's change
    log; the ledger is the latest request per id over its log (see
    ``KeyedLog``), compacted into a new base every ``compact_every`` batches.
    Every write is named after the batch and overwritten on replay, so a
    restart neither loses nor repeats requests."""
    quarantine, outbox = Sink(f"{out}/quarantine"), Sink(f"{out}/outbox")

    def write(batch: DataFrame, batch_id: int) -> None:
        bound = I.bind_requests(batch).persist()
        try:
            quarantine.write(bound.filter(~F.col("accepted")).select("request_id", "endpoint", "received_at", "reasons"),
                             batch_id)
            accepted = bound.filter("accepted").withColumn("type", F.coalesce(
                F.col("raw_type"), F.when(F.col("kind") == "payment", F.lit("payment")).otherwise(F.lit("transfer"))))
            outbox.write(I.outbox_rows(accepted), batch_id)
            for kind, name in (("payment", "payments"), ("transfer", "transfers")):
                rows = I.ledger_rows(accepted, kind).select(*_ledger_schema(name).fieldNames())
                log = ledger_log(out, name)
                log.append(rows, batch_id)
                if (batch_id + 1) % compact_every == 0:
                    log.compact(batch.sparkSession, _ledger_schema(name), batch_id)
        finally:
            bound.unpersist()

    return (requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**_trigger(trigger)).start())


def _latest_version(spark, root: str, before: int | None = None):
    """The newest version under ``root`` (optionally older than batch ``before``), or None."""
    names = list_names(spark, root)
    versions = sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("version="))
    if before is not None:
        versions = [v for v in versions if v < before]
    if not versions:
        return None
    return spark.read.parquet(_snapshot_path(root, versions[-1]))


def latest_version(spark, root: str):
    """The newest version written under ``root`` (None when there is none)."""
    return _latest_version(spark, root)


def latest_ledger(spark, out: str, name: str):
    """The current ledger written by ``start_request_ingest``."""
    return ledger_log(out, name).current(spark, _ledger_schema(name)).drop("request_id")


# --- outbox change capture ---------------------------------------------------------

CDC_STATE_COLUMNS = ("id long, lsn long, offset long, op string, aggregate_type string, aggregate_id string, "
                     "type string, payload string, sent boolean, created_at string, event_type string")


def cdc_log(out: str) -> KeyedLog:
    """Outbox change events keyed by outbox id; the last by log position,
    then offset, wins (deletes stay as tombstones)."""
    return KeyedLog(out, "id", ["lsn", "offset"])


def start_cdc_state(changes: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                    compact_every: int = 100):
    """Merge outbox change events into a current-state table continuously.

    Each micro-batch appends its events to the state's change log; the
    current table is, per outbox id, the last change by log position (then
    offset), deletes included as tombstones so that an older change arriving
    later cannot bring a row back; the log is compacted into a new base every
    ``compact_every`` batches.  Writes are named after the batch, so a restart
    resumes from the last applied change."""
    a = F.col("payload.after")
    events = changes.select(
        F.coalesce(a["id"], F.col("payload.before.id")).alias("id"), F.col("payload.source.lsn").alias("lsn"),
        "offset", F.col("payload.op").alias("op"), a["aggregate_type"].alias("aggregate_type"),
        a["aggregate_id"].alias("aggregate_id"), a["type"].alias("type"), a["payload"].alias("payload"),
        a["sent"].alias("sent"), a["created_at"].alias("created_at"), a["event_type"].alias("event_type")
    ).filter(F.col("id").isNotNull())
    log = cdc_log(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)
        if (batch_id + 1) % compact_every == 0:
            log.compact(batch.sparkSession, T.StructType.fromDDL(CDC_STATE_COLUMNS), batch_id)

    return (events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**_trigger(trigger)).start())


def current_cdc_state(spark, out: str):
    """Live rows of the current state written by ``start_cdc_state``."""
    latest = cdc_log(out).current(spark, T.StructType.fromDDL(CDC_STATE_COLUMNS))
    return (latest.filter(F.col("op") != "d")
            .select("id", "aggregate_type", "aggregate_id", "type", "payload", "sent",
                    F.try_to_timestamp("created_at").alias("created_at"), "event_type"))



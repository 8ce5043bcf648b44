"""Outbox relay and change-data-capture jobs.

The outbox table is the queue between ingest and the topics: ``type`` names
the target topic and ``sent`` marks delivery.  A log-based capture of the
table (an envelope per change with ``before``/``after`` row images) is the
second relay path and the source for rebuilding and reconciling the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions import jsonvalues as J
from paystream.functions.ordering import sequence_number
from paystream.functions.text import squash_whitespace
from paystream.operators.alerts import HIGH_AMOUNT_MESSAGE
from paystream.sources.topics import rank_top

OUTBOX_COLUMNS = ["aggregate_type", "aggregate_id", "type", "payload", "sent", "created_at", "event_type"]


def relay_order() -> list[Column]:
    """Relay order: oldest first (rows without a time last), then by id."""
    return [F.col("created_at").asc_nulls_last(), F.col("id").asc()]


def pending(outbox: DataFrame) -> DataFrame:
    """Rows waiting for the relay: ``sent`` exactly false (null is not pending)."""
    return outbox.filter(F.col("sent") == F.lit(False))


def pending_outbox(outbox: DataFrame, n: int = 100) -> DataFrame:
    """The next relay batch: the oldest ``n`` pending rows with their rank."""
    return rank_top(pending(outbox), relay_order(), n).select(
        "rank", "id", "aggregate_type", "aggregate_id", "type", "payload", "created_at")


def relay_records(outbox: DataFrame) -> DataFrame:
    """Every pending row as a record on the topic its ``type`` names."""
    return pending(outbox).select(
        F.col("id").alias("outbox_id"), F.col("type").alias("topic"),
        F.col("aggregate_id").alias("key"), F.col("payload").alias("value"), "created_at")


def relay_outbox(outbox: DataFrame) -> DataFrame:
    """Records of all pending rows, numbered in relay order (created_at, then
    id).  Equivalent to draining the queue in batches of 100."""
    recs = relay_records(outbox).withColumnRenamed("outbox_id", "id")
    numbered = sequence_number(recs, relay_order(), "publish_seq")
    return numbered.select(F.col("id").alias("outbox_id"), "publish_seq", "topic", "key", "value")


def mark_sent(outbox: DataFrame, published_ids: DataFrame, id_col: str = "outbox_id") -> DataFrame:
    """New outbox snapshot with ``sent = true`` on exactly the published ids.
    Rows whose publish failed (absent from ``published_ids``) stay pending."""
    acks = published_ids.select(F.col(id_col).alias("id")).distinct().withColumn("_ack", F.lit(True))
    return (outbox.join(acks, "id", "left")
            .withColumn("sent", F.when(F.col("_ack"), F.lit(True)).otherwise(F.col("sent")))
            .drop("_ack"))


def backfill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace nulls with defaults before columns become required."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


# --- change capture -------------------------------------------------------

def _image_id(cdc: DataFrame) -> Column:
    return F.coalesce(F.col("payload.after.id"), F.col("payload.before.id"))


def route_outbox_cdc(cdc: DataFrame) -> DataFrame:
    """Captured inserts (and snapshot reads) as records on the topic each row
    names, keyed by aggregate id; updates and deletes emit nothing."""
    a = F.col("payload.after")
    return (cdc.filter(F.col("payload.op").isin("c", "r") & a.isNotNull())
            .select(F.col("offset").alias("source_offset"), a["id"].alias("outbox_id"),
                    a["type"].alias("topic"), a["aggregate_id"].alias("key"), a["payload"].alias("value"),
                    a["type"].alias("event_type"), a["aggregate_id"].alias("aggregate_id")))


def record_headers(records: DataFrame) -> Column:
    """Kafka headers carrying the extra fields of a routed record."""
    return F.array(
        F.struct(F.lit("eventType").alias("key"), F.col("event_type").cast("binary").alias("value")),
        F.struct(F.lit("aggregateId").alias("key"), F.col("aggregate_id").cast("binary").alias("value")))


def outbox_cdc_state(cdc: DataFrame) -> DataFrame:
    """The current outbox rebuilt from its changes: per id the last change by
    log position (then offset) decides; a delete removes the row.

    One keyed aggregate; redelivered changes carry the same image and change
    nothing."""
    last = (cdc.withColumn("_id", _image_id(cdc))
            .filter(F.col("_id").isNotNull())
            .groupBy("_id")
            .agg(F.max_by(F.struct(F.col("payload.op").alias("op"), F.col("payload.after").alias("after")),
                          F.struct(F.col("payload.source.lsn"), F.col("offset"))).alias("last")))
    a = F.col("last.after")
    return (last.filter(F.col("last.op") != "d")
            .select(F.col("_id").alias("id"), a["aggregate_type"].alias("aggregate_type"),
                    a["aggregate_id"].alias("aggregate_id"), a["type"].alias("type"),
                    a["payload"].alias("payload"), a["sent"].alias("sent"),
                    F.try_to_timestamp(a["created_at"]).alias("created_at"),
                    a["event_type"].alias("event_type")))


def diff_snapshots(source: DataFrame, target: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Keyed reconciliation of two snapshots: source keys missing from the
    target are 'added'; keys in both with any differing column (null-safe) are
    'changed', with the sorted names of the differing columns.  Target-only
    keys are ignored."""
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in cols]).withColumn("_in_t", F.lit(True))
    j = source.select(key, *cols).join(t, key, "left")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_t_{c}")), F.lit(c)) for c in sorted(cols)]))
    return (j.withColumn("changed_columns", F.when(F.col("_in_t"), diffs).otherwise(F.array().cast("array<string>")))
            .withColumn("status", F.when(F.col("_in_t").isNull(), F.lit("added"))
                        .when(F.size("changed_columns") > 0, F.lit("changed")))
            .filter(F.col("status").isNotNull())
            .select(key, "status", "changed_columns"))


def missing_rows(source: DataFrame, target: DataFrame, cols: list[str], target_cols: list[str] | None = None) -> DataFrame:
    """Distinct whitespace-normalised source rows that have no equal target
    row (EXCEPT DISTINCT; nulls equal each other)."""
    target_cols = target_cols or cols
    s = source.select(*[squash_whitespace(F.col(c)).alias(c) for c in cols])
    t = target.select(*[squash_whitespace(F.col(tc)).alias(c) for c, tc in zip(cols, target_cols)])
    return s.subtract(t)


def cdc_high_amount(cdc: DataFrame, limit: float = 1000.0) -> DataFrame:
    """The high-amount rule over payment payloads embedded in outbox changes.

    The embedded text must be a JSON object with no fields other than ``id``
    and ``amount``; ``id`` binds as text, ``amount`` must be a number.  Without an
    id the rule doesn't fire; a missing amount binds as 0."""
    v = J.parse(F.col("payload.after.payload"))
    df = cdc.select("offset", v.alias("v"))
    keys = F.json_object_keys(F.to_json(F.col("v")))
    id_v = J.field(F.col("v"), "$.id")
    amt_v = J.field(F.col("v"), "$.amount")
    id_kind, amt_kind = J.kind(id_v), J.kind(amt_v)
    number = J.NUMBER_KINDS
    ok = ((J.kind(F.col("v")) == "OBJECT")
          & (F.size(F.array_except(keys, F.array(F.lit("id"), F.lit("amount")))) == 0)
          & id_kind.isin("STRING", *number)
          & (amt_kind.isNull() | amt_kind.isin("VOID", *number)))
    amount = F.coalesce(F.when(amt_kind.isin(*number), J.as_double(amt_v)), F.lit(0.0))
    bound = df.filter(ok).select("offset", J.as_string(id_v).alias("key"), amount.alias("amount"))
    return (bound.filter(F.col("amount") > F.lit(limit))
            .select(F.col("offset").alias("source_offset"), "key",
                    F.concat(F.lit(HIGH_AMOUNT_MESSAGE), "key").alias("value"),
                    "amount"))


def _capture_order() -> list[Column]:
    """Order of captured changes, as fields of a struct: log position (missing last), partition, offset."""
    lsn = F.col("payload.source.lsn")
    return [lsn.isNull().alias("no_lsn"), lsn.alias("lsn"), F.col("partition").alias("p"), F.col("offset").alias("o")]


def merge_relays(cdc: DataFrame, outbox: DataFrame) -> DataFrame:
    """One record for each outbox row that change capture or the poller relayed.

    The first captured record counts, else the polled one; ``captured`` and
    ``polled`` tell how many there were.  Records are told apart by outbox id only,
    so equal content of different rows stays.  One aggregate over both paths, so it
    doesn't matter which delivers first."""
    a = F.col("payload.after")
    captured = cdc.filter(F.col("payload.op").isin("c", "r") & a["id"].isNotNull()).select(
        a["id"].alias("outbox_id"), F.lit(1).alias("captured"), F.lit(0).alias("polled"),
        F.struct(F.lit(1).alias("path"), *_capture_order(), a["type"].alias("topic"), a["aggregate_id"].alias("key"), a["payload"].alias("value")).alias("r"))
    polled = outbox.filter(F.col("sent").isNotNull()).select(
        F.col("id").alias("outbox_id"), F.lit(0).alias("captured"), F.lit(1).alias("polled"),
        F.struct(F.lit(2).alias("path"), F.lit(True).alias("no_lsn"), F.lit(None).cast("long").alias("lsn"), F.lit(None).cast("int").alias("p"),
                 F.lit(None).cast("long").alias("o"), F.col("type").alias("topic"), F.col("aggregate_id").alias("key"), F.col("payload").alias("value")).alias("r"))
    merged = captured.union(polled).groupBy("outbox_id").agg(F.min("r").alias("r"), F.sum("captured").alias("captured"), F.sum("polled").alias("polled"))
    return merged.select("outbox_id", "r.topic", "r.key", "r.value", "captured", "polled")


def captured_payment_alerts(cdc: DataFrame, limit: float = 1000.0) -> DataFrame:
    """The high-amount rule over captured transactions, once for each outbox row.

    Payloads are read leniently: fields other than ``id`` and ``amount`` are ignored."""
    a = F.col("payload.after")
    inserts = (cdc.filter(F.col("payload.op").isin("c", "r") & a["id"].isNotNull())
               .select(a["id"].alias("outbox_id"), F.struct(*_capture_order()).alias("at"), J.parse(a["payload"]).alias("_v")))
    v = F.col("_v")
    id_v = J.field(v, "$.id")
    read = J.fenced(inserts, ["outbox_id", "at"], {
        "key": F.when((J.kind(v) == "OBJECT") & J.kind(id_v).isin("STRING", *J.NUMBER_KINDS), J.as_string(id_v)), "amount": J.lenient_amount(v)})
    fired = read.filter(F.col("key").isNotNull() & ~F.isnan("amount") & (F.col("amount") > limit))
    first = fired.groupBy("outbox_id").agg(F.min(F.struct("at", "key", "amount")).alias("r"))
    return first.select("outbox_id", "r.key", F.concat(F.lit(HIGH_AMOUNT_MESSAGE), "r.key").alias("value"), "r.amount")


def relay_lag(cdc: DataFrame, pct: int = 95) -> DataFrame:
    """For each topic and day: outbox rows written, how many of them were marked sent, and how long that took.

    A row's times are those of its first captured insert and of the first update
    that marks it sent, so changes delivered again count once."""
    a, at = F.col("payload.after"), F.col("payload.source.ts_ms")
    rows = (cdc.filter(at.isNotNull() & a["id"].isNotNull()).groupBy(a["id"].alias("id"))
            .agg(F.min(F.when(F.col("payload.op") == "c", F.struct(at.alias("ms"), *_capture_order(), a["type"].alias("topic")))).alias("w"),
                 F.min(F.when((F.col("payload.op") == "u") & a["sent"], at)).alias("relayed"))
            .filter("w is not null")
            .select("w.topic", F.to_date(F.timestamp_millis("w.ms")).alias("day"), (F.col("relayed") - F.col("w.ms")).alias("lag")))
    # nearest-rank percentile from the counts of each lag; nulls sort first and count nothing
    counts = rows.groupBy("topic", "day", "lag").agg(F.count(F.lit(1)).alias("n"), F.count("lag").alias("timed"))
    w = Window.partitionBy("topic", "day")
    reached = F.sum("timed").over(w.orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)) * 100 >= F.sum("timed").over(w) * pct
    return (counts.withColumn("_reached", reached).groupBy("topic", "day")
            .agg(F.sum("n").alias("written"), F.sum("timed").alias("relayed"),
                 F.min(F.when(F.col("_reached"), F.col("lag"))).alias(f"p{pct}_lag_ms"), F.max("lag").alias("max_lag_ms")))


def count_gaps(one: DataFrame, other: DataFrame, keys: list[str], names: tuple[str, str]) -> DataFrame:
    """Rows that occur a different number of times on both sides, with both counts.

    Null is a value of its own.  Both sides are counted in one aggregate, so a very
    frequent row is counted where it is read."""
    both = (one.select(*keys, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
            .union(other.select(*keys, F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    return (both.groupBy(*keys).agg(F.sum("_a").alias(names[0]), F.sum("_b").alias(names[1]))
            .filter(F.col(names[0]) != F.col(names[1])))

"""Threshold alerting: read transaction records, flag large amounts, build and
persist alert records, and the reports built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.functions import jsonvalues as J
from paystream.sources.topics import rank_top

TRANSACTION_TOPICS = ["payments.events", "transfers.events"]
ALERT_TOPIC = "alerts.suspect"
ALERT_TYPE = "threshold_exceeded"
DEFAULT_THRESHOLD = 10000.0
HIGH_AMOUNT_LIMIT = 1000.0
HIGH_AMOUNT_MESSAGE = "High amount transaction detected: "


def read_values(records: DataFrame) -> DataFrame:
    """Adds ``v`` (the parsed value), ``readable``, ``amount`` and ``type``.

    The value is parsed exactly once per record: the parsed value and the
    fields read from it leave through a one-row generator, so later filters
    on them are not pushed below it and cannot re-inline the parse."""
    parsed = records.withColumn("_v", J.parse("value"))
    v = F.col("_v")
    return J.fenced(parsed, records.columns, {"v": v, "readable": v.isNotNull(),
                                              "amount": J.lenient_amount(v), "type": J.lenient_type(v)})


def reaches(amount: Column, threshold: float) -> Column:
    """``amount >= threshold``; NaN never reaches a threshold."""
    return ~F.isnan(amount) & (amount >= F.lit(threshold))


def alert_value(type_col: Column, amount: Column) -> Column:
    """The alert message: {"alert":"threshold_exceeded","type":T,"amount":A}."""
    return F.to_json(F.struct(F.lit(ALERT_TYPE).alias("alert"), type_col.alias("type"), amount.alias("amount")))


def threshold_alerts(records: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Records whose amount reaches the threshold, as alert records keyed like
    their input: topic, partition, offset, key, type, amount and the alert
    ``value``."""
    ev = read_values(records)
    return (ev.filter(F.col("readable") & reaches(F.col("amount"), threshold))
            .select("topic", "partition", "offset", "key", "type", "amount",
                    alert_value(F.col("type"), F.col("amount")).alias("value"),
                    "ts"))


def dead_letters(records: DataFrame) -> DataFrame:
    """Records the detector cannot read, with the reason instead of a silent drop."""
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.col("value").rlike(r"\S"), F.lit("empty_value"))
              .when(J.parse("value").isNull(), F.lit("malformed_json")))
    return (records.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "key", "value", "reason"))


def to_alert_rows(alert_records: DataFrame, topic: str = ALERT_TOPIC) -> DataFrame:
    """Alert records as rows of the alerts table; unreadable values are skipped."""
    ev = read_values(alert_records)
    return (ev.filter(F.col("readable"))
            .select(F.col("partition").alias("kafka_partition"),
                    F.col("offset").alias("kafka_offset"),
                    F.lit(None).cast("string").alias("event_id"),
                    F.lit(ALERT_TYPE).alias("alert_type"),
                    F.col("type").alias("source_type"),
                    F.col("amount"),
                    F.col("value").alias("payload"),
                    F.coalesce(F.col("topic"), F.lit(topic)).alias("kafka_topic"),
                    F.col("ts").alias("created_at")))


def dedupe_alerts(alert_records: DataFrame) -> DataFrame:
    """One record per natural key (the record key): the earliest by time, then
    partition, then offset, with the number of copies.  Null keys never match:
    each such record is its own group.

    A single keyed aggregate with partial aggregation: a key repeated millions
    of times is combined map-side and never collected."""
    group = F.coalesce(F.concat(F.lit("k"), F.col("key")),
                       F.concat(F.lit("r"), F.col("partition").cast("string"), F.lit(":"), F.col("offset").cast("string")))
    return (alert_records.groupBy(group.alias("_g"))
            .agg(F.min(F.struct("ts", "partition", "offset", "key", "value")).alias("f"),
                 F.count(F.lit(1)).alias("copies"))
            .select(F.col("f.partition").alias("partition"), F.col("f.offset").alias("offset"),
                    F.col("f.key").alias("key"), F.col("f.value").alias("value"), F.col("f.ts").alias("ts"), "copies"))


def not_yet_stored(new_alerts: DataFrame, stored: DataFrame, key: str = "key") -> DataFrame:
    """Alerts whose key is not in the sink yet (idempotent insert)."""
    return new_alerts.join(stored.select(key).distinct(), on=key, how="left_anti")


def enrich_alerts(alert_records: DataFrame, cutoff: float = DEFAULT_THRESHOLD,
                  pipeline: str = "alerts_enriched", index_prefix: str = "alerts.enriched-") -> DataFrame:
    """Tag alert records with a risk level and the pipeline, and name the
    daily index each belongs to."""
    v = J.parse("value")
    df = alert_records.withColumn("v", v).withColumn("is_obj", J.kind(F.col("v")) == "OBJECT")
    nested = J.field(F.col("v"), "$.payload.amount")
    flat = J.field(F.col("v"), "$.amount")
    amt_v = F.when(nested.isNotNull() & (J.kind(nested) != "VOID"), nested).otherwise(flat)
    amount = (F.when(J.kind(amt_v) == "STRING", F.coalesce(J.as_finite(amt_v), F.lit(0.0)))
              .otherwise(J.as_double(amt_v)))
    df = df.withColumn("amount", F.when(F.col("is_obj"), amount))
    risk = risk_level(F.col("amount"), cutoff)
    return df.select(
        "partition", "offset", "key",
        F.when(F.col("is_obj"), J.text_field(F.col("v"), "$.alert")).alias("alert"),
        F.when(F.col("is_obj"), J.text_field(F.col("v"), "$.type")).alias("type"),
        "amount",
        F.when(~F.col("is_obj") | F.col("is_obj").isNull(), F.col("value")).alias("message"),
        risk.alias("risk_level"),
        F.lit(pipeline).alias("pipeline"),
        daily_index(F.col("ts"), index_prefix).alias("index"),
        "ts")


def risk_level(amount: Column, cutoff: float = DEFAULT_THRESHOLD) -> Column:
    """'high' at or above the cutoff, 'normal' below it, null without an amount."""
    return F.when(amount >= F.lit(cutoff), F.lit("high")).when(amount.isNotNull(), F.lit("normal"))


def daily_index(ts: Column, prefix: str) -> Column:
    """Daily index name: prefix plus the UTC date as yyyy.MM.dd."""
    return F.concat(F.lit(prefix), F.date_format(ts, "yyyy.MM.dd"))


def latest_alerts(alert_rows: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest alerts, nulls first as the alert listing orders them."""
    order = [F.col("created_at").desc_nulls_first(), F.col("kafka_offset").desc(), F.col("kafka_partition").asc()]
    return rank_top(alert_rows, order, n).select(
        "rank", "kafka_partition", "kafka_offset", "source_type", "amount", "payload", "created_at")


def alert_bursts(enriched: DataFrame, window: str = "5 minutes", min_count: int = 3) -> DataFrame:
    """Windows holding at least ``min_count`` alerts of one risk level."""
    return (enriched.groupBy(F.window("ts", window).alias("w"), "risk_level")
            .agg(F.count(F.lit(1)).alias("alert_count"))
            .filter(F.col("alert_count") >= min_count)
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "risk_level", "alert_count"))


def alert_risk_daily(enriched: DataFrame) -> DataFrame:
    """Count and mean amount of enriched alerts per daily index and risk level."""
    return (enriched.groupBy("index", "risk_level")
            .agg(F.count(F.lit(1)).alias("alerts"), F.avg("amount").alias("avg_amount")))


def alert_rate_by_day(records: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Records, alerts and unreadable records per topic and UTC day.

    Each record is reduced to its coordinates and two flags before copies are
    removed, so the de-duplicating shuffle carries no value text."""
    ev = read_values(records)
    flags = ev.select("topic", "partition", "offset", F.to_date("ts").alias("day"),
                      (F.col("readable") & reaches(F.col("amount"), threshold)).alias("alerting"),
                      (~F.col("readable")).alias("unreadable")).distinct()
    return (flags.groupBy("topic", "day")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if("alerting").alias("alerts"),
                 F.count_if("unreadable").alias("unreadable"))
            .withColumn("alert_rate", F.col("alerts") / F.col("records")))


def default_rules(high_limit: float = HIGH_AMOUNT_LIMIT, threshold: float = DEFAULT_THRESHOLD):
    """The platform's row rules as ``(rule_id, predicate, message)`` builders
    over the columns ``amount`` and ``txn_id``."""
    amt, txn = F.col("amount"), F.col("txn_id")
    return [
        ("high_amount", ~F.isnan(amt) & (amt > F.lit(high_limit)),
         F.concat(F.lit(HIGH_AMOUNT_MESSAGE), F.coalesce(txn, F.lit("")))),
        ("threshold_exceeded", reaches(amt, threshold), F.lit(None).cast("string")),
    ]


def apply_rules(records: DataFrame, rules=None) -> DataFrame:
    """One row per record and rule that fires.  Rules are independent row
    predicates, evaluated together in one projection and exploded."""
    rules = rules if rules is not None else default_rules()
    ev = read_values(records).filter(F.col("readable")).withColumn("txn_id", J.text_field(F.col("v"), "$.id"))
    fired = F.array_compact(F.array(*[
        F.when(pred, F.struct(F.lit(rid).alias("rule_id"), msg.cast("string").alias("message")))
        for rid, pred, msg in rules]))
    return (ev.select("topic", "partition", "offset", "txn_id", "amount", F.explode(fired).alias("r"))
            .select("topic", "partition", "offset", F.col("r.rule_id").alias("rule_id"), "txn_id", "amount",
                    F.col("r.message").alias("message")))

"""Velocity rule: sum of an account's amounts over a trailing time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions import jsonvalues as J
from paystream.operators.alerts import read_values

ACCOUNT_FIELDS = {
    "payments.events": ["accountId", "account_id"],
    "transfers.events": ["from", "from_account", "fromAccount"],
}


def counted_transactions(records: DataFrame) -> DataFrame:
    """Records that count for the velocity rule: JSON objects with a positive
    amount and an account (payments: the account; transfers: the source
    account).  Among alias fields the one written last in the text wins."""
    ev = read_values(records).filter(F.col("readable") & (J.kind(F.col("v")) == "OBJECT"))
    pay = J.as_string(J.last_alias(F.col("value"), F.col("v"), ACCOUNT_FIELDS["payments.events"]))
    trf = J.as_string(J.last_alias(F.col("value"), F.col("v"), ACCOUNT_FIELDS["transfers.events"]))
    account = F.when(F.col("topic") == "payments.events", pay).when(F.col("topic") == "transfers.events", trf)
    amount = J.as_double(J.field(F.col("v"), "$.amount"))
    return (ev.select("topic", "partition", "offset", "ts", account.alias("account_id"),
                      F.when(J.kind(J.field(F.col("v"), "$.amount")) != "BOOLEAN", amount).alias("amount"))
            .filter(F.col("account_id").isNotNull() & (F.col("amount") > 0) & ~F.isnan("amount")))


def velocity_alerts(txns: DataFrame, threshold: float = 10000.0, window_minutes: int = 5,
                    bucket_minutes: int = 60, rule_id: str = "velocity_5m") -> DataFrame:
    """Per record, the sum of the same account's amounts with ts in
    [ts - window, ts] (equal times included); alert when above the threshold.

    Each amount enters its account's running total at its own time and leaves it
    just after the window, so the total at a record's time is its window's sum, and
    the time needed grows with the records, not with the pairs of them.  Totals
    are exact decimals; amounts from 10^15 on are totalled apart, as doubles.

    Running totals go over (account, hour bucket), so a busy account is spread over
    many tasks; each record near the end of a bucket is copied into the next one as
    context only, which copies no more than a window's worth of rows."""
    w_us = window_minutes * 60 * 1_000_000
    b_us = bucket_minutes * 60 * 1_000_000
    t = txns.withColumn("_t", F.unix_micros("ts"))
    b = F.floor(F.col("_t") / b_us)
    copies = F.array_compact(F.array(
        F.struct(b.alias("_b"), F.lit(False).alias("_ctx")),
        F.when(F.col("_t") >= (b + 1) * b_us - w_us, F.struct((b + 1).alias("_b"), F.lit(True).alias("_ctx")))))
    placed = t.select("*", F.inline(copies))
    huge = F.col("amount") >= 1e15
    exact = F.when(huge, F.lit(0)).otherwise(F.col("amount")).cast("decimal(38,12)")
    rough = F.when(huge, F.col("amount")).otherwise(F.lit(0.0))
    # even places are times at which amounts enter and totals are read; the odd places between them are for leaving
    turns = placed.select("*", F.inline(F.array(
        F.struct((2 * F.col("_t")).alias("_at"), F.lit(True).alias("_enters"), exact.alias("_exact"), rough.alias("_rough")),
        F.struct((2 * (F.col("_t") + w_us) + 1).alias("_at"), F.lit(False).alias("_enters"), (-exact).alias("_exact"), (-rough).alias("_rough")))))
    turns = turns.filter(F.col("_enters") | (F.col("_at") < 2 * (F.col("_b") + 1) * b_us))
    so_far = Window.partitionBy("account_id", "_b").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = turns.withColumn("window_sum", F.sum("_exact").over(so_far).cast("double") + F.sum("_rough").over(so_far))
    return (summed.filter(F.col("_enters") & ~F.col("_ctx") & (F.col("window_sum") > F.lit(threshold)))
            .select("topic", "partition", "offset", "account_id", "ts", "window_sum",
                    F.lit("high").alias("risk_level"), F.lit(rule_id).alias("rule_id")))


def velocity_windows(txns: DataFrame, threshold: float = 10000.0, length: str = "5 minutes",
                     slide: str = "1 minute") -> DataFrame:
    """Hopping-window form (what a streaming job maintains): per account and
    window, the sum and count of amounts, kept when the sum is above the threshold."""
    return (txns.groupBy("account_id", F.window("ts", length, slide).alias("w"))
            .agg(F.sum("amount").alias("window_sum"), F.count(F.lit(1)).alias("txn_count"))
            .filter(F.col("window_sum") > F.lit(threshold))
            .select("account_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "window_sum", "txn_count"))

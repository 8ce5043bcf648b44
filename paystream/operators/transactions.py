"""Questions that look at a transaction together with the ones before it:
charges made twice, features for a fraud model, and the way of suspicious funds."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.functions.sequences import latest_marker, totals_before, with_previous

DAY_US = 24 * 3600 * 1_000_000
HOUR_US = 3600 * 1_000_000


def _caseless(c: str) -> Column:
    """Text with A to Z in lower case, as a key in which null is a value of its own."""
    return F.coalesce(F.concat(F.lit("="), F.translate(c, ascii_uppercase, ascii_lowercase)), F.lit(""))


def double_charges(ledger: DataFrame) -> DataFrame:
    """Payments that repeat an earlier one of at most 24 hours before: same account and
    amount, same type and currency but for their case.

    Only the last such payment before each can be near enough, so one ordered pass
    finds it, however many payments of a busy account are alike."""
    known = ledger.filter("account_id is not null and created_at is not null and amount is not null and not isnan(amount)")
    alike = known.withColumns({"_type": _caseless("type"), "_currency": _caseless("currency")})
    placed = with_previous(alike, ["account_id", "amount", "_type", "_currency"], ["created_at", "id"], "created_at",
                           ["created_at", "id"], "previous", "1 day")
    return (placed.filter(F.unix_micros("created_at") - F.unix_micros("previous.created_at") <= DAY_US)
            .select("id", F.col("previous.id").alias("previous_id"), "account_id", "amount", "currency", "created_at",
                    F.col("previous.created_at").alias("previous_created_at")))


def transaction_features(accepted: DataFrame) -> DataFrame:
    """One row for each accepted request with what its account's earlier requests tell.

    An account is the payer: a payment's account or the account a transfer comes
    from.  All features are running totals up to the request, so later requests
    change none.  For the last 24 hours, a request enters the totals at its time and
    leaves them a day later.  Those sums are exact decimals; amounts from 10^15 on are
    added apart, as doubles.  Requests without an account have no history."""
    account = F.coalesce("account_id", "from_account")
    t = accepted.select(
        "request_id", "kind", account.alias("account_id"), "amount", "to_account", F.unix_micros("received_at").alias("_t"),
        F.coalesce(F.concat(F.lit("="), account), F.col("request_id").cast("string")).alias("_who"))
    first = (t.filter("to_account is not null").groupBy("_who", "to_account")
             .agg(F.min(F.struct("_t", "request_id"))["request_id"].alias("request_id"))
             .select("request_id", F.lit(True).alias("_first")))
    t = t.join(first, "request_id", "left").withColumn("_first", F.coalesce("_first", F.lit(False)))
    # requests stand at even places; the odd places just after them are for leaving
    turns = t.select("*", F.inline(F.array(F.struct((2 * F.col("_t")).alias("_at"), F.lit(1).alias("_turn")),
                                           F.struct((2 * (F.col("_t") + DAY_US) + 1).alias("_at"), F.lit(-1).alias("_turn")))))
    enters, turn, huge = F.col("_turn") == 1, F.col("_turn"), F.col("amount") >= 1e15
    seen = totals_before(turns, ["_who"], ["_at", "request_id"], F.floor(F.col("_at") / (2 * HOUR_US)), {
        "_count": (F.sum, enters.cast("long")),
        "_sum": (F.sum, F.when(enters, F.col("amount"))),
        "_last": (F.max, F.when(enters, F.col("_t"))),
        "_payees": (F.sum, (enters & F.col("_first")).cast("long")),
        "_day_count": (F.sum, turn.cast("long")),
        "_day_exact": (F.sum, F.when(huge, F.lit(0)).otherwise(F.col("amount") * turn).cast("decimal(38,12)")),
        "_day_rough": (F.sum, F.when(huge, F.col("amount") * turn).otherwise(F.lit(0.0)))})
    return seen.filter(enters).select(
        "request_id", "kind", "account_id", "amount",
        F.coalesce("_count", F.lit(0)).alias("prior_count"),
        F.try_divide("amount", F.try_divide("_sum", "_count")).alias("mean_ratio"),
        ((F.col("_t") - F.col("_last")) / 1e6).alias("idle_seconds"),
        F.coalesce("_day_count", F.lit(0)).alias("count_24h"),
        F.coalesce(F.col("_day_exact").cast("double") + F.col("_day_rough"), F.lit(0.0)).alias("sum_24h"),
        F.coalesce("_payees", F.lit(0)).alias("payees"),
        F.when(F.col("to_account").isNotNull(), F.col("_first")).alias("new_payee"))


def _passed_on(received: DataFrame, sent: DataFrame) -> DataFrame:
    """The transfers of ``sent`` whose account received one of ``received`` in the 24 hours
    before, with the latest of these as ``via_id`` (the lowest id of equal times)."""
    # money that arrives counts just after its time, so that equal times don't connect
    arrivals = (received.filter("to_account is not null").groupBy(F.col("to_account").alias("from_account"), "created_at")
                .agg(F.min("id").alias("_via")).withColumn("_at", 2 * F.unix_micros("created_at") + 1).drop("created_at"))
    asked = sent.join(arrivals.select("from_account").distinct(), "from_account", "left_semi").withColumn("_at", 2 * F.unix_micros("created_at"))
    placed = latest_marker(asked.unionByName(arrivals, allowMissingColumns=True), ["from_account"], ["_at", "_via"], None,
                           F.col("_via").isNotNull(), "_from", F.floor(F.col("_at") / (2 * HOUR_US)))
    return (placed.filter(F.col("id").isNotNull() & (F.col("_at") + 1 - F.col("_from._at") <= 2 * DAY_US))
            .select(*sent.columns, F.col("_from._via").alias("via_id")))


def trace_funds(transfers: DataFrame, work: str, threshold: float = 10_000.0) -> DataFrame:
    """Suspicious transfers (``threshold`` or more) and all that may pass their funds on.

    A transfer passes funds on when its account received a suspicious or traced
    transfer at most 24 hours before.  Each round finds the transfers one step
    further, so every one is reached by the fewest steps.  ``work`` is a new folder
    that keeps each round's finds and what is still open; no round reads what
    earlier ones found."""
    spark = transfers.sparkSession
    columns = ["id", "from_account", "to_account", "amount", "created_at"]
    transfers.select(*columns, (F.coalesce("amount", F.lit(0.0)) >= threshold).alias("suspicious")).write.partitionBy("suspicious").parquet(f"{work}/all")
    ledger = spark.read.schema(transfers.select(*columns).schema.add("suspicious", "boolean")).parquet(f"{work}/all")
    found = ledger.filter("suspicious").select(*columns, F.lit(None).cast("string").alias("via_id"))
    still_open = ledger.filter("not suspicious and from_account is not null").select(*columns)
    schema, hops = found.schema, 0
    found.write.parquet(f"{work}/traced/hops=0")
    while not (last := spark.read.schema(schema).parquet(f"{work}/traced/hops={hops}")).isEmpty():
        hops += 1
        _passed_on(last, still_open).write.parquet(f"{work}/traced/hops={hops}")
        reached = spark.read.schema(schema).parquet(f"{work}/traced/hops={hops}")
        still_open.join(reached.select("id"), "id", "left_anti").write.parquet(f"{work}/open/{hops}")
        still_open = spark.read.schema(still_open.schema).parquet(f"{work}/open/{hops}")
    return spark.read.schema(schema.add("hops", "integer")).parquet(f"{work}/traced").select(*columns, "hops", "via_id")

"""Ingest of payment and transfer requests: bind the request body, validate
it, build ledger rows and outbox rows, and upsert the ledgers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions import jsonvalues as J

PAYMENTS_ENDPOINT = "/events/payments"
TRANSFERS_ENDPOINT = "/events/transfers"

# Field names accepted for each bound field (request aliases).
PAYMENT_FIELDS = {
    "id": ["id"], "type": ["type"], "amount": ["amount"], "currency": ["currency"],
    "account_id": ["accountId", "account_id"],
}
TRANSFER_FIELDS = {
    "id": ["id"], "type": ["type"], "amount": ["amount"],
    "from_account": ["from", "from_account", "fromAccount"],
    "to_account": ["to", "to_account", "toAccount"],
}

KINDS = {
    "payment": dict(endpoint=PAYMENTS_ENDPOINT, fields=PAYMENT_FIELDS, default_type="payment",
                    topic="payments.events",
                    payload_keys=[("id", "id"), ("type", "type"), ("amount", "amount"),
                                  ("currency", "currency"), ("accountId", "account_id")]),
    "transfer": dict(endpoint=TRANSFERS_ENDPOINT, fields=TRANSFER_FIELDS, default_type="transfer",
                     topic="transfers.events",
                     payload_keys=[("id", "id"), ("type", "type"), ("amount", "amount"),
                                   ("from", "from_account"), ("to", "to_account")]),
}

def bind_requests(requests: DataFrame) -> DataFrame:
    """Bind request bodies of both endpoints in one pass.

    Adds ``kind`` ('payment' or 'transfer', by endpoint), the bound fields of
    both kinds (those of the other kind stay null), ``payload``, ``reasons``
    (sorted codes: ``malformed`` alone, or ``amount_not_positive`` and/or
    ``blank_id``) and ``accepted``.  Requests to other endpoints are dropped."""
    body = F.col("body")
    is_pay = F.col("endpoint") == PAYMENTS_ENDPOINT
    df = (requests.filter(F.col("endpoint").isin(PAYMENTS_ENDPOINT, TRANSFERS_ENDPOINT))
          .withColumn("v", J.parse(body)))
    v = F.col("v")
    bound = {"id": J.field(v, "$.id"), "type": J.field(v, "$.type"), "amount": J.field(v, "$.amount")}
    for kind, spec in KINDS.items():
        for name, aliases in spec["fields"].items():
            if name not in bound:
                bound[name] = J.last_alias(body, v, aliases)
    df = df.withColumns({f"_{n}": c for n, c in bound.items()})
    kinds = {n: J.kind(F.col(f"_{n}")) for n in bound}
    amount_kind = kinds["amount"]
    amount = F.when(amount_kind.isin("STRING", *J.NUMBER_KINDS), J.as_finite(F.col("_amount")))
    bad_amount = F.coalesce(
        (amount_kind.isin("OBJECT", "ARRAY", "BOOLEAN") | ((amount_kind == "STRING") & amount.isNull())), F.lit(False))
    bad_id = F.coalesce(~kinds["id"].isin("STRING", "VOID"), F.lit(False))

    def containers(names):
        out = F.lit(False)
        for n in names:
            out = out | F.coalesce(kinds[n].isin("OBJECT", "ARRAY"), F.lit(False))
        return out
    extra = {k: [n for n in spec["fields"] if n not in ("id", "type", "amount")] for k, spec in KINDS.items()}
    bad_text = containers(["type"]) | F.when(is_pay, containers(extra["payment"])).otherwise(containers(extra["transfer"]))
    malformed = v.isNull() | (J.kind(v) != "OBJECT") | bad_amount | bad_id | bad_text
    id_text = J.strict_string(F.col("_id"), "$")
    blank_id = id_text.isNull() | ~id_text.rlike(r"\S")
    not_positive = amount.isNull() | ~(amount > 0)
    reasons = F.when(malformed, F.array(F.lit("malformed"))).otherwise(
        F.array_compact(F.array(F.when(not_positive, F.lit("amount_not_positive")),
                                F.when(blank_id, F.lit("blank_id")))))
    fields = {
        "kind": F.when(is_pay, F.lit("payment")).otherwise(F.lit("transfer")),
        "id": id_text, "raw_type": J.as_string(F.col("_type")), "amount": amount,
        **{n: F.when(is_pay == (k == "payment"), J.as_string(F.col(f"_{n}"))) for k, names in extra.items() for n in names},
        "reasons": reasons,
    }
    out = J.fenced(df, list(requests.columns), fields)
    return out.withColumns({"accepted": F.size("reasons") == 0, "payload": _payload(is_pay)})


def _payload(is_pay: Column) -> Column:
    """The accepted body re-serialised with the canonical keys of its kind; a
    null type stays null."""
    def body(kind: str) -> Column:
        cols = [(F.col("raw_type") if src == "type" else F.col(src)).alias(key) for key, src in KINDS[kind]["payload_keys"]]
        return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return F.when(is_pay, body("payment")).otherwise(body("transfer"))


def accepted_requests(requests: DataFrame, kind: str | None = None) -> DataFrame:
    """Accepted requests (of one kind, or both) with ledger columns and ``payload``."""
    b = bind_requests(requests if kind is None else requests.filter(F.col("endpoint") == KINDS[kind]["endpoint"]))
    default = F.when(F.col("kind") == "payment", F.lit(KINDS["payment"]["default_type"])).otherwise(
        F.lit(KINDS["transfer"]["default_type"]))
    return b.filter("accepted").withColumn("type", F.coalesce(F.col("raw_type"), default))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Every rejected request of either endpoint with all its reasons."""
    return bind_requests(requests).filter(~F.col("accepted")).select("request_id", "endpoint", "received_at", "reasons")


def ledger_rows(accepted: DataFrame, kind: str) -> DataFrame:
    """Ledger rows of accepted requests of one kind; ``created_at`` is the ingest time."""
    extra = [n for n in KINDS[kind]["fields"] if n not in ("id", "type", "amount")]
    return accepted.filter(F.col("kind") == kind).select(
        "request_id", "id", "type", "amount", *extra, "payload", F.col("received_at").alias("created_at"))


def upsert(current: DataFrame | None, changes: DataFrame, key: str, order: str) -> DataFrame:
    """Keyed upsert: the last change by ``order`` replaces the whole row.

    One aggregate keyed on ``key`` (partial aggregation first, so a key
    written many times is reduced map-side).  Rows of ``current`` lose to any
    change; they carry the smallest order."""
    cols = [c for c in changes.columns if c not in (key, order)]
    rows = changes
    if current is not None:
        rows = current.select(key, F.lit(None).cast(changes.schema[order].dataType).alias(order), *cols) \
            .unionByName(changes.select(key, order, *cols))
    last = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.coalesce(F.col(order), F.lit(-(2 ** 62)))).alias("r"))
    return last.select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def outbox_rows(accepted: DataFrame) -> DataFrame:
    """One outbox row per accepted request, repeats included; the target
    topic follows the request kind."""
    topic = F.when(F.col("kind") == "payment", F.lit(KINDS["payment"]["topic"])).otherwise(
        F.lit(KINDS["transfer"]["topic"]))
    return accepted.select(
        "request_id", F.col("kind").alias("aggregate_type"), F.col("id").alias("aggregate_id"),
        topic.alias("type"), "payload", F.lit(False).alias("sent"), F.col("received_at").alias("created_at"))


def account_positions(transfers: DataFrame) -> DataFrame:
    """Daily statement of each account: exact sums sent and received, and the running position.

    A transfer counts on the side of each account that it names, once a day if both
    are the same.  Transfers are summed by account and day first, so the running
    total of even the busiest account goes over one row for each day."""
    amount = F.col("amount").try_cast("decimal(38,6)")
    none = F.lit(0).cast("decimal(38,6)")
    sent, received = F.col("from_account"), F.col("to_account")
    sides = F.when(sent == received, F.array(F.struct(sent.alias("account_id"), amount.alias("sent"), amount.alias("received")))).otherwise(
        F.array(F.struct(sent.alias("account_id"), amount.alias("sent"), none.alias("received")),
                F.struct(received.alias("account_id"), none.alias("sent"), amount.alias("received"))))
    daily = (transfers.select(F.to_date("created_at").alias("day"), F.inline(sides)).filter("account_id is not null").groupBy("account_id", "day")
             .agg(F.count(F.lit(1)).alias("transfers"), F.sum("sent").cast("decimal(38,6)").alias("sent"), F.sum("received").cast("decimal(38,6)").alias("received")))
    so_far = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("position", F.sum(F.col("received") - F.col("sent")).over(so_far).cast("decimal(38,6)"))


# Target column limits of the newer payments schema (characters).
PAYMENTS_V2_LIMITS = {"id": 100, "type": 100, "currency": 10, "account_id": 100}


def conform_payments(ledger: DataFrame, limits: dict[str, int] | None = None,
                     amount_type: str = "decimal(38,6)") -> DataFrame:
    """Rewrite payment ledger rows to the newer schema.

    Text longer than its limit becomes null, the amount is rounded half away
    from zero to the target scale, and ``errors`` names every column whose
    value did not fit."""
    limits = limits or PAYMENTS_V2_LIMITS
    fits = {c: F.col(c).isNull() | (F.char_length(c) <= n) for c, n in limits.items()}
    # from the double's shortest decimal text, rounded half away from zero
    amount = F.col("amount").try_cast(amount_type)
    amount_fits = F.col("amount").isNull() | amount.isNotNull()
    checks = {**fits, "amount": amount_fits}
    errors = F.array_sort(F.array_compact(F.array(*[F.when(~ok, F.lit(c)) for c, ok in sorted(checks.items())])))
    return ledger.select(
        *[F.when(fits[c], F.col(c)).alias(c) if c in fits else
          (amount.alias("amount") if c == "amount" else F.col(c))
          for c in ["id", "type", "amount", "currency", "account_id", "payload", "created_at"]],
        errors.alias("errors"))

"""Reports that compare or total what several paths wrote, against plain models of the same rules."""

import json
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

from conftest import rows
from oracle import lenient_amount, read_json
from paystream.operators import ingest as I
from paystream.operators import outbox as O
from paystream.plans import ingest, outbox
from test_ingest import _model


def _text(value):
    return None if value is None or value is pd.NA or isinstance(value, float) and math.isnan(value) else value


def test_dual_write_gaps(spark, folder):
    asked = Counter((("payment" if "payments" in r.endpoint else "transfer"), f["id"]) for r, reasons, f in _model(folder) if not reasons)
    written = Counter((b.aggregate_type and b.aggregate_type.lower(), _text(b.aggregate_id)) for b in pd.read_parquet(f"{folder}/outbox.parquet").itertuples())
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows(outbox.dual_write_gaps(spark, folder))}
    assert got == {k: (asked[k], written[k]) for k in asked | written if asked[k] != written[k]} and got
    assert sum(a - b for a, b in got.values()) == asked.total() - written.total()


def test_account_positions(spark, folder):
    days = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for t in ingest.ingest_transfers(spark, folder).collect():
        amount = Decimal(repr(t.amount)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        for account in {t.from_account, t.to_account} - {None}:
            day = days[account, t.created_at.date()]
            day[0] += 1
            day[1] += amount * (t.from_account == account)
            day[2] += amount * (t.to_account == account)
    position, expected = defaultdict(Decimal), []
    for (account, day), (n, sent, received) in sorted(days.items()):
        position[account] += received - sent
        expected.append((account, day, n, sent, received, position[account]))
    assert rows(ingest.account_positions_daily(spark, folder)) == expected


def test_positions_of_odd_transfers(spark):
    """Made-up transfers: to the same account, and without a target."""
    moved = spark.createDataFrame([(10.0, "a", "a"), (0.1, "a", None), (0.2, "a", "b")], "amount double, from_account string, to_account string") \
        .selectExpr("*", "timestamp'2026-03-01' created_at")
    got = rows(I.account_positions(moved), "account_id", "transfers", "sent", "received", "position")
    assert got == [("a", 3, Decimal("10.3"), Decimal("10"), Decimal("-0.3")), ("b", 1, 0, Decimal("0.2"), Decimal("0.2"))]


def rows_of(frame):
    whole = [tuple(None if pd.isna(x) else str(x)[:10] if i == 1 else x if i == 0 else int(x) for i, x in enumerate(r)) for r in frame.itertuples(index=False, name=None)]
    return sorted(whole, key=str)


def test_captured_payment_alerts(spark, folder):
    changes = sorted((r for r in outbox._cdc(spark, folder).collect() if r.payload.op in ("c", "r") and r.payload.after and r.payload.after.id is not None),
                     key=lambda r: (r.payload.source.lsn is None, r.payload.source.lsn or 0, r.partition, r.offset))
    expected = {}
    for r in changes:
        read = read_json(r.payload.after.payload)
        value = read[1] if read else None
        if isinstance(value, dict) and isinstance(value.get("id"), (str, int, float)) and not isinstance(value["id"], bool) and lenient_amount(value) > 1000:
            expected.setdefault(r.payload.after.id, (value["id"], lenient_amount(value)))
    got = rows(outbox.cdc_payment_alerts(spark, folder))
    assert {r[0]: (r[1], r[3]) for r in got} == expected and len(got) == len(expected) > 10
    assert all(r[2] == "High amount transaction detected: " + r[1] for r in got)


def test_count_gaps_tells_null_from_text(spark):
    one = spark.createDataFrame([("a", None), ("a", None), ("b", "x")], "k string, i string")
    other = spark.createDataFrame([("a", None), ("b", "x"), ("a", "null")], "k string, i string")
    assert rows(O.count_gaps(one, other, ["k", "i"], ("left", "right"))) == [("a", None, 2, 1), ("a", "null", 0, 1)]

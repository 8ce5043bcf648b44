"""Whole-table checks of report jobs against pandas models."""

import json
import math

import pandas as pd

from conftest import rows
from oracle import lenient_amount, read_json
from paystream.plans import  outbox


def _records(folder, topics):
    df = pd.read_parquet(f"{folder}/topic_records.parquet")
    return df[df.topic.isin(topics)].drop_duplicates(["topic", "partition", "offset"])


def _enrich_model(folder):
    out = []
    for r in _records(folder, ["alerts.suspect"]).itertuples():
        p = read_json(r.value)
        amount = None
        if p is not None and isinstance(p[1], dict):
            v = p[1]
            nested = v.get("payload") if isinstance(v.get("payload"), dict) else {}
            a = nested.get("amount") if nested.get("amount") is not None else v.get("amount")
            if isinstance(a, str):
                try:
                    amount = float(a.strip())
                except ValueError:
                    amount = 0.0
            elif isinstance(a, (int, float)):
                amount = float(a)
        risk = None if amount is None else ("high" if amount >= 10000 else "normal")
        day = r.ts.tz_convert("UTC").strftime("%Y.%m.%d")
        out.append((r.partition, r.offset, amount, risk, "alerts.enriched-" + day, r.ts.tz_convert("UTC").tz_localize(None)))
    return pd.DataFrame(out, columns=["partition", "offset", "amount", "risk", "index", "ts"])


def test_cdc_high_amount_rule(spark, folder):
    cdc = pd.read_parquet(f"{folder}/outbox_cdc.parquet").drop_duplicates("offset")
    exp = set()
    for r in cdc.itertuples():
        after = r.payload["after"]
        if after is None or after["payload"] is None:
            continue
        try:
            v = json.loads(after["payload"])
        except ValueError:
            continue
        if not isinstance(v, dict) or set(v) - {"id", "amount"}:
            continue
        i, a = v.get("id"), v.get("amount", 0)
        if i is None:
            continue
        if isinstance(i, bool) or not isinstance(i, (str, int, float)):
            continue
        if a is not None and (isinstance(a, bool) or not isinstance(a, (int, float))):
            continue
        if (a or 0) > 1000:
            key = str(i)
            exp.add((r.offset, key, "High amount transaction detected: " + key))
    got = set(rows(outbox.cdc_high_amount_rule(spark, folder), "source_offset", "key", "value"))
    assert got == exp


def test_reconcile_model(spark, folder):
    src = pd.read_parquet(f"{folder}/outbox.parquet").set_index("id")
    tgt = outbox.outbox_cdc_state(spark, folder).toPandas().set_index("id")
    cols = ["aggregate_type", "aggregate_id", "type", "payload", "sent", "created_at", "event_type"]
    exp = {}
    for i, r in src.iterrows():
        if i not in tgt.index:
            exp[i] = ("added", ())
            continue
        t = tgt.loc[i]
        diff = []
        for c in sorted(cols):
            a, b = r[c], t[c]
            if c == "created_at":
                a = None if pd.isna(a) else pd.Timestamp(a).tz_convert("UTC").tz_localize(None)
                b = None if pd.isna(b) else pd.Timestamp(b)
            a = None if a is None or (not isinstance(a, str) and pd.isna(a)) else a
            b = None if b is None or (not isinstance(b, str) and pd.isna(b)) else b
            if a != b:
                diff.append(c)
        if diff:
            exp[i] = ("changed", tuple(diff))
    got = {r.id: (r.status, tuple(r.changed_columns)) for r in outbox.outbox_cdc_reconcile(spark, folder).collect()}
    assert got == exp

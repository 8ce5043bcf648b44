import json
import math
import re
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from conftest import rows
from paystream.operators import velocity as V

_ISO = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2})?)(\.\d+)?(Z|[+-]\d{2}:\d{2})$")


def _ts(text, fallback):
    m = _ISO.match(text) if isinstance(text, str) else None
    if not m:
        return fallback
    frac = (m.group(2) or ".0")[1:7].ljust(6, "0")
    base = datetime.fromisoformat(m.group(1)).replace(microsecond=int(frac))
    off = m.group(3)
    tz = timezone.utc if off == "Z" else timezone(
        (1 if off[0] == "+" else -1) * timedelta(hours=int(off[1:3]), minutes=int(off[4:6])))
    return base.replace(tzinfo=tz).astimezone(timezone.utc).replace(tzinfo=None)


def _num(v):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    try:
        f = float(str(v).strip())
    except ValueError:
        return None
    return None if math.isnan(f) or math.isinf(f) else f


def _normalise(msg, received):
    fields = {}
    if msg is not None and msg.strip().startswith("{"):
        try:
            obj = json.loads(msg)
            fields = obj if isinstance(obj, dict) else {}
        except ValueError:
            fields = {}
        fields = {k: v for k, v in fields.items()}
        ts_text = fields.get("@timestamp")
    else:
        for piece in (msg or "").split(","):
            if ":" not in piece:
                continue
            k, v = piece.split(":", 1)
            fields[k.strip(" @")] = v.strip() or None
        ts_text = fields.get("timestamp")
    ints = {k: (None if _num(fields.get(k)) is None else int(_num(fields.get(k)))) for k in ("status_code", "latency_ms")}
    text = {k: (None if isinstance(fields.get(k), (dict, list)) or fields.get(k) is None else str(fields.get(k)))
            for k in ("endpoint", "user_id")}
    return (_ts(ts_text, received), ints["status_code"], _num(fields.get("amount")), ints["latency_ms"],
            text["endpoint"], text["user_id"])


def test_velocity_bucket_edges(spark):
    # Records straddling an hour boundary must see each other.
    base = datetime(2026, 3, 1, 0, 58)
    data = [("payments.events", 0, i, "acc", base + timedelta(minutes=m), 4000.0) for i, m in enumerate([0, 2, 3, 9])]
    t = spark.createDataFrame(data, "topic string, partition int, offset long, account_id string, ts timestamp, amount double")
    got = sorted((r.offset, r.window_sum) for r in V.velocity_alerts(t, 10000.0, 5).collect())
    assert got == [(2, 12000.0)]

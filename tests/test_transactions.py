"""Jobs that relate a record to the ones before it, against brute-force versions."""

import re
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest

from conftest import rows
from paystream.operators import ingest as I
from paystream.operators import transactions as X
from paystream.operators import users as U
from paystream.plans import ingest, people
from paystream.sources.tables import read_table
from test_stored_tables import _key, _plain, _user_model

DAY = timedelta(hours=24)
NOON = datetime(2026, 3, 1, 12)


def lower(text):
    return None if text is None else "".join(c.lower() if c < "\x80" else c for c in text)


def charged_twice(ledger):
    groups, found = defaultdict(list), []
    for r in ledger:
        if None not in (r.account_id, r.amount, r.created_at) and r.amount == r.amount:
            groups[r.account_id, r.amount, lower(r.type), lower(r.currency)].append(r)
    for group in groups.values():
        group.sort(key=lambda r: (r.created_at, r.id))
        found += [(b.id, a.id, b.account_id, b.amount, b.currency, b.created_at, a.created_at)
                  for a, b in zip(group, group[1:]) if b.created_at - a.created_at <= DAY]
    return sorted(found, key=_key)


def test_double_charges(spark, folder):
    ledger = I.upsert(read_table(spark, folder, "payments_ledger"), I.ledger_rows(I.accepted_requests(ingest.requests(spark, folder)), "payment"), "id", "request_id")
    assert rows(ingest.double_charges(spark, folder)) == charged_twice(ledger.collect())


def test_charges_at_the_edges(spark):
    """Made-up payments: a day apart to the moment, equal times, missing values, different case."""
    late = NOON + DAY
    items = [("a", "p", 5.0, "usd", "x", NOON), ("b", "P", 5.0, "USD", "x", late), ("c", "p", 5.0, "usd", "x", late),
             ("d", "p", 5.0, "usd", "x", late + DAY + timedelta(microseconds=1)), ("e", None, 5.0, None, "x", NOON), ("f", None, 5.0, None, "x", NOON),
             ("g", "p", 5.0, "usd", None, NOON), ("h", "p", 5.0, "usd", None, NOON), ("i", "p", float("nan"), "usd", "x", NOON),
             ("j", "p", float("nan"), "usd", "x", NOON), ("k", "p", 5.0, "usd", "X", NOON), ("l", "p", 5.0, "usd", "x", None)]
    ledger = spark.createDataFrame(items, "id string, type string, amount double, currency string, account_id string, created_at timestamp")
    got = X.double_charges(ledger)
    assert rows(got) == charged_twice(ledger.collect())
    assert rows(got, "id", "previous_id") == [("b", "a"), ("c", "b"), ("f", "e")]
    assert rows(X.double_charges(ledger.limit(0))) == []


def features(requests):
    out, past = {}, defaultdict(list)
    for r in sorted(requests, key=lambda r: (r.received_at, r.request_id)):
        who = r.account_id if r.kind == "payment" else r.from_account
        h = past[who] if who is not None else []
        day = [p.amount for p in h if r.received_at - p.received_at <= DAY]
        payees = {p.to_account for p in h} - {None}
        out[r.request_id] = (r.kind, who, r.amount, len(h), r.amount / (sum(p.amount for p in h) / len(h)) if h else None,
                             (r.received_at - h[-1].received_at).total_seconds() if h else None, len(day), sum(day), len(payees),
                             None if r.to_account is None else r.to_account not in payees)
        h.append(r)
    return out


def same_features(got, accepted):
    got, expected = {r[0]: tuple(r[1:]) for r in got.collect()}, features(accepted.collect())
    assert got.keys() == expected.keys()
    for i, row in expected.items():
        assert got[i] == tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)


def test_transaction_features(spark, folder):
    accepted = I.accepted_requests(ingest.requests(spark, folder))
    same_features(ingest.transaction_features(spark, folder), accepted)


def _requests(spark, items):
    """Made-up request bodies: (request id, endpoint, time, body)."""
    return spark.createDataFrame([(i, f"/events/{e}", t, b) for i, e, t, b in items], "request_id long, endpoint string, received_at timestamp, body string")


def test_features_at_the_edges(spark):
    """Made-up requests: equal times, a day apart to the moment, huge amounts, no account, both kinds."""
    late = NOON + DAY
    asked = _requests(spark, [
        (2, "payments", NOON, '{"id":"a","amount":1e16,"accountId":"x"}'), (1, "transfers", NOON, '{"id":"b","amount":0.1,"from":"x","to":"y"}'),
        (3, "transfers", late, '{"id":"b","amount":0.2,"from":"x","to":"y"}'), (4, "transfers", late + timedelta(microseconds=1), '{"id":"c","amount":3,"from":"x"}'),
        (5, "payments", late, '{"id":"d","amount":4}'), (6, "payments", late, '{"id":"e","amount":4}'), (7, "transfers", late + DAY * 9, '{"id":"f","amount":3,"from":"x","to":"z"}')])
    accepted = I.accepted_requests(asked)
    same_features(X.transaction_features(accepted), accepted)
    early = X.transaction_features(accepted.filter("request_id < 4"))  # later requests change nothing
    assert set(rows(early)) <= set(rows(X.transaction_features(accepted)))
    assert rows(X.transaction_features(accepted.limit(0))) == []


def traced(transfers, threshold=10_000):
    found = {t.id: (0, None) for t in transfers if t.amount >= threshold}
    by_id, last, hops = {t.id: t for t in transfers}, list(found), 0
    while last:
        hops, received = hops + 1, defaultdict(list)
        for i in last:
            received[by_id[i].to_account].append(by_id[i])
        new = {}
        for t in transfers:
            near = [r for r in received[t.from_account] if timedelta(0) < t.created_at - r.created_at <= DAY] if t.from_account is not None else []
            if t.id not in found and near:
                newest = max(r.created_at for r in near)
                new[t.id] = (hops, min(r.id for r in near if r.created_at == newest))
        found |= new
        last = list(new)
    return sorted(((i, by_id[i].from_account, by_id[i].to_account, by_id[i].amount, by_id[i].created_at, *f) for i, f in found.items()), key=_key)


def test_suspicious_funds(spark, folder):
    transfers = ingest.ingest_transfers(spark, folder).checkpoint()
    assert rows(ingest.trace_suspicious_funds(spark, folder)) == traced(transfers.collect())
    # with more suspicious transfers, some of these tables' funds are passed on
    many = rows(X.trace_funds(transfers, tempfile.mkdtemp(prefix="funds-") + "/run", 500.0))
    assert many == traced(transfers.collect(), 500.0) and any(r[5] for r in many)


def test_funds_that_go_round(spark):
    """Made-up transfers: a circle, ties, equal times, a day to the moment and just over, missing accounts."""
    h = timedelta(hours=1)
    items = [("s", "a", "b", 1e4, NOON), ("t", "z", "b", 2e4, NOON), ("u", "b", "c", 1.0, NOON + DAY), ("v", "b", "c", 1.0, NOON + DAY + timedelta(microseconds=1)),
             ("w", "b", "c", 1.0, NOON), ("x", "c", "a", 1.0, NOON + DAY + h), ("y", "a", "b", 1.0, NOON + DAY + 2 * h), ("z", "b", "b", 1.0, NOON + DAY + 3 * h),
             ("n", None, "q", 5e4, NOON), ("o", "r", None, 5e4, NOON), ("p", None, "q", 1.0, NOON + h), ("v2", "b", "c", 1.0, NOON + DAY + 4 * h)]
    transfers = spark.createDataFrame(items, "id string, from_account string, to_account string, amount double, created_at timestamp")

    def run(t):
        return rows(X.trace_funds(t, tempfile.mkdtemp(prefix="funds-") + "/run"))
    got = run(transfers)
    assert got == traced(transfers.collect())
    assert {r[0]: r[5:] for r in got}["z"] == (4, "y") and {r[0]: r[5:] for r in got}["u"] == (1, "s")
    assert run(transfers.limit(0)) == run(transfers.filter("amount < 2")) == []


def versions(stored, changes):
    """Each user's versions, from the changes that the sequential user model accepts."""
    _, rejected = _user_model(stored, changes)
    history = {u.id: [[u.email, u.first_name, u.last_name, u.role, None, None]] for u in stored.itertuples()}
    for c in changes.sort_values("seq").itertuples():
        if c.seq in rejected:
            continue
        past, at = history.setdefault(c.id, []), c.changed_at.tz_localize(None).to_pydatetime()
        values, op = [c.email, c.first_name, c.last_name, c.role], c.op.strip().lower()
        if op == "update" and past[-1][:4] == values:
            continue
        if op != "create":
            past[-1][5] = at
        if op != "delete":
            past.append([*values, at, None])
    return sorted(((i, n, *v) for i, past in history.items() for n, v in enumerate(past, 1)), key=_key)


def test_user_history(spark, folder):
    stored, changes = (_plain(pd.read_parquet(f"{folder}/{t}.parquet")) for t in ("users", "user_changes"))
    got = people.user_history(spark, folder)
    assert rows(got) == versions(stored, changes)
    now = people.update_user_table(spark, folder)
    assert rows(got.filter("valid_to is null"), *U.USER_COLUMNS[:5]) == rows(now, *U.USER_COLUMNS[:5])


def test_versions_after_a_new_password_and_a_new_start(spark):
    """Made-up account: a new password alone, a missing role, deleted and created again."""
    log = spark.createDataFrame([(1, "UPDATE", "e", None, "h2"), (2, "update", "e", "ADMIN", None), (3, "delete", None, None, None), (4, "create", "e", "ADMIN", "h")],
                                "seq long, op string, email string, role string, hashed_password string") \
        .selectExpr("*", "'u' id", "'f' first_name", "'l' last_name", "timestamp_seconds(seq) changed_at")
    stored = spark.sql("select 'u' id, 'e' email, 'f' first_name, 'l' last_name, cast(null as string) role, 'h' hashed_password")
    got = U.user_versions(log, stored).selectExpr("version", "role", "unix_seconds(valid_from) a", "unix_seconds(valid_to) b")
    assert rows(got) == [(1, None, None, 2), (2, "ADMIN", 2, 3), (3, "ADMIN", 4, None)]


def grouped(errors):
    groups, newest = defaultdict(list), max((e.time for e in errors if e.time), default=None)
    for e in errors:
        groups[e.logger, re.sub(r"[^ \t\r\n]+", lambda m: "#" if re.search("[0-9]", m[0]) else m[0], e.message)].append(e)
    out = []
    for key, group in groups.items():
        times = [e.time for e in group if e.time]
        days = Counter((newest - t) // DAY for t in times)
        out.append((*key, len(group), min(times, default=None), max(times, default=None), days[0], days[1],
                    sorted({e.stack[0].removeprefix("at ").split("(")[0] for e in group if e.stack})))
    return sorted(out, key=_key)

"""Jobs that go on from stored tables, against sequential models: run by run, all at once, and after a stop."""

import shutil
import tempfile
from datetime import datetime

import pandas as pd
import pytest

from conftest import rows
from paystream.operators import ingest as I
from paystream.operators import users as U
from paystream.operators.relay import OutboxRelay
from paystream.operators.stored_ledger import StoredLedger
from paystream.plans import ingest, outbox, people
from paystream.sources.tables import read_table
from paystream.sources.topics import write_records

LEDGER = ["id", "type", "amount", "currency", "account_id", "payload", "created_at"]


def folder_for(name):
    return tempfile.mkdtemp(prefix=f"{name}-")


def test_ledger_keeps_stored_rows_and_takes_the_latest_requests(spark, folder):
    before = {r[0]: r for r in rows(read_table(spark, folder, "payments_ledger"), *LEDGER)}
    latest = {r[0]: r for r in rows(ingest.ingest_payments(spark, folder), *LEDGER)}
    store = folder_for("ledger")
    got = rows(ingest.ledger_upsert_incremental(spark, folder, store), *LEDGER)
    assert {r[0]: r for r in got} == before | latest and len(got) == len(before | latest)
    assert set(before) & set(latest)
    assert rows(ingest.ledger_upsert_incremental(spark, folder, store), *LEDGER) == got  # nothing is left to apply


def _requests(spark, items):
    """Made-up payment requests: (request id, day of March, payment id, amount)."""
    return spark.createDataFrame([(r, "/events/payments", datetime(2026, 3, day, 12), f'{{"id":"{i}","amount":{a}}}') for r, day, i, a in items],
                                 "request_id long, endpoint string, received_at timestamp, body string")


def test_ledger_days_after_a_stop_and_out_of_order(spark):
    asked = _requests(spark, [(1, 1, "a", 1), (2, 1, "b", 2), (9, 1, "c", 9), (3, 2, "a", 3), (4, 2, "c", 4), (5, 3, "b", 5)])
    ledger = StoredLedger(spark, folder_for("ledger"), buckets=2)
    ledger.create(spark.createDataFrame([("c", "refund", 7.0, None, None, None, None), ("z", None, 8.0, None, None, None, None)],
                                        "id string, type string, amount double, currency string, account_id string, payload string, created_at timestamp"))
    accepted = I.ledger_rows(I.accepted_requests(asked), "payment")
    for day in (1, 1, 2):
        ledger.apply_day(accepted.filter(f"day(created_at) = {day}"), f"2026-03-0{day}")
    assert rows(ledger.current(), "id", "amount") == [("a", 3), ("b", 2), ("c", 9), ("z", 8)]
    # as if the run had stopped while it put the day's partitions in place
    shutil.rmtree(f"{ledger.table.path}/table/bucket=0")
    ledger.catch_up(asked)
    assert rows(ledger.current(), "id", "amount") == [("a", 3), ("b", 5), ("c", 9), ("z", 8)]  # request 9 is the latest for c
    assert ledger.table.steps() == ["2026-03-01", "2026-03-02", "2026-03-03"]


def test_a_ledger_day_writes_its_changes_only(spark):
    stored = spark.range(1000).selectExpr("cast(id as string) id", "'refund' type", "1D amount", "'EUR' currency", "'a' account_id", "'{}' payload", "timestamp'2026-02-01' created_at")
    ledger = StoredLedger(spark, folder_for("ledger"))
    ledger.create(stored)
    ledger.catch_up(_requests(spark, [(i, 1 + i // 60, str(i), 2) for i in range(480)]))
    written = [spark.read.parquet(f"{ledger.table.path}/steps/{day}").count() for day in ledger.table.steps()]
    assert written[:5] == [60, 120, 180, 240, 300] and written[5:] == [1060, 120, 180]  # merged once in eight days
    assert ledger.current().groupBy("amount").count().orderBy("amount").collect() == [(1, 520), (2, 480)]


def _user_model(stored, changes):
    """Users by id, with the rules applied one change after the other."""
    users = {u.id: (u.email, u.first_name, u.last_name, u.role, u.hashed_password, None) for u in stored.itertuples()}
    rejected = set()
    for c in changes.sort_values("seq").itertuples():
        op, old = (c.op or "").strip().lower(), users.get(c.id)
        clash = c.email is None or any(u[0] == c.email for i, u in users.items() if i != c.id)
        if op == "delete" and old:
            del users[c.id]
        elif (op == "create" and not old and c.hashed_password is not None or op == "update" and old) and not clash:
            users[c.id] = (c.email, c.first_name, c.last_name, c.role, c.hashed_password if c.hashed_password is not None else old[4], c.seq)
        else:
            rejected.add(c.seq)
    return sorted((i, *u) for i, u in users.items()), rejected


def _plain(frame):
    return frame.astype(object).where(frame.notna(), None)


def _key(row):
    return tuple((x is not None, x) for x in row)


def test_stored_users_are_updated_and_protected(spark, folder):
    stored, changes = (_plain(pd.read_parquet(f"{folder}/{t}.parquet")) for t in ("users", "user_changes"))
    expected, _ = _user_model(stored, changes)
    got = rows(people.update_user_table(spark, folder), *U.USER_COLUMNS, "last_seq")
    assert got == sorted(expected, key=_key)
    assert any(u[-1] is None for u in got) and set(stored.id) - {u[0] for u in got}


def test_users_in_several_runs_equal_one_run(spark, sf001):
    """Each run starts from the table that the one before it wrote."""
    log, users = read_table(spark, sf001, "user_changes"), read_table(spark, sf001, "users")
    whole = U.apply_changes(log, users).filter("kind = 'user'")
    for low, high in ((0, 150), (150, 151), (151, 10 ** 9)):
        part = U.apply_changes(log.filter(f"seq >= {low} and seq < {high}"), users).filter("kind = 'user'")
        users = part.select(*U.USER_COLUMNS, "last_seq").checkpoint()
    assert rows(users, *U.USER_COLUMNS, "last_seq") == rows(whole, *U.USER_COLUMNS, "last_seq")


def test_shared_stored_emails(spark):
    """Made-up accounts: two stored users share an e-mail, and one has none."""
    stored = spark.createDataFrame([("a", "x@x", "h"), ("b", "x@x", "h"), ("c", None, "h")], "id string, email string, hashed_password string") \
        .selectExpr("id", "email", "'f' first_name", "'l' last_name", "'USER' role", "hashed_password")
    log = spark.createDataFrame([(1, "update", "a", "x@x", None), (2, "delete", "b", None, None), (3, "update", "a", "x@x", None),
                                 (4, "create", "d", "x@x", "h"), (5, "update", "c", "y@y", None)],
                                "seq long, op string, id string, email string, hashed_password string") \
        .selectExpr("*", "'F' first_name", "'L' last_name", "'USER' role")
    run = U.apply_changes(log, stored).checkpoint()
    assert rows(run.filter("kind = 'user'"), "id", "email", "last_seq") == [("a", "x@x", 3), ("c", "y@y", 5)]
    assert rows(run.filter("kind = 'rejected'"), "seq", "reason") == [(1, "email_taken"), (4, "email_taken")]


def test_relay_runs_match_a_sequential_model(spark, folder):
    box = _plain(pd.read_parquet(f"{folder}/outbox.parquet"))
    failures = {(f.outbox_id, f.run) for f in pd.read_parquet(f"{folder}/publish_failures.parquet").itertuples()}
    pending, expected = [b for b in box.itertuples() if b.sent is False], []
    for run in (1, 2, 3):
        expected += [(run, b.id, b.type, b.aggregate_id, b.payload, (b.id, run) not in failures) for b in pending]
        pending = [b for b in pending if (b.id, run) in failures]
    store = folder_for("relay")
    got = rows(outbox.relay_with_failures(spark, folder, store=store))
    assert got == sorted(expected, key=_key) and pending
    after = {r["id"]: r["sent"] for r in OutboxRelay(spark, store).outbox.read().collect()}
    published = {r[1] for r in got if r[5]}
    assert after == {b.id: True if b.id in published else b.sent for b in box.itertuples()}
    assert rows(outbox.relay_with_failures(spark, folder, store=store)) == got  # finished runs aren't repeated


def test_relay_stopped_between_publishing_and_marking(spark):
    box = spark.createDataFrame([(1, "", None, False), (2, None, "k", False), (3, "t", "k", None), (4, "t", "k", True)], "id long, type string, aggregate_id string, sent boolean") \
        .selectExpr("id", "'payment' aggregate_type", "aggregate_id", "type", "'{}' payload", "sent", "current_timestamp() created_at", "cast(null as string) event_type")
    relay = OutboxRelay(spark, folder_for("relay"), range_rows=2)
    relay.create(box)
    marking, relay.outbox.apply = relay.outbox.apply, lambda *_: (_ for _ in ()).throw(RuntimeError("stopped"))
    with pytest.raises(RuntimeError):
        relay.run(1)
    relay.outbox.apply = marking

    def unused(records):
        raise AssertionError("published again")
    relay.run(1, unused)
    relay.run(2)
    assert rows(relay.tries(), "run", "outbox_id", "topic") == [(1, 1, ""), (1, 2, None)]
    assert rows(relay.outbox.read(), "id", "sent") == [(1, True), (2, True), (3, None), (4, True)]


def test_an_empty_topic_stays_empty(spark):
    records = spark.createDataFrame([("", "k", "v"), (None, "k", "v"), ("a b", "k", "v")], "topic string, key string, value string")
    path = folder_for("topics")
    write_records(records, path)
    assert rows(spark.read.parquet(path), "topic", "key") == [(None, "k"), ("", "k"), ("a b", "k")]

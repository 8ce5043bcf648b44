from datetime import datetime

import pandas as pd

from conftest import rows
from paystream.operators import chat as C
from paystream.operators import outbox as O
from paystream.operators import users as U
from paystream.plans import people

# Made-up accounts and password hashes for the tests below.
H1, H2 = "hash-one", "hash-two"


def _changes(spark, items):
    cols = "seq long, op string, id string, email string, first_name string, last_name string, role string, hashed_password string"
    return spark.createDataFrame(items, cols)


def test_user_change_rules(spark):
    items = [
        (1, "create", "u1", "a@x", "A", "One", "USER", H1),
        (2, "create", "u2", "a@x", "B", "Two", "USER", H2),      # e-mail taken
        (3, "create", "u2", "b@x", "B", "Two", "USER", H2),
        (4, " UPDATE ", "u2", "c@x", "Bee", "Two", "ADMIN", None),  # keeps hash
        (5, "update", "u9", "z@x", "Z", "Z", "USER", None),     # unknown id
        (6, "update", "u1", "c@x", "A", "One", "USER", None),   # e-mail of another user
        (7, "delete", "u1", None, None, None, None, None),
        (8, "create", "u3", "a@x", "C", "Three", None, H1),     # e-mail free again
        (9, "create", "u4", None, "D", "Four", None, H1),       # no e-mail
        (10, "delete", "u1", None, None, None, None, None),     # already deleted
    ]
    got = rows(U.apply_user_changes(_changes(spark, items)), "id", "email", "role", "hashed_password", "last_seq")
    assert got == [("u2", "c@x", "ADMIN", H2, 4), ("u3", "a@x", None, H1, 8)]
    rej = rows(U.rejected_changes(_changes(spark, items)), "seq", "reason")
    assert rej == [(2, "email_taken"), (5, "unknown_id"), (6, "email_taken"), (9, "email_missing"), (10, "unknown_id")]


def test_users_match_global_sequential_fold(spark, folder):
    pdf = pd.read_parquet(f"{folder}/user_changes.parquet")
    exp = U._fold_changes(pdf)
    exp = exp[exp.kind == "user"]
    got = people.apply_user_changes(spark, folder).toPandas()
    key = ["id", "email", "first_name", "last_name", "role", "hashed_password", "last_seq"]
    assert sorted(map(tuple, got[key].astype(str).values)) == sorted(map(tuple, exp[key].astype(str).values))
    assert "hashed_password" not in people.public_user_view(spark, folder).columns


def test_user_lookup_is_exact(spark, folder):
    users = people.apply_user_changes(spark, folder).toPandas()
    by_email = dict(zip(users.email, users.id))
    got = people.user_lookup(spark, folder).collect()
    keys = set(pd.read_parquet(f"{folder}/login_attempts.parquet").login_key)
    assert {g.login_key for g in got} == {k for k in keys if "@" in k}
    for g in got:
        assert g.found == (g.login_key in by_email) and g.user_id == by_email.get(g.login_key)


def test_conversations_resolved_and_fresh(spark):
    rooms = spark.createDataFrame([(1, datetime(2026, 3, 1)), (5, None)], "id long, created_at timestamp_ntz")
    # Made-up chat frames.
    frames = spark.createDataFrame(
        [(10, datetime(2026, 3, 2), "hi", "ann", 1, "JOIN"), (11, datetime(2026, 3, 2), "yo", "bob", 77, "join"),
         (12, datetime(2026, 3, 2), None, None, 77, None), (13, datetime(2026, 3, 2), " ", "cy", None, "TYPING")],
        "inbound_id long, received_at timestamp_ntz, content string, sender string, conversation_id long, type string")
    msgs = C.resolve_conversations(frames, rooms)
    got = {r.inbound_id: r for r in msgs.collect()}
    assert got[10].conversation_id == 1 and not got[10].is_new_conversation
    new_ids = [got[i].conversation_id for i in (11, 12, 13)]
    assert all(got[i].is_new_conversation for i in (11, 12, 13))
    assert len(set(new_ids)) == 3 and not set(new_ids) & {1, 5}
    assert {r.inbound_id: r.type for r in C.chat_events(msgs).collect()} == {10: "JOIN", 11: "CHAT", 12: "CHAT", 13: "CHAT"}
    assert [r.inbound_id for r in C.conversation_history(msgs, rooms).collect()] == [10]
    assert rows(C.new_conversations(msgs), "id") == sorted((i,) for i in new_ids)


def test_snapshot_diff_and_missing_rows(spark):
    src = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y"), (4, "d", "z")], "id long, p string, q string")
    tgt = spark.createDataFrame([(1, "a", None), (2, "B", "x"), (3, "c", None), (9, "q", "q")], "id long, p string, q string")
    got = rows(O.diff_snapshots(src, tgt, "id", ["q", "p"]), "id", "status", "changed_columns")
    assert got == [(2, "changed", ["p"]), (3, "changed", ["q"]), (4, "added", [])]
    s = spark.createDataFrame([(" a  b ", None), ("c", "d"), ("e\tf", "g")], "x string, y string")
    t = spark.createDataFrame([("a b", None), ("e f", "g ")], "x string, y string")
    assert rows(O.missing_rows(s, t, ["x", "y"])) == [("c", "d")]


def test_relay_job_marks_exactly_the_published_rows(spark, folder):
    from paystream.plans import outbox as P
    got = P.relay_outbox_job(spark, folder)
    assert rows(got, "outbox_id", "publish_seq") == rows(P.relay_outbox(spark, folder), "outbox_id", "publish_seq")
    after = P.outbox_after_relay(spark, folder)
    assert after.filter("sent = false").count() == 0
    assert after.count() == spark.read.parquet(f"{folder}/outbox.parquet").count()

from collections import deque
from datetime import datetime, timedelta, timezone

import pandas as pd
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from paystream.functions.numbers import parse_int32
from paystream.operators import challenges as C
from paystream.operators import ratelimit as R
from paystream.plans import abuse as P

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _attempts(spark, items):
    """items: (key, millis, success)"""
    data = [(i, k, T0 + timedelta(milliseconds=ms), s) for i, (k, ms, s) in enumerate(items)]
    return spark.createDataFrame(data, "attempt_id long, login_key string, ts timestamp, success boolean")


def _sliding_model(items, limit=5, window_ms=60000):
    out = {}
    for key in {k for k, _, _ in items}:
        seq = sorted((ms, i) for i, (k, ms, _) in enumerate(items) if k == key)
        dq = deque()
        for ms, i in seq:
            while dq and dq[0] < ms - window_ms:
                dq.popleft()
            out[i] = len(dq) < limit
            if out[i]:
                dq.append(ms)
    return out


def _fixed_model(items, limit=5, window_ms=60000):
    out = {}
    for key in {k for k, _, _ in items}:
        seq = sorted((ms, i) for i, (k, ms, _) in enumerate(items) if k == key)
        opened, count = None, 0
        for ms, i in seq:
            if opened is None or ms > opened + window_ms:
                opened, count = ms, 0
            out[i] = (count < limit, opened)
            count += out[i][0]
    return out


def _decisions(df):
    return {r.attempt_id: r.allowed for r in df.collect()}


def test_sliding_limit_boundaries(spark):
    items = [("k", ms, False) for ms in [0, 1000, 2000, 3000, 4000, 5000, 60000, 60001]]
    got = _decisions(R.rate_limit_sliding(_attempts(spark, items)))
    assert [got[i] for i in range(8)] == [True] * 5 + [False, False, True]


def test_sliding_and_fixed_differ(spark):
    items = [("k", s * 1000, False) for s in [0, 56, 57, 58, 59, 61, 62]]
    sliding = _decisions(R.rate_limit_sliding(_attempts(spark, items)))
    fixed = _decisions(R.rate_limit_fixed(_attempts(spark, items)))
    assert [sliding[i] for i in range(7)] == [True] * 6 + [False]
    assert all(fixed.values())


@settings(max_examples=6, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", " a"]), st.integers(0, 400_000), st.booleans()),
                min_size=1, max_size=60))
def test_limiters_match_sequential_model(spark, items):
    sliding = _decisions(R.rate_limit_sliding(_attempts(spark, items)))
    assert sliding == _sliding_model(items)
    fixed = {r.attempt_id: (r.allowed, (r.window_start - T0.replace(tzinfo=None)) // timedelta(milliseconds=1))
             for r in R.rate_limit_fixed(_attempts(spark, items)).collect()}
    assert fixed == _fixed_model(items)


def test_limiters_on_whole_table(spark, folder):
    a = pd.read_parquet(f"{folder}/login_attempts.parquet")
    ms = ((a.ts - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1)).tolist()
    # The model works in microseconds here.
    items = list(zip(a.login_key, ms, a.success))
    model = _sliding_model(items, 5, 60_000_000)
    got = _decisions(P.rate_limit_sliding(spark, folder))
    assert got == {int(a.attempt_id.iloc[i]): v for i, v in model.items()}


def test_failure_streaks(spark):
    f = False
    items = [("k", 0, f), ("k", 1, f), ("k", 2, None), ("k", 3, f), ("k", 4, True), ("k", 5, f), ("k", 6, f),
             ("j", 0, f), ("j", 1, f), ("j", 2, f)]
    got = sorted((r.login_key, r.first_attempt_id, r.last_attempt_id, r.failures)
                 for r in R.failure_streaks(_attempts(spark, items)).collect())
    assert got == [("j", 7, 9, 3), ("k", 0, 3, 3)]


def test_parse_int32(spark):
    # Made-up typed answers: padding, signs, other scripts' digits, overflow.
    raw = [" 60", "\t60\n", "60.0", "+60", "-7", "٦٠", "sixty", "", None, "2147483648", "0000000000042"]
    df = spark.createDataFrame([(r,) for r in raw], "r string")
    got = [x[0] for x in df.select(parse_int32(df.r)).collect()]
    assert got == [60, 60, None, 60, -7, 60, None, None, None, None, 42]


def _challenges(spark, items):
    return spark.createDataFrame([(t, "q", a, T0 + timedelta(seconds=s)) for t, a, s in items],
                                 "token string, question string, answer int, issued_at timestamp")


def _answers(spark, items):
    return spark.createDataFrame([(i, t, raw, T0 + timedelta(seconds=s)) for i, (t, raw, s) in enumerate(items)],
                                 "attempt_id long, token string, answer_raw string, ts timestamp")


def test_redeem_boundaries(spark):
    ch = _challenges(spark, [("t1", 7, 0), ("t2", 5, 0)])
    at = _answers(spark, [("t1", "3", 10), ("t1", " 7 ", 120), ("t1", "7", 120), ("t2", "5", 121), (None, "7", 5),
                          ("zz", "7", 5)])
    got = {r.attempt_id: r.success for r in C.redeem_challenges(ch, at).collect()}
    assert got == {0: False, 1: True, 2: False, 3: False, 4: False, 5: False}


def test_redeem_on_whole_table(spark, folder):
    ch = pd.read_parquet(f"{folder}/challenges.parquet").set_index("token")
    at = pd.read_parquet(f"{folder}/challenge_attempts.parquet").sort_values(["ts", "attempt_id"])
    parsed = {r.attempt_id: r.v for r in P.redeem_challenges(spark, folder).sparkSession.createDataFrame(
        at[["attempt_id", "answer_raw"]]).select("attempt_id", parse_int32("answer_raw").alias("v")).collect()}
    used, exp = set(), {}
    for r in at.itertuples():
        ok = (r.token is not None and r.token in ch.index and r.token not in used
              and r.ts <= ch.loc[r.token, "issued_at"] + pd.Timedelta(seconds=120)
              and parsed[r.attempt_id] == ch.loc[r.token, "answer"])
        exp[r.attempt_id] = bool(ok)
        if ok:
            used.add(r.token)
    got = {r.attempt_id: r.success for r in P.redeem_challenges(spark, folder).collect()}
    assert got == exp


@settings(max_examples=5, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(st.lists(st.tuples(st.sampled_from(["t1", "t2", None, "zz"]), st.sampled_from(["7", " 7\t", "8", "x", None]),
                          st.integers(0, 300)), min_size=1, max_size=25))
def test_redeem_matches_sequential_model(spark, items):
    issued = {"t1": (7, 0), "t2": (7, 100)}
    ch = _challenges(spark, [(t, a, s) for t, (a, s) in issued.items()])
    at = _answers(spark, items)
    order = sorted(range(len(items)), key=lambda i: (items[i][2], i))
    used, exp = set(), {}
    for i in order:
        tok, raw, sec = items[i]
        ok = (tok in issued and tok not in used and sec <= issued[tok][1] + 120
              and raw is not None and raw.strip() == str(issued[tok][0]))
        exp[i] = ok
        if ok:
            used.add(tok)
    got = {r.attempt_id: r.success for r in C.redeem_challenges(ch, at).collect()}
    assert got == exp


def _user_model(items):
    """Sequential model of the user change rules, written independently."""
    users, rejected = {}, set()
    for seq, op, uid, email, pw in items:
        op = op.strip().lower()
        owner = {u["email"]: k for k, u in users.items()}
        if op == "create" and uid not in users and email and pw and email not in owner:
            users[uid] = {"email": email, "pw": pw, "seq": seq}
        elif op == "update" and uid in users and email and owner.get(email, uid) == uid:
            users[uid] = {"email": email, "pw": pw or users[uid]["pw"], "seq": seq}
        elif op == "delete" and uid in users:
            del users[uid]
        else:
            rejected.add(seq)
    return {(k, u["email"], u["pw"], u["seq"]) for k, u in users.items()}, rejected


@settings(max_examples=5, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(st.lists(st.tuples(st.sampled_from(["create", "update", "delete", " Update "]), st.sampled_from(["u1", "u2", "u3"]),
                          st.sampled_from(["a@x", "b@x", "A@x", None]), st.sampled_from(["h1", "h2", None])),
                min_size=1, max_size=20))
def test_user_changes_match_sequential_model(spark, items):
    from paystream.operators import users as U
    rows_ = [(i, op, uid, email, "F", "L", "USER", pw) for i, (op, uid, email, pw) in enumerate(items)]
    df = spark.createDataFrame(rows_, "seq long, op string, id string, email string, first_name string, "
                                      "last_name string, role string, hashed_password string")
    exp_users, exp_rejected = _user_model([(i, op, uid, email, pw) for i, (op, uid, email, pw) in enumerate(items)])
    got = {(r.id, r.email, r.hashed_password, r.last_seq) for r in U.apply_user_changes(df).collect()}
    assert got == exp_users
    assert {r.seq for r in U.rejected_changes(df).collect()} == exp_rejected

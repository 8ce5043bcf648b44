import json

import pandas as pd

from conftest import rows
from oracle import numeric_string
from paystream.plans import ingest as P

ALIASES = {"/events/payments": {"account_id": ["accountId", "account_id"]},
           "/events/transfers": {"from_account": ["from", "from_account", "fromAccount"],
                                 "to_account": ["to", "to_account", "toAccount"]}}


def _bind(endpoint, body):
    """Sequential model of request binding; returns (reasons, fields)."""
    if body is None:
        return ["malformed"], None
    try:
        obj, _ = json.JSONDecoder().raw_decode(body.lstrip())
    except ValueError:
        return ["malformed"], None
    if not isinstance(obj, dict):
        return ["malformed"], None
    idv, amt = obj.get("id"), obj.get("amount")
    if idv is not None and not isinstance(idv, str):
        return ["malformed"], None
    if amt is not None and (isinstance(amt, bool) or not isinstance(amt, (int, float, str))):
        return ["malformed"], None
    if isinstance(amt, str):
        amt = numeric_string(amt)
        if amt is None:
            return ["malformed"], None
    for k in ["type", "currency", *sum(ALIASES[endpoint].values(), [])]:
        if isinstance(obj.get(k), (dict, list)):
            return ["malformed"], None
    reasons = []
    if amt is None or not amt > 0:
        reasons.append("amount_not_positive")
    if idv is None or idv.strip() == "":
        reasons.append("blank_id")
    fields = {"id": idv, "type": obj.get("type"), "amount": None if amt is None else float(amt)}
    for name, aliases in ALIASES[endpoint].items():
        present = [a for a in aliases if a in obj]
        fields[name] = obj[max(present, key=lambda a: body.rfind(f'"{a}"'))] if present else None
    return reasons, fields


def _model(sf_dir):
    req = pd.read_parquet(f"{sf_dir}/txn_requests.parquet").sort_values("request_id")
    out = []
    for r in req.itertuples():
        reasons, fields = _bind(r.endpoint, r.body)
        out.append((r, reasons, fields))
    return out


def test_every_request_is_accepted_or_rejected(spark, folder):
    model = _model(folder)
    exp_rejects = {(r.request_id, tuple(sorted(reasons))) for r, reasons, _ in model if reasons}
    got = {(a, tuple(b)) for a, b in rows(P.ingest_rejects(spark, folder), "request_id", "reasons")}
    assert got == exp_rejects
    outbox = P.outbox_from_requests(spark, folder)
    assert outbox.count() == sum(1 for _, reasons, _ in model if not reasons)


def test_payments_ledger_is_last_accepted_request_per_id(spark, folder):
    last = {}
    for r, reasons, f in _model(folder):
        if not reasons and r.endpoint == "/events/payments":
            last[f["id"]] = (f["id"], f["type"] or "payment", f["amount"], f["account_id"])
    got = rows(P.ingest_payments(spark, folder), "id", "type", "amount", "account_id")
    assert got == sorted(last.values())


def test_transfers_ledger_and_payload(spark, folder):
    last = {}
    for r, reasons, f in _model(folder):
        if not reasons and r.endpoint == "/events/transfers":
            last[f["id"]] = (f["id"], f["from_account"], f["to_account"], f["type"])
    got = P.ingest_transfers(spark, folder).collect()
    assert sorted((g.id, g.from_account, g.to_account, json.loads(g.payload)["type"]) for g in got) == \
        sorted(last.values(), key=lambda t: tuple((x is not None, x) for x in t))
    for g in got:
        assert list(json.loads(g.payload)) == ["id", "type", "amount", "from", "to"]


def test_request_to_alert_matches_accepted_amounts(spark, folder):
    exp = {(r.request_id, f["type"] if f["type"] is not None else "unknown")
           for r, reasons, f in _model(folder) if not reasons and f["amount"] >= 10000}
    got = set(rows(P.request_to_alert(spark, folder), "request_id", "source_type"))
    assert got == exp


def test_conform_ledger_limits(spark, folder):
    got = P.conform_ledger_schema(spark, folder)
    bad = got.filter("size(errors) > 0").collect()
    for b in bad:
        for col in b.errors:
            assert b[col] is None
    assert got.count() == P.ingest_payments(spark, folder).count()


def _requests(spark, bodies, endpoint="/events/payments"):
    from datetime import datetime, timedelta
    base = datetime(2026, 3, 1)
    return spark.createDataFrame([(i, endpoint, base + timedelta(seconds=i), b) for i, b in enumerate(bodies)],
                                 "request_id long, endpoint string, received_at timestamp, body string")


def test_validation_boundaries(spark):
    from paystream.operators import ingest as I
    # Made-up request bodies at each validation boundary.
    bodies = ['{"id":" ","amount":5}', '{"id":"a","amount":null}', '{"id":"b","amount":0}', '{"id":"c","amount":-1}',
              '{"id":"d","amount":0.01}', '{"amount":5}', '{"id":7,"amount":5}', '{"id":"e","amount":"x"}',
              '{"id":"f","amount":"12.5","type":null}', '{"id":"g","amount":true}', None, '{"id":"h",',
              '{"id":"","amount":0}']
    got = {r.request_id: r.reasons for r in I.rejected_requests(_requests(spark, bodies)).collect()}
    assert got == {0: ["blank_id"], 1: ["amount_not_positive"], 2: ["amount_not_positive"],
                   3: ["amount_not_positive"], 5: ["blank_id"], 6: ["malformed"], 7: ["malformed"],
                   9: ["malformed"], 10: ["malformed"], 11: ["malformed"], 12: ["amount_not_positive", "blank_id"]}
    acc = {r.id: r for r in I.accepted_requests(_requests(spark, bodies)).collect()}
    assert sorted(acc) == ["d", "f"]
    assert acc["f"].type == "payment" and json.loads(acc["f"].payload)["type"] is None
    assert acc["f"].payload == '{"id":"f","type":null,"amount":12.5,"currency":null,"accountId":null}'


def test_repeated_id_gives_one_ledger_row_and_two_outbox_rows(spark):
    from paystream.operators import ingest as I
    bodies = ['{"id":"p","amount":10,"accountId":"a1","account_id":"a2"}',
              '{"id":"p","amount":20,"account_id":"a3","accountId":"a4"}']
    acc = I.accepted_requests(_requests(spark, bodies))
    ledger = I.upsert(None, I.ledger_rows(acc, "payment"), key="id", order="request_id").collect()
    assert [(r.id, r.amount, r.account_id) for r in ledger] == [("p", 20.0, "a4")]
    assert I.outbox_rows(acc).count() == 2
    first = [r for r in acc.collect() if r.request_id == 0][0]
    assert first.account_id == "a2"


def test_transfer_aliases(spark):
    from paystream.operators import ingest as I
    bodies = ['{"id":"t","amount":16000,"fromAccount":"x","toAccount":"y"}', '{"id":"u","amount":1,"from":"x","to":null}']
    acc = {r.id: r for r in I.accepted_requests(_requests(spark, bodies, "/events/transfers")).collect()}
    assert (acc["t"].from_account, acc["t"].to_account, acc["t"].type) == ("x", "y", "transfer")
    assert acc["u"].to_account is None
    assert json.loads(acc["t"].payload) == {"id": "t", "type": None, "amount": 16000.0, "from": "x", "to": "y"}


def test_pending_outbox_boundary(spark):
    from datetime import datetime, timedelta
    from paystream.operators import outbox as O
    base = datetime(2026, 3, 1)
    rows_ = [(i, "payment", f"p{i}", "payments.events", "{}", False, base + timedelta(seconds=i), None) for i in range(101)]
    rows_ += [(500, "payment", "old", "payments.events", "{}", None, base - timedelta(days=1), None),
              (501, "payment", "late", "payments.events", "{}", False, None, None)]
    ob = spark.createDataFrame(rows_, "id long, aggregate_type string, aggregate_id string, type string, payload string, "
                                      "sent boolean, created_at timestamp, event_type string")
    got = O.pending_outbox(ob, 100).orderBy("rank").collect()
    assert [r.id for r in got] == list(range(100))
    assert O.relay_outbox(ob).filter("outbox_id = 501").first().publish_seq == 102

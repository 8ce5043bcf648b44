from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from oracle import alerts, lenient_amount, lenient_type, read_json
from conftest import rows
from paystream.operators import alerts as A

TOPICS = ["payments.events", "transfers.events"]


def _records(spark, values, topic="payments.events"):
    base = datetime(2026, 3, 1, tzinfo=timezone.utc)
    data = [(topic, 0, i, f"k{i}", v, base + timedelta(minutes=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "topic string, partition int, offset bigint, key string, value string, ts timestamp")


def test_lenient_reading_of_values(spark):
    # Made-up record values covering each reading rule.
    values = ['{"id":"a","amount":15000}', '{"amount":" 15000 "}', '{"amount":"NaN"}', '{"amount":[15000]}',
              '{"amount":true}', "{'amount':25000}", '{"amount":1,"amount":20000}', '{"amount":20000} trailing',
              '{"type":{"k":1},"amount":12000}', '{"type":3,"amount":1}', "", None, "not json", '{"amount":9999.99}',
              '{"amount":10000}', '{"amount":"abc"}']
    got = A.read_values(_records(spark, values)).select("offset", "readable", "amount", "type").collect()
    for r in got:
        parsed = read_json(values[r.offset])
        assert r.readable == (parsed is not None), values[r.offset]
        if parsed is not None:
            v = parsed[1]
            exp = lenient_amount(v)
            assert (r.amount == exp) or (pd.isna(r.amount) and pd.isna(exp)), values[r.offset]
            assert r.type == lenient_type(v), values[r.offset]


def test_threshold_boundaries(spark):
    values = ['{"amount":9999.99}', '{"amount":10000}', '{"amount":"15000"}', '{"amount":"NaN"}', '{"id":"x"}', '{"amount":']
    got = A.threshold_alerts(_records(spark, values), 10000.0).select("offset").collect()
    assert sorted(r.offset for r in got) == [1, 2]


def test_alert_value_format(spark):
    got = A.threshold_alerts(_records(spark, ['{"id":"p","type":"payment","amount":15000}']), 10000.0).first()
    assert got.value == '{"alert":"threshold_exceeded","type":"payment","amount":15000.0}'


def _oracle_records(sf_dir, topics):
    df = pd.read_parquet(f"{sf_dir}/topic_records.parquet")
    df = df[df.topic.isin(topics)].drop_duplicates(["topic", "partition", "offset"])
    return df


def test_enrich_risk_levels(spark):
    values = ['{"amount":9999}', '{"amount":10000}', '{"alert":"x"}', '{"amount":"abc"}',
              '{"payload":{"amount":20000},"amount":1}', "High amount transaction detected: p-1"]
    got = {r.offset: r for r in A.enrich_alerts(_records(spark, values, "alerts.suspect")).collect()}
    assert [got[i].risk_level for i in range(6)] == ["normal", "high", None, "normal", "high", None]
    assert got[5].message == values[5] and got[5].alert is None
    assert got[0]["index"] == "alerts.enriched-2026.03.01"


def test_apply_rules_fire_independently(spark):
    values = ['{"id":"a","amount":1000}', '{"id":"b","amount":1000.01}', '{"id":"c","amount":10000}',
              '{"amount":5000}', '{"id":"d","amount":"NaN"}']
    got = rows(A.apply_rules(_records(spark, values)), "offset", "rule_id", "message")
    assert got == [(1, "high_amount", "High amount transaction detected: b"),
                   (2, "high_amount", "High amount transaction detected: c"),
                   (2, "threshold_exceeded", None),
                   (3, "high_amount", "High amount transaction detected: ")]

"""Trailing and fixed windows with exact edges, in batch and as streams with records out of order."""

import random
import tempfile
from datetime import datetime, timedelta, timezone

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import rows
from paystream.functions.sequences import fixed_windows
from paystream.operators import velocity as V
from paystream.plans import abuse
from paystream.sources.tables import stream_table
from paystream.streaming import jobs as S
from paystream.streaming.runner import Sink

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def shuffled(src, name, parts, seed):
    """The table's rows in random order as several files of a new folder, some rows twice."""
    table = pq.read_table(f"{src}/{name}.parquet")
    order = list(range(table.num_rows)) + random.Random(seed).sample(range(table.num_rows), table.num_rows // 20)
    random.Random(seed).shuffle(order)
    folder = tempfile.mkdtemp(prefix=f"shuffled-{name}-")
    for i in range(parts):
        pq.write_table(table.take(pa.array(order[i::parts])), f"{folder}/{name}-{i}.parquet")
    return folder


def test_fixed_limiter_on_whole_table(spark, folder):
    opened, count, expected = {}, {}, []
    attempts = pd.read_parquet(f"{folder}/login_attempts.parquet").sort_values(["ts", "attempt_id"])
    for a in attempts.itertuples():
        if a.login_key not in opened or a.ts > opened[a.login_key] + pd.Timedelta(seconds=60):
            opened[a.login_key], count[a.login_key] = a.ts, 0
        count[a.login_key] += 1
        expected.append((a.attempt_id, opened[a.login_key].tz_localize(None).to_pydatetime(), count[a.login_key] <= 5))
    plan = abuse.rate_limit_fixed(spark, folder)
    assert rows(plan, "attempt_id", "window_start", "allowed") == sorted(expected)
    assert "Python" not in plan._jdf.queryExecution().toString() and "Pandas" not in plan._jdf.queryExecution().toString()


def test_long_chain_of_windows(spark):
    """One key, made up for the test, that is busy for hours without a pause, beside one that pauses."""
    rng = random.Random(4)
    at, items = 0, []
    for i in range(3000):
        at += rng.choice([0, 1, 7, 10, 10])
        items.append(("busy", at * 1000, i))
    items += [("calm", i * 61_000 + (i == 5), 9000 + i) for i in range(9)]
    frame = spark.createDataFrame([(k, T0 + timedelta(milliseconds=ms), i) for k, ms, i in items], "k string, ts timestamp, i long")
    opened, expected = {}, {}
    for k, ms, i in items:
        if k not in opened or ms > opened[k] + 10_000:
            opened[k] = ms
        expected[i] = T0.replace(tzinfo=None) + timedelta(milliseconds=opened[k])
    assert {r.i: r.window_start for r in fixed_windows(frame, "k", ["ts", "i"], 10).collect()} == expected


def test_velocity_sums_are_exact(spark):
    """Made-up amounts at window edges, equal times, a huge amount, and hour boundaries."""
    rng = random.Random(6)
    items = [(i, rng.choice("ab"), rng.randrange(0, 7200) * 1000, rng.choice([0.1, 0.2, 4999.9, 1e20 if i == 7 else 5000.0])) for i in range(500)]
    items += [(900, "c", 3_599_000, 6000.0), (901, "c", 3_899_000, 4000.0), (902, "c", 3_899_001, 6000.0), (903, "d", 0, 10000.0)]
    frame = spark.createDataFrame([("payments.events", 0, i, a, T0 + timedelta(milliseconds=ms), x) for i, a, ms, x in items],
                                  "topic string, partition int, offset long, account_id string, ts timestamp, amount double")
    expected = {}
    for i, a, ms, _ in items:
        total = sum(round(x * 10) for _, b, at, x in items if a == b and ms - 300_000 <= at <= ms) / 10
        if total > 10000:
            expected[i] = total
    got = {r.offset: r.window_sum for r in V.velocity_alerts(frame).collect()}
    assert got == pytest.approx(expected, rel=1e-12) and not {901, 902, 903} & (set(got) - {902})


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_alert_dedupe_in_any_order(spark, sf001, seed):
    records = pd.read_parquet(f"{sf001}/topic_records.parquet")
    records = records[records.topic == "alerts.suspect"].drop_duplicates().sort_values(["ts", "partition", "offset"])
    last, expected = {}, []
    for r in records.itertuples():
        if r.key is None or r.key not in last or r.ts > last[r.key] + pd.Timedelta(hours=24):
            last[r.key] = r.ts
            expected.append((r.partition, r.offset))
    source, work = shuffled(sf001, "topic_records", 2 + seed, seed), tempfile.mkdtemp(prefix="dedupe-")
    stream = stream_table(spark, source, "topic_records", max_files_per_trigger=1, pattern="*.parquet")
    S.start_exact_alert_dedupe(stream, Sink(f"{work}/d"), f"{work}/ck").awaitTermination()
    assert rows(S.kept_alerts(spark, Sink(f"{work}/d")), "partition", "offset") == sorted(expected)

"""Streaming jobs agree with their batch forms, across micro-batches and a
restart from the checkpoint."""

import os
import tempfile

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from conftest import rows
from paystream.plans import abuse, outbox, people, streams
from paystream.sources.tables import read_table, stream_table
from paystream.streaming import jobs as S
from paystream.streaming.runner import Sink, latest_by_batch


def _chunks(src: str, name: str, order: str, parts: int, folder: str, upto: int):
    """Write the table's rows, sorted by ``order``, as ``parts`` files; only
    the first ``upto`` files are written now (the rest on a later call)."""
    table = pq.read_table(f"{src}/{name}.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    bounds = [table.num_rows * i // parts for i in range(parts + 1)]
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        path = f"{folder}/{name}-{i:03d}.parquet"
        if i < upto and not os.path.exists(path):
            pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)


def _run_twice(spark, src, tables, start, parts=4):
    """Run ``start(streams, work)`` over half of the input files, then again
    (restart from the same checkpoint) after the rest has arrived."""
    work = tempfile.mkdtemp(prefix="stream-test-")
    for upto in (parts // 2, parts):
        streams = {}
        for name, order in tables.items():
            folder = f"{work}/in_{name}"
            _chunks(src, name, order, parts, folder, upto)
            streams[name] = stream_table(spark, folder, name, max_files_per_trigger=1, pattern="*.parquet")
        start(streams, work).awaitTermination()
    return work


def test_login_limiter_stream_equals_batch(spark, sf001):
    def start(st, work):
        return S.start_login_limiter(st["login_attempts"], Sink(f"{work}/d"), f"{work}/ck")
    work = _run_twice(spark, sf001, {"login_attempts": "attempt_id"}, start)
    got = latest_by_batch(Sink(f"{work}/d").read(spark, T.StructType.fromDDL(S.LIMIT_OUT)), ["attempt_id"])
    assert rows(got, "attempt_id", "allowed") == rows(abuse.rate_limit_sliding(spark, sf001), "attempt_id", "allowed")


def test_challenge_stream_equals_batch(spark, sf001):
    def start(st, work):
        return S.start_challenge_redeem(st["challenges"], st["challenge_attempts"], Sink(f"{work}/d"), f"{work}/ck")
    work = _run_twice(spark, sf001, {"challenges": "issued_at", "challenge_attempts": "attempt_id"}, start)
    got = latest_by_batch(Sink(f"{work}/d").read(spark, T.StructType.fromDDL(S.REDEEM_OUT)), ["attempt_id"])
    assert rows(got, "attempt_id", "success") == rows(abuse.redeem_challenges(spark, sf001), "attempt_id", "success")


def test_chat_stream_equals_batch(spark, sf001):
    rooms = read_table(spark, sf001, "chat_rooms")

    def start(st, work):
        return S.start_chat_ingest(st["chat_inbound"], rooms, Sink(f"{work}/m"), Sink(f"{work}/c"),
                                   Sink(f"{work}/e"), f"{work}/ck")
    work = _run_twice(spark, sf001, {"chat_inbound": "inbound_id"}, start)
    schema = T.StructType.fromDDL("inbound_id long, conversation_id long, is_new_conversation boolean, "
                                  "content string, sender string, sent_at timestamp_ntz")
    got = latest_by_batch(Sink(f"{work}/m").read(spark, schema), ["inbound_id"])
    cols = ["inbound_id", "conversation_id", "is_new_conversation", "content", "sender", "sent_at"]
    assert rows(got, *cols) == rows(people.resolve_chat_conversations(spark, sf001), *cols)


def test_outbox_relay_stream_publishes_each_pending_row_once(spark, sf001):
    def start(st, work):
        return S.start_outbox_relay(st["outbox"], Sink(f"{work}/r"), Sink(f"{work}/s"), f"{work}/ck",
                                    {"availableNow": True})
    work = _run_twice(spark, sf001, {"outbox": "id"}, start)
    got = Sink(f"{work}/r").read(spark, T.StructType.fromDDL("outbox_id long, topic string, key string, value string"))
    assert rows(got, "outbox_id", "topic") == rows(outbox.relay_outbox(spark, sf001), "outbox_id", "topic")


@pytest.mark.parametrize("job", ["dashboard_stream", "alert_dedupe_stream"])
def test_open_streams_run(spark, sf001, job):
    from paystream.plans import streams
    df = getattr(streams, job)(spark, sf001)
    assert df.count() > 0


def test_request_ingest_stream_equals_batch(spark, sf001):
    from paystream.plans import ingest

    def start(st, work):
        return S.start_request_ingest(st["txn_requests"], f"{work}/out", f"{work}/ck", compact_every=2)
    work = _run_twice(spark, sf001, {"txn_requests": "request_id"}, start)
    pay = S.latest_ledger(spark, f"{work}/out", "payments")
    cols = ["id", "type", "amount", "currency", "account_id", "payload", "created_at"]
    assert rows(pay, *cols) == rows(ingest.ingest_payments(spark, sf001), *cols)
    trf = S.latest_ledger(spark, f"{work}/out", "transfers")
    assert trf.count() == ingest.ingest_transfers(spark, sf001).count()
    ob = spark.read.parquet(f"{work}/out/outbox")
    assert rows(ob, "request_id", "type") == rows(ingest.outbox_from_requests(spark, sf001), "request_id", "type")
    rej = spark.read.parquet(f"{work}/out/quarantine")
    assert rej.count() == ingest.ingest_rejects(spark, sf001).count()


def test_ingest_jobs_equal_batch(spark, sf001):
    from paystream.plans import ingest, streams
    for job, batch, cols in [
            (streams.ingest_transfers_job, ingest.ingest_transfers, ["id", "from_account", "to_account", "payload"]),
            (streams.ingest_rejects_job, ingest.ingest_rejects, ["request_id", "reasons"]),
            (streams.request_to_alert_job, ingest.request_to_alert, ["request_id", "transaction_id", "source_type", "amount"])]:
        assert rows(job(spark, sf001), *cols) == rows(batch(spark, sf001), *cols)


def test_cdc_state_stream_equals_batch(spark, sf001):
    def start(st, work):
        return S.start_cdc_state(st["outbox_cdc"], f"{work}/state", f"{work}/ck", compact_every=3)
    work = _run_twice(spark, sf001, {"outbox_cdc": "offset"}, start)
    got = S.current_cdc_state(spark, f"{work}/state")
    cols = ["id", "aggregate_type", "aggregate_id", "type", "payload", "sent", "created_at", "event_type"]
    assert rows(got, *cols) == rows(outbox.outbox_cdc_state(spark, sf001), *cols)


def test_keyed_log_compaction(spark):
    from paystream.streaming.runner import KeyedLog
    schema = T.StructType.fromDDL("id string, seq long, v string")
    log = KeyedLog(tempfile.mkdtemp(prefix="keyed-log-"), "id", ["seq"])

    def mk(items):
        return spark.createDataFrame(items, schema)
    log.append(mk([("a", 1, "a1"), ("b", 2, "b1")]), 0)
    log.append(mk([("a", 3, "a2")]), 1)
    log.compact(spark, schema, 1)
    log.append(mk([("b", 4, "b2"), ("c", 5, "c1")]), 2)
    log.append(mk([("a", 0, "stale")]), 3)
    assert rows(log.current(spark, schema), "id", "v") == [("a", "a2"), ("b", "b2"), ("c", "c1")]


@pytest.mark.parametrize("job, table, columns", [
    (streams.alert_dedupe_stream, "topic_records", ["key", "value"]),
    (streams.backend_events_stream, "backend_log", ["partition", "offset", "ts", "index"]),
    (streams.dashboard_panels_exact, "backend_log", ["panel", "minute_start", "endpoint", "event_count"]),
    (streams.dashboard_stream, "backend_log", ["panel", "minute_start", "endpoint", "event_count"]),
    (streams.ingest_rejects_job, "txn_requests", ["request_id", "reasons"]),
    (streams.outbox_from_requests_job, "txn_requests", ["request_id", "aggregate_id", "payload"]),
    (streams.request_to_alert_job, "txn_requests", ["request_id", "transaction_id", "amount"]),
    (streams.tag_container_logs_stream, "container_logs", ["file_path", "line_no", "message"]),
])
def test_tables_of_several_files(spark, sf001, job, table, columns):
    """A table may be a folder of files as well as a single file."""
    root = tempfile.mkdtemp(prefix="stream-test-")
    data = pq.read_table(f"{sf001}/{table}.parquet")
    os.makedirs(f"{root}/{table}.parquet")
    for i, first in enumerate(range(0, data.num_rows, data.num_rows // 2 + 1)):
        pq.write_table(data.slice(first, data.num_rows // 2 + 1), f"{root}/{table}.parquet/part-{i}.parquet")
    got = rows(job(spark, root), *columns)
    assert got and got == rows(job(spark, sf001), *columns)

import tempfile
from datetime import datetime

from paystream.operators import chat as C
from paystream.sources.tables import append_table, write_daily
from paystream.sources.topics import merge_streams, read_topics, write_records


def test_daily_partitions_are_pruned(spark):
    out = tempfile.mkdtemp(prefix="daily-") + "/events"
    df = spark.createDataFrame([(1, "backend.events-2026.03.01"), (2, "backend.events-2026.03.02")], "id long, index string")
    write_daily(df, out)
    scan = spark.read.parquet(out).filter("index = 'backend.events-2026.03.02'")
    assert [r.id for r in scan.collect()] == [2]
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(index" in plan


def test_records_round_trip_by_topic(spark):
    out = tempfile.mkdtemp(prefix="topics-") + "/records"
    recs = spark.createDataFrame([("a.topic", "k1", "v1"), ("b.topic", "k2", "v2"), ("a.topic", None, "v3")],
                                 "topic string, key string, value string")
    write_records(recs, out)
    back = spark.read.parquet(out)
    assert sorted(((r.topic, r.key, r.value) for r in back.collect()), key=str) == \
        sorted([("a.topic", "k1", "v1"), ("b.topic", "k2", "v2"), ("a.topic", None, "v3")], key=str)
    append_table(recs.limit(1), out + "_copy")
    assert spark.read.parquet(out + "_copy").count() == 1


def test_file_streams(spark, folder):
    work = tempfile.mkdtemp(prefix="read-topics-")
    s = read_topics(spark, ["alerts.suspect"], root=folder)
    q = s.writeStream.format("parquet").option("checkpointLocation", work + "/ck").trigger(availableNow=True).start(work + "/out")
    q.awaitTermination()
    got = spark.read.parquet(work + "/out")
    assert got.count() == spark.read.parquet(f"{folder}/topic_records.parquet").filter("topic = 'alerts.suspect'").count()
    both = merge_streams(read_topics(spark, ["payments.events"], root=folder), read_topics(spark, ["transfers.events"], root=folder))
    assert both.isStreaming


def test_public_shapes_and_selected_conversations(spark):
    rooms = spark.createDataFrame([(1, datetime(2026, 3, 1)), (2, datetime(2026, 3, 2))], "id long, created_at timestamp_ntz")
    # Made-up stored messages.
    msgs = spark.createDataFrame([(10, 1, False, "a", "x", datetime(2026, 3, 3)), (11, 2, False, "b", "y", datetime(2026, 3, 3))],
                                 "inbound_id long, conversation_id long, is_new_conversation boolean, content string, "
                                 "sender string, sent_at timestamp_ntz")
    ids = spark.createDataFrame([(2,)], "conversation_id long")
    assert [r.inbound_id for r in C.conversation_messages(msgs, rooms, ids).collect()] == [11]
    assert C.public_conversations(rooms).columns == ["id", "createdAt"]
    assert C.public_messages(msgs).columns == ["id", "content", "sender", "sentAt", "conversationId"]


def test_sequence_numbers_follow_the_global_order(spark):
    import random

    from pyspark.sql import functions as F

    from paystream.functions.ordering import sequence_number
    rnd = random.Random(7)
    data = [(i, rnd.choice([None, rnd.randint(0, 50)])) for i in range(500)]
    df = spark.createDataFrame(data, "id long, t long")
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.seq for r in sequence_number(df, order, "seq", partitions=7).collect()}
    expected = sorted(data, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    assert got == {row[0]: i + 1 for i, row in enumerate(expected)}

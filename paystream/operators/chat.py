"""Chat ingest: attach inbound frames to conversations, publish events and
serve message history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHAT_TYPES = ["CHAT", "JOIN", "LEAVE"]


def resolve_conversations(frames: DataFrame, rooms: DataFrame, id_base=None, route_null_keys: bool = True) -> DataFrame:
    """Messages with their conversation: an existing room keeps its id; a
    null or unknown id gets a new conversation for this frame alone.

    New ids are ``id_base + inbound_id``: repeatable (restarts and replays give
    the same ids), distinct per frame, and above every existing room id when
    ``id_base`` is the largest room id plus one (the default, computed once as
    a scalar subquery).  A stream joined to static rooms sets
    ``route_null_keys=False``: splitting a stream would duplicate its
    stateful operators, and within one micro-batch the null-key rows are
    bounded by the batch size."""
    if id_base is None:
        id_base = rooms.select(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
    known = rooms.select(F.col("id").alias("_room"))
    if route_null_keys:
        # Frames without a conversation id always start a new conversation;
        # they bypass the join so that they do not all land in the one
        # partition that null keys hash to.
        j = (frames.filter(F.col("conversation_id").isNotNull())
             .join(known, F.col("conversation_id") == F.col("_room"), "left")
             .unionByName(frames.filter(F.col("conversation_id").isNull())
                          .withColumn("_room", F.lit(None).cast("bigint"))))
    else:
        j = frames.join(known, F.col("conversation_id") == F.col("_room"), "left")
    is_new = F.col("_room").isNull()
    return j.select(
        "inbound_id",
        F.when(is_new, id_base + F.col("inbound_id")).otherwise(F.col("conversation_id")).alias("conversation_id"),
        is_new.alias("is_new_conversation"), "content", "sender",
        F.col("received_at").alias("sent_at"), "type")


def new_conversations(messages: DataFrame) -> DataFrame:
    """Conversations created by ingest, created at their message's time."""
    return messages.filter("is_new_conversation").select(F.col("conversation_id").alias("id"),
                                                         F.col("sent_at").alias("created_at"))


def chat_events(messages: DataFrame) -> DataFrame:
    """One published event per message; unknown types become CHAT."""
    t = F.when(F.col("type").isin(*CHAT_TYPES), F.col("type")).otherwise(F.lit("CHAT"))
    return messages.select("inbound_id", t.alias("type"), "content", "sender", "conversation_id", "sent_at")


def conversation_history(messages: DataFrame, rooms: DataFrame) -> DataFrame:
    """Messages of existing conversations with the conversation attached."""
    r = rooms.select(F.col("id").alias("conversation_id"), F.col("created_at").alias("conversation_created_at"))
    return (messages.filter(~F.col("is_new_conversation")).join(r, "conversation_id")
            .select("conversation_id", "conversation_created_at", "inbound_id", "content", "sender", "sent_at"))


def conversation_messages(messages: DataFrame, rooms: DataFrame, ids: DataFrame) -> DataFrame:
    """All messages of the conversations listed in ``ids`` (column
    ``conversation_id``), with the parent conversation attached."""
    wanted = ids.select("conversation_id").distinct()
    return conversation_history(messages.join(wanted, "conversation_id", "left_semi"), rooms)


def public_conversations(rooms: DataFrame) -> DataFrame:
    """Conversations in their public shape."""
    return rooms.select("id", F.col("created_at").alias("createdAt"))


def public_messages(messages: DataFrame) -> DataFrame:
    """Messages in their public shape."""
    return messages.select(F.col("inbound_id").alias("id"), "content", "sender",
                           F.col("sent_at").alias("sentAt"), F.col("conversation_id").alias("conversationId"))

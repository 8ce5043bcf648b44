"""User and chat jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators import chat as C
from paystream.operators import users as U
from paystream.plans.publish import publish
from paystream.session import prepare, shared_dir
from paystream.sources.tables import read_table


def _changes(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    shared_dir(spark)
    return read_table(spark, root, "user_changes")


def _user_run(spark: SparkSession, root: str, stored: DataFrame | None = None) -> DataFrame:
    """Apply the change log and write the new user table and the rejected
    changes, as the partitions ``kind=user`` and ``kind=rejected`` of one write."""
    return publish(spark, U.apply_changes(_changes(spark, root), stored), "user_run", ["kind"])


def apply_user_changes(spark: SparkSession, root: str) -> DataFrame:
    """The user table that the change log builds from nothing."""
    return _user_run(spark, root).filter(F.col("kind") == "user").select(*U.USER_COLUMNS, "last_seq")


def update_user_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored user table after the change log; stored users can be changed and keep their e-mails from others."""
    stored = read_table(prepare(spark), root, "users")
    return _user_run(spark, root, stored).filter(F.col("kind") == "user").select(*U.USER_COLUMNS, "last_seq")


def user_history(spark: SparkSession, root: str) -> DataFrame:
    """Who held which role or e-mail when: all versions of each user account."""
    return U.user_versions(_changes(spark, root), read_table(spark, root, "users"))


def user_lookup(spark: SparkSession, root: str) -> DataFrame:
    keys = (read_table(spark, root, "login_attempts").select("login_key")
            .filter(F.col("login_key").contains("@")).distinct())
    users = apply_user_changes(spark, root)
    return U.lookup(users, keys, "login_key", "email", "id").withColumnRenamed("id", "user_id")


def public_user_view(spark: SparkSession, root: str) -> DataFrame:
    return U.public_users(apply_user_changes(spark, root))


def _messages(spark: SparkSession, root: str) -> DataFrame:
    frames = read_table(prepare(spark), root, "chat_inbound").distinct()
    return C.resolve_conversations(frames, read_table(spark, root, "chat_rooms"))


def resolve_chat_conversations(spark: SparkSession, root: str) -> DataFrame:
    """The stored messages; the conversations that they start are stored as well."""
    messages = publish(spark, _messages(spark, root).drop("type"), "chat_messages")
    publish(spark, C.new_conversations(messages), "chat_conversations")
    return messages


def chat_events(spark: SparkSession, root: str) -> DataFrame:
    """Chat events, published to the chat topic."""
    events = C.chat_events(_messages(spark, root)).withColumn("topic", F.lit("chat.messages"))
    return publish(spark, events, "chat_events", ["topic"]).drop("topic")


def conversation_history(spark: SparkSession, root: str) -> DataFrame:
    return C.conversation_history(_messages(spark, root), read_table(spark, root, "chat_rooms"))


# Expected-result SQL (DuckDB dialect): history of existing conversations.
CONVERSATION_HISTORY_SQL = """
SELECT i.conversation_id, r.created_at AS conversation_created_at, i.inbound_id, i.content, i.sender,
       i.received_at AS sent_at
FROM (SELECT DISTINCT * FROM chat_inbound) i JOIN chat_rooms r ON r.id = i.conversation_id
"""


def user_change_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Changes the user table refused, with the reason (the quarantine of
    the user change log)."""
    return _user_run(spark, root).filter(F.col("kind") == "rejected").select("seq", "id", "email", "reason")

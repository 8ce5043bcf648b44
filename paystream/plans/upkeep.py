"""Table upkeep jobs: audits of keys, references and column rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystream.operators import quality as Q
from paystream.session import prepare
from paystream.sources.tables import read_table

# Declared column rules of the raw tables (table, column, rule).
COLUMN_RULES = [
    ("outbox", "id", "not_null"),
    ("outbox", "sent", "not_null"),
    ("outbox", "aggregate_type", "max_length_255"),
    ("outbox", "aggregate_id", "max_length_255"),
    ("outbox", "type", "max_length_255"),
    ("outbox", "event_type", "max_length_255"),
    ("chat_inbound", "content", "not_null"),
    ("chat_inbound", "type", "enum:CHAT,JOIN,LEAVE"),
    ("user_changes", "email", "max_length_255"),
    ("user_changes", "first_name", "max_length_255"),
    ("user_changes", "last_name", "max_length_255"),
    ("user_changes", "role", "max_length_255"),
]

# Primary and natural keys of the raw tables.
KEY_CHECKS = [
    ("outbox", ["id"]),
    ("topic_records", ["topic", "partition", "offset"]),
    ("chat_inbound", ["inbound_id"]),
    ("challenges", ["token"]),
    ("user_changes", ["seq"]),
]


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)

    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    inbound, rooms = t("chat_inbound"), t("chat_rooms")
    attempts, challenges = t("challenge_attempts"), t("challenges")
    cdc, outbox = t("outbox_cdc"), t("outbox")
    refs = [
        Q.Reference("chat_conversation", inbound, inbound["conversation_id"], inbound["inbound_id"],
                    rooms, rooms["id"]),
        Q.Reference("challenge_token", attempts, attempts["token"], attempts["attempt_id"],
                    challenges, challenges["token"]),
        Q.Reference("cdc_outbox_row", cdc, F.coalesce(cdc["payload.after.id"], cdc["payload.before.id"]),
                    cdc["offset"], outbox, outbox["id"]),
    ]
    return Q.audit_foreign_keys(refs)


def audit_unique(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return Q.audit_unique([(name, read_table(spark, root, name), keys) for name, keys in KEY_CHECKS])


def audit_columns(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    tables = {name: read_table(spark, root, name) for name in ("outbox", "chat_inbound", "user_changes")}
    return Q.audit_columns(tables, COLUMN_RULES)


# Expected-result SQL (DuckDB dialect) over the raw tables.

AUDIT_FOREIGN_KEYS_SQL = """
SELECT DISTINCT 'chat_conversation' AS fk, i.inbound_id AS child_id, CAST(i.conversation_id AS VARCHAR) AS missing_value
FROM chat_inbound i WHERE i.conversation_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM chat_rooms r WHERE r.id = i.conversation_id)
UNION ALL
SELECT DISTINCT 'challenge_token', a.attempt_id, a.token
FROM challenge_attempts a WHERE a.token IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM challenges c WHERE c.token = a.token)
UNION ALL
SELECT DISTINCT 'cdc_outbox_row', c."offset", CAST(coalesce(c.payload.after.id, c.payload.before.id) AS VARCHAR)
FROM outbox_cdc c WHERE coalesce(c.payload.after.id, c.payload.before.id) IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM outbox o WHERE o.id = coalesce(c.payload.after.id, c.payload.before.id))
"""

AUDIT_UNIQUE_SQL = """
SELECT 'outbox' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS rows
FROM outbox WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'topic_records', 'topic,partition,offset', topic || '|' || "partition" || '|' || "offset", count(*)
FROM topic_records WHERE topic IS NOT NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL
GROUP BY topic, "partition", "offset" HAVING count(*) > 1
UNION ALL
SELECT 'chat_inbound', 'inbound_id', CAST(inbound_id AS VARCHAR), count(*)
FROM chat_inbound WHERE inbound_id IS NOT NULL GROUP BY inbound_id HAVING count(*) > 1
UNION ALL
SELECT 'challenges', 'token', token, count(*) FROM challenges WHERE token IS NOT NULL GROUP BY token HAVING count(*) > 1
UNION ALL
SELECT 'user_changes', 'seq', CAST(seq AS VARCHAR), count(*)
FROM user_changes WHERE seq IS NOT NULL GROUP BY seq HAVING count(*) > 1
"""

AUDIT_COLUMNS_SQL = """
SELECT 'outbox' AS table_name, 'id' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE id IS NULL) AS violations FROM outbox
UNION ALL SELECT 'outbox', 'sent', 'not_null', count(*) FILTER (WHERE sent IS NULL) FROM outbox
UNION ALL SELECT 'outbox', 'aggregate_type', 'max_length_255', count(*) FILTER (WHERE length(aggregate_type) > 255) FROM outbox
UNION ALL SELECT 'outbox', 'aggregate_id', 'max_length_255', count(*) FILTER (WHERE length(aggregate_id) > 255) FROM outbox
UNION ALL SELECT 'outbox', 'type', 'max_length_255', count(*) FILTER (WHERE length(type) > 255) FROM outbox
UNION ALL SELECT 'outbox', 'event_type', 'max_length_255', count(*) FILTER (WHERE length(event_type) > 255) FROM outbox
UNION ALL SELECT 'chat_inbound', 'content', 'not_null', count(*) FILTER (WHERE content IS NULL) FROM chat_inbound
UNION ALL SELECT 'chat_inbound', 'type', 'enum', count(*) FILTER (WHERE type NOT IN ('CHAT', 'JOIN', 'LEAVE')) FROM chat_inbound
UNION ALL SELECT 'user_changes', 'email', 'max_length_255', count(*) FILTER (WHERE length(email) > 255) FROM user_changes
UNION ALL SELECT 'user_changes', 'first_name', 'max_length_255', count(*) FILTER (WHERE length(first_name) > 255) FROM user_changes
UNION ALL SELECT 'user_changes', 'last_name', 'max_length_255', count(*) FILTER (WHERE length(last_name) > 255) FROM user_changes
UNION ALL SELECT 'user_changes', 'role', 'max_length_255', count(*) FILTER (WHERE length(role) > 255) FROM user_changes
"""

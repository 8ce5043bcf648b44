"""Declared schemas of the raw inputs and the reader that applies them.

Every table is read with its declared schema, never inferred, so that a change
in the files shows up as an error rather than as silently different columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ROW_IMAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("aggregate_type", T.StringType()),
    T.StructField("aggregate_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("sent", T.BooleanType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("event_type", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "txn_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
    "topic_records": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]),
    "outbox": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("aggregate_type", T.StringType()),
        T.StructField("aggregate_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("sent", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
    ]),
    "outbox_cdc": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("payload", T.StructType([
            T.StructField("before", _ROW_IMAGE),
            T.StructField("after", _ROW_IMAGE),
            T.StructField("source", T.StructType([
                T.StructField("db", T.StringType()),
                T.StructField("schema", T.StringType()),
                T.StructField("table", T.StringType()),
                T.StructField("lsn", T.LongType()),
                T.StructField("tx_id", T.LongType()),
                T.StructField("ts_ms", T.LongType()),
            ])),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
        ])),
    ]),
    "backend_log": T.StructType([
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("message", T.StringType()),
    ]),
    "container_logs": T.StructType([
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "login_attempts": T.StructType([
        T.StructField("attempt_id", T.LongType()),
        T.StructField("login_key", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("success", T.BooleanType()),
    ]),
    "challenges": T.StructType([
        T.StructField("token", T.StringType()),
        T.StructField("question", T.StringType()),
        T.StructField("answer", T.IntegerType()),
        T.StructField("issued_at", T.TimestampType()),
    ]),
    "challenge_attempts": T.StructType([
        T.StructField("attempt_id", T.LongType()),
        T.StructField("token", T.StringType()),
        T.StructField("answer_raw", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]),
    "user_changes": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("hashed_password", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]),
    "chat_rooms": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "chat_inbound": T.StructType([
        T.StructField("inbound_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("conversation_id", T.LongType()),
        T.StructField("type", T.StringType()),
    ]),
    "payments_ledger": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "users": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("hashed_password", T.StringType()),
    ]),
    "publish_failures": T.StructType([
        T.StructField("outbox_id", T.LongType()),
        T.StructField("run", T.IntegerType()),
        T.StructField("failed_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
                 pattern: str | None = None) -> DataFrame:
    """The same table as a file stream: every new file is picked up once, in
    arrival order.  As in a batch, the table is a single file or a folder of
    files; ``pattern`` names others under ``root`` instead."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # a pattern even for one name: without it, Spark takes the path of a stream for a folder
    return reader.parquet(f"{root.rstrip('/')}/{pattern or f'{{{name}.parquet}}'}")


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Full scan of a database table, split into ``partitions`` parallel range
    reads on a numeric ``partition_column`` when one is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions or 1)))
    return reader.load()


def append_table(df: DataFrame, path: str) -> None:
    """Append rows (alerts, outbox rows, messages) to a Parquet table."""
    df.write.mode("append").parquet(path)


def write_daily(df: DataFrame, path: str, index_col: str = "index") -> None:
    """Write rows into daily index partitions (``index=prefix-yyyy.MM.dd``),
    so that readers filtering on the index prune whole days."""
    df.write.mode("append").partitionBy(index_col).parquet(path)

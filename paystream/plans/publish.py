"""Writing a job's result to its table or topic folder.

Jobs whose output is a table or topic write it under the session's shared
folder and return what was written, read back, so that the returned rows are
exactly the published ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystream.session import new_work_dir


def publish(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the table ``name`` (partitioned as given, e.g. by daily
    index or by topic) and return the written rows in the original column
    order."""
    path = f"{new_work_dir(spark, name)}/{name}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)

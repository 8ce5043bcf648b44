"""Global sequence numbers without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_number(df: DataFrame, order: list[Column], name: str = "seq",
                    partitions: int | None = None) -> DataFrame:
    """Number the rows 1..N in ``order`` (which must be a total order).

    Rows are range-partitioned on the order (so every task holds one
    contiguous slice), the slice is cut from the lineage with a reliable
    checkpoint so that both passes see the same slices, and each row's
    number is its position in its slice plus the sizes of all earlier
    slices.  Only the per-slice sizes, one row per task, are broadcast."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    within = F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    return (ranged.join(F.broadcast(offsets.select("_slice", "_offset")), "_slice")
            .withColumn(name, (F.col("_offset") + within).cast("bigint"))
            .drop("_slice", "_offset"))

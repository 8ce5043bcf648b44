"""Running totals over an ordered table, without putting all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, value: str, order: list[str], within: tuple[str, ...] = ()) -> DataFrame:
    """Add ``before`` (sum of ``value`` over all earlier rows) and ``position`` (number of earlier rows).

    Totals start anew for each combination of the ``within`` columns, which
    must not be null.  Rows are range-partitioned on ``within`` and ``order``,
    so one large group spreads over many tasks, and written to the checkpoint
    folder, so that both passes and any retried task see the same slices.  Each
    row then adds its slice's start to its running total inside the slice.
    Pass narrow rows: they are shuffled twice."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = rows.repartitionByRange(n, *within, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*within).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("_slice", *within).agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    starts = starts.select(
        "_slice", *within,
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"))
    inside = Window.partitionBy("_slice", *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (sliced
            .withColumns({"before": F.coalesce(F.sum(value).over(inside), F.lit(0)), "position": F.count(F.lit(1)).over(inside)})
            .join(starts, ["_slice", *within])
            .withColumns({"before": F.col("before") + F.col("_sum_before"), "position": F.col("position") + F.col("_rows_before")})
            .drop("_slice", "_sum_before", "_rows_before"))

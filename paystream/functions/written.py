"""Intermediate tables of jobs with many steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def written(rows: DataFrame, together: int = 100_000) -> DataFrame:
    """The rows, written to the checkpoint folder and read from there with about ``together`` rows to a partition.

    Each task of a shuffle writes files of its own.  For a small table in many partitions,
    they take far more disk and time than its rows; in one partition, it needs no shuffles."""
    seen = Observation()
    rows = rows.observe(seen, F.count(F.lit(1)).alias("rows")).checkpoint()
    return rows.coalesce(1 + seen.get["rows"] // together)

"""Login abuse controls replayed over recorded attempts: the sliding and the
fixed-window limiters, and runs of consecutive failures.

Sliding limiter decisions depend on earlier decisions of the same key, so they are a
fold in (ts, attempt_id) order.  A key's attempts are first cut into runs at
gaps longer than the window (limiter state is empty after such a gap); the
runs are computed with bucketed windows (``functions.sequences``); rows are
then hash-partitioned by run and sorted, and each partition is folded in one
sequential pass (``mapInPandas``), so no run is ever gathered into memory
and there is no per-group call overhead."""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystream.functions.sequences import fixed_windows, latest_marker, with_previous

ORDER = ["ts", "attempt_id"]


def _runs(attempts: DataFrame, key: str, window_seconds: int, bucket_seconds: int = 3600) -> DataFrame:
    """Adds ``run``: the start (ts, attempt_id) of the key's activity run
    (runs split where consecutive attempts are more than a window apart).

    Gaps are found with one window per (key, hour bucket): attempts within a
    window of the next bucket's start are also placed there as context, so
    the first attempt of a bucket sees its predecessor when (and only when)
    that predecessor is less than a window away.  Run ids then carry across
    buckets through a per-bucket summary (``functions.sequences``)."""
    w_us, b_us = window_seconds * 1_000_000, bucket_seconds * 1_000_000
    t = attempts.withColumn("_t", F.unix_micros("ts"))
    b = F.floor(F.col("_t") / b_us)
    copies = F.array_compact(F.array(
        F.struct(b.alias("_b"), F.lit(False).alias("_ctx")),
        F.when(F.col("_t") >= (b + 1) * b_us - w_us, F.struct((b + 1).alias("_b"), F.lit(True).alias("_ctx")))))
    placed = t.select("*", F.inline(copies))
    prev = F.lag("_t").over(Window.partitionBy(key, "_b").orderBy("_t", "attempt_id"))
    marked = (placed.withColumn("_start", prev.isNull() | (F.col("_t") - prev > F.lit(w_us)))
              .filter(~F.col("_ctx")).drop("_ctx", "_b", "_t"))
    return latest_marker(marked, [key], ORDER, "ts", F.col("_start"), name="run",
                         bucket=f"{bucket_seconds} seconds").drop("_start")


def _partition_fold(step_factory, out_cols):
    """mapInPandas function folding runs in one sorted pass over a partition.

    Rows arrive sorted by (run, ts, attempt_id); a run may continue across
    Arrow batches, so the fold state is carried between batches."""
    def fold(batches):
        current, step = None, None
        for pdf in batches:
            keys = pdf["_group"].to_numpy()
            ts = pdf["_t"].to_numpy()
            out = {c: np.empty(len(pdf), dtype=dt) for c, dt in out_cols}
            for i in range(len(pdf)):
                if keys[i] != current:
                    current, step = keys[i], step_factory()
                for c, v in zip(out, step(ts[i])):
                    out[c][i] = v
            yield pd.DataFrame({"attempt_id": pdf["attempt_id"].to_numpy(), "_key": pdf["_key"], "_t": ts, **out})
    return fold


def _sliding_step(limit: int, window_us: int):
    def factory():
        allowed_ts: deque = deque()

        def step(t):
            while allowed_ts and allowed_ts[0] < t - window_us:
                allowed_ts.popleft()
            ok = len(allowed_ts) < limit
            if ok:
                allowed_ts.append(t)
            return (ok,)
        return step
    return factory


def _fold_runs(attempts: DataFrame, key: str, window_seconds: int, factory, out_cols, schema: str) -> DataFrame:
    runs = _runs(attempts.select("attempt_id", key, "ts"), key, window_seconds)
    feed = runs.select(F.concat_ws("\u0001", F.col(key), F.col("run.ts").cast("string"),
                                   F.col("run.attempt_id").cast("string")).alias("_group"),
                       "attempt_id", F.col(key).alias("_key"), F.unix_micros("ts").alias("_t"))
    n = int(attempts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = feed.repartition(n, "_group").sortWithinPartitions("_group", "_t", "attempt_id")
    decided = ordered.mapInPandas(_partition_fold(factory, out_cols), "attempt_id long, _key string, _t long, " + schema)
    return decided.withColumnRenamed("_key", key).withColumn("ts", F.timestamp_micros("_t")).drop("_t")


def rate_limit_sliding(attempts: DataFrame, key: str = "login_key", limit: int = 5,
                       window_seconds: int = 60) -> DataFrame:
    """Allow an attempt when fewer than ``limit`` allowed attempts of its key
    lie in [t - window, t]; denied attempts use no quota."""
    decided = _fold_runs(attempts, key, window_seconds, _sliding_step(limit, window_seconds * 1_000_000),
                         [("allowed", bool)], "allowed boolean")
    return decided.select("attempt_id", key, "ts", "allowed")


def rate_limit_fixed(attempts: DataFrame, key: str = "login_key", limit: int = 5,
                     window_seconds: int = 60) -> DataFrame:
    """Counter limiter: a window opens at a key's first attempt (and at the
    first attempt after it closes); its first ``limit`` attempts pass."""
    placed = fixed_windows(attempts.select("attempt_id", key, "ts"), key, ORDER, window_seconds)
    place = F.row_number().over(Window.partitionBy(key, "window_start").orderBy(*ORDER))
    return placed.select("attempt_id", key, "ts", "window_start", (place <= limit).alias("allowed"))


def failure_streaks(attempts: DataFrame, key: str = "login_key", min_failures: int = 3) -> DataFrame:
    """Runs of at least ``min_failures`` consecutive failed attempts per key
    (attempts with unknown outcome are skipped and do not break a run)."""
    known = attempts.filter(F.col("success").isNotNull()).select("attempt_id", key, "ts", "success")
    d = with_previous(known, [key], ORDER, "ts", ["success"], name="_p")
    starts = F.col("_p").isNull() | (F.col("_p.success") != F.col("success"))
    runs = latest_marker(d, [key], ORDER, "ts", starts, name="run")
    return (runs.filter(~F.col("success"))
            .groupBy(key, "run")
            .agg(F.min(F.struct("ts", "attempt_id")).alias("first"),
                 F.max(F.struct("ts", "attempt_id")).alias("last"),
                 F.count(F.lit(1)).alias("failures"))
            .filter(F.col("failures") >= min_failures)
            .select(key, F.col("first.attempt_id").alias("first_attempt_id"),
                    F.col("last.attempt_id").alias("last_attempt_id"),
                    F.col("first.ts").alias("first_ts"), F.col("last.ts").alias("last_ts"), "failures"))

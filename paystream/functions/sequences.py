"""Per-key ordered scans that do not put a whole key into one task.

A key's rows are cut into time buckets; windows run per (key, bucket), and
the little that crosses a bucket boundary (the last row of the previous
bucket, or the latest marker so far) is carried over from a per-bucket
summary with one row per key and bucket.  A key holding a third of all rows
is therefore processed by as many tasks as it has buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = "1 hour"


def bucket_of(ts: Column, length: str = DEFAULT_BUCKET) -> Column:
    return F.window(ts, length)["start"]


def with_previous(df: DataFrame, keys: list[str], order: list[str], ts: str, cols: list[str],
                  name: str = "prev", bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Adds ``name``: a struct of ``cols`` of the previous row of the same
    key in ``order`` (null for a key's first row)."""
    d = df.withColumn("_b", bucket_of(F.col(ts), bucket))
    w = Window.partitionBy(*keys, "_b").orderBy(*order)
    d = d.withColumn(name, F.lag(F.struct(*cols)).over(w))
    last = (d.groupBy(*keys, "_b")
            .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_last")))
    carry = (last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_b")))
             .select(*keys, "_b", "_carry"))
    return (d.join(carry, [*keys, "_b"], "left")
            .withColumn(name, F.coalesce(F.col(name), F.col("_carry")))
            .drop("_carry", "_b"))


def latest_marker(df: DataFrame, keys: list[str], order: list[str], ts: str | None, marker: Column,
                  name: str = "segment", bucket: str | Column = DEFAULT_BUCKET) -> DataFrame:
    """Adds ``name``: the ``order`` values (as a struct) of the latest row at or
    before this one, within the key, where ``marker`` holds.  With ``marker``
    meaning "starts a run", this is a run id (gaps and islands).  ``bucket`` is a
    length of time for ``ts``, or any column that never falls along ``order``."""
    b = bucket if isinstance(bucket, Column) else bucket_of(F.col(ts), bucket)
    d = df.withColumn("_b", b).withColumn("_m", marker)
    mark = F.when(F.col("_m"), F.struct(*order))
    w = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn(name, F.max(mark).over(w))
    per_bucket = d.groupBy(*keys, "_b").agg(F.max(mark).alias("_bm"))
    carry = (per_bucket.withColumn("_carry", F.max("_bm").over(
        Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
        .select(*keys, "_b", "_carry"))
    return (d.join(carry, [*keys, "_b"], "left")
            .withColumn(name, F.coalesce(F.col(name), F.col("_carry")))
            .drop("_carry", "_b", "_m"))


def _hops(times: DataFrame, key: str, length_us: int) -> DataFrame:
    """For each distinct time ``_t`` of a key: whether no other time lies in the
    ``length_us`` before it (``_first``), and the first time more than ``length_us``
    after it, if that is less than twice as far (``_next``).

    A time farther away comes after a gap of more than ``length_us``, so it is a
    first one.  Times near a bucket's edges are copied to its neighbour as context."""
    size = max(3_600_000_000, 4 * length_us)
    own = F.floor(F.col("_t") / size)
    copies = F.array_compact(F.array(
        F.struct(own.alias("_b"), F.lit(True).alias("_own")),
        F.when(F.col("_t") >= (own + 1) * size - length_us, F.struct((own + 1).alias("_b"), F.lit(False).alias("_own"))),
        F.when(F.col("_t") <= own * size + 2 * length_us, F.struct((own - 1).alias("_b"), F.lit(False).alias("_own")))))
    # a time stands at an even place; the odd place just after its window looks for the next one
    turns = (times.select(key, "_t").distinct().select("*", F.inline(copies))
             .select("*", F.inline(F.array(F.struct((2 * F.col("_t")).alias("_at"), F.col("_t").alias("_time")),
                                           F.struct((2 * (F.col("_t") + length_us) + 1).alias("_at"), F.lit(None).cast("long").alias("_time"))))))
    by_time = Window.partitionBy(key, "_b").orderBy("_at")
    before = F.max("_time").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min("_time").over(Window.partitionBy(key, "_b").orderBy(F.col("_at").desc()).rowsBetween(Window.unboundedPreceding, 0))
    seen = turns.withColumns({"_before": before, "_after": after}).filter("_own")
    stands = F.col("_time").isNotNull()
    return (seen.groupBy(key, "_t")
            .agg(F.max(stands & (F.col("_before").isNull() | (F.col("_t") - F.col("_before") > length_us))).alias("_first"),
                 F.max(F.when(~stands & (F.col("_after") <= F.col("_t") + 2 * length_us), F.col("_after"))).alias("_next")))


def fixed_windows(df: DataFrame, key: str, order: list[str], length_seconds: int, name: str = "window_start") -> DataFrame:
    """Adds the start of each row's window.  A key's first row opens a window, which
    holds all rows up to ``length_seconds`` later, that moment included; the first row
    after it opens the next.  ``order`` starts with the row's timestamp; keys aren't null.

    Where a window opens depends on the one before.  Instead of going through a
    key's rows one by one, each time points to the first one after its window, and
    openings spread along these pointers.  The pointers double their reach in each
    round, so a chain of a thousand windows takes ten rounds."""
    length = length_seconds * 1_000_000
    timed = df.withColumn("_t", F.unix_micros(order[0]))
    hops = _hops(timed, key, length).checkpoint()
    opened = hops.filter("_first").select(key, "_t")
    jumps = hops.filter("_next is not null").select(key, "_t", "_next")
    while not jumps.isEmpty():
        opened = opened.union(opened.join(jumps, [key, "_t"]).select(key, F.col("_next").alias("_t"))).distinct().checkpoint()
        further = jumps.select(key, F.col("_t").alias("_next"), F.col("_next").alias("_last"))
        jumps = jumps.join(further, [key, "_next"]).select(key, "_t", F.col("_last").alias("_next")).checkpoint()
    marked = timed.join(opened.withColumn("_opens", F.lit(True)), [key, "_t"], "left")
    found = latest_marker(marked, [key], order, order[0], F.coalesce("_opens", F.lit(False)), "_window", f"{max(3600, 4 * length_seconds)} seconds")
    return found.withColumn(name, F.col(f"_window.{order[0]}")).select(*df.columns, name)


def totals_before(df: DataFrame, keys: list[str], order: list[str], bucket: Column, totals: dict) -> DataFrame:
    """Adds, for each name in ``totals``, an aggregate over all earlier rows of the key (null where there are none).

    ``totals`` maps a name to a pair: ``F.sum`` or ``F.max``, and a column.  ``bucket``
    never falls along ``order``, and keys aren't null."""
    d = df.withColumns({"_b": bucket, **{f"_in_{n}": c for n, (_, c) in totals.items()}})
    earlier = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_buckets = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (d.groupBy(*keys, "_b").agg(*[f(f"_in_{n}").alias(f"_all_{n}") for n, (f, _) in totals.items()])
             .select(*keys, "_b", *[f(f"_all_{n}").over(earlier_buckets).alias(f"_carry_{n}") for n, (f, _) in totals.items()]))
    within = d.select(*df.columns, "_b", *[f(f"_in_{n}").over(earlier).alias(f"_own_{n}") for n, (f, _) in totals.items()])

    def both(name: str, function) -> Column:
        own, carried = F.col(f"_own_{name}"), F.col(f"_carry_{name}")
        together = own + carried if function is F.sum else F.greatest(own, carried)
        return F.coalesce(together, own, carried).alias(name)
    return within.join(carry, [*keys, "_b"]).select(*df.columns, *[both(n, f) for n, (f, _) in totals.items()])

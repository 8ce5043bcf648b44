"""Packing by a plan made from the histogram of lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.token_matrix import Capacities
from paystream.llm.tokens import word_tokenizer
from paystream.llm.totals import running_totals
from paystream.session import new_work_dir

PIECES = "_row bigint, doc_id bigint, piece int, start bigint, length bigint, ids binary"


def plan_slots(counts: dict[int, int], window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over the number of pieces of each length (1 to ``window``).

    Returns runs (length, first rank, pieces, first sequence, offset, each): the
    pieces of that length from the first rank on fill consecutive sequences from
    their ``offset`` on, ``each`` in one.  Sequences with the same free space are
    handled together, so the plan and the time grow with the window, not with
    the number of pieces."""
    runs, groups, room, sequences = [], [], Capacities(window), 0

    def keep(first: int, count: int, free: int) -> None:
        if count and free:
            room.add(free, len(groups))
            groups.append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free, group = room.take(length) or (window, None)
            each = free // length
            if group is None:
                first, count = sequences, -(-left // each)
                sequences += count
            else:
                first, count = groups[group]
            taken = min(left, each * count)
            full, rest = divmod(taken, each)
            runs.append((length, rank, taken, first, window - free, each))
            keep(first, full, free - each * length)
            keep(first + full, rest > 0, free - rest * length)
            keep(first + full + (rest > 0), count - full - (rest > 0), free)
            rank, left = rank + taken, left - taken
    return runs


def best_fit_slots(pieces: DataFrame, window: int, key: str = "_row", length: str = "length") -> DataFrame:
    """Give each piece (unique ``key``, ``length`` from 1 to ``window``) a sequence and an offset in it.

    Returns ``key``, ``sequence_id`` (from 0 without gaps) and ``offset``.  Only
    the number of pieces of each length reaches the driver.  Pieces are ranked within
    their length and take the slots planned for that rank, so it doesn't matter how
    many have the same length."""
    rows = pieces.select(F.col(key), F.col(length).cast("bigint").alias("length"))
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}  # at most one row for each length
    runs = np.array(sorted(plan_slots(counts, window)), np.int64).reshape(-1, 6)
    base = np.zeros(window + 1, np.int64)
    for size, count in counts.items():
        base[size] = count
    base = np.cumsum(base) - base  # pieces that are shorter
    begins = base[runs[:, 0]] + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ranks = batch.column("length").to_numpy(), batch.column("position").to_numpy()
            run = runs[np.searchsorted(begins, base[sizes] + ranks, "right") - 1]
            after, place_in = np.divmod(ranks - run[:, 1], run[:, 5])
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(run[:, 3] + after), pa.array(run[:, 4] + place_in * sizes)],
                                             [key, "sequence_id", "offset"])

    ranked = running_totals(rows, "length", [key], ("length",)).select(key, "length", "position")
    return ranked.mapInArrow(place, f"{key} {pieces.schema[key].dataType.simpleString()}, sequence_id bigint, offset bigint")


def pack_planned(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all texts into as few sequences of at most ``window`` ids as best-fit decreasing finds.

    Returns one row a piece: ``doc_id``, ``piece`` (from 0), ``start`` (its
    document's ids before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``sequence_id`` and ``offset`` in the sequence.  Only texts longer than
    a window are cut, into whole windows and a rest.  Every text ends with
    ``end_id``; a null or empty one has that id only.  Repeated rows are packed as
    often as they occur, and an empty table gives an empty one.

    The ids are written to the shared folder once and shuffled once, to join their slots."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, bounds = encoder.encode(batch.column("text"))
            rows: list[tuple] = []
            for name, first, last in zip(batch.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                whole = np.append(ids[first:last], end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(whole), window)):
                    part = whole[start:start + window]
                    rows.append((row, name, piece, start, len(part), part.tobytes()))
                    row += 1
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            if rows:
                yield from pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                    [f.split()[0] for f in PIECES.split(", ")]).to_batches(2000)

    spark = docs.sparkSession
    written = new_work_dir(spark, "token-pieces")
    docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(encode, PIECES).write.parquet(written)
    pieces = spark.read.schema(PIECES).parquet(written)
    return pieces.join(best_fit_slots(pieces, window), "_row").drop("_row")

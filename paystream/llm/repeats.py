"""Removing passages that occur more than once, byte by byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.textbatches import Polynomial, groups, text_bytes

RUNS = ["mark", "body", "start", "size", "again"]
#: Strings that are ruled out together when runs differ.
PIECE = 16


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def find_runs(data: np.ndarray, bounds: np.ndarray, length: int, polynomial: Polynomial) -> tuple[np.ndarray, ...]:
    """Cut each row's strings of ``length`` bytes into runs by their mark, the smallest hash of half as many bytes in them.

    Where a string lies doesn't change its mark, so passages that occur twice are cut alike.  Returns row, mark, hash of
    all bytes of the run, start in the row, number of strings, and whether the marked bytes occur in the run more than once."""
    half = length // 2
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64, bool))
    sums = polynomial.prefixes(data)
    hashes = polynomial.windows(sums, half)
    marks = sliding_min(hashes, length - half + 1)
    new = np.ones(len(marks), bool)
    new[1:] = marks[1:] != marks[:-1]
    new[bounds[:-1][bounds[:-1] < len(marks)]] = True
    starts = np.flatnonzero(new)
    rows = np.searchsorted(bounds, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(marks)), bounds[rows + 1] - length + 1)
    inside = ends > starts
    starts, ends, rows = starts[inside], ends[inside], rows[inside]
    # equal strings in one run hold its mark at two places; the last string's hashes go on past the run's end
    places = np.cumsum(np.append(0, hashes[:len(marks)] == marks))
    times, own = places[ends] - places[starts], marks[starts]
    for step in range(length - half):
        times += hashes[ends + step] == own
    again = times > 1
    return rows, own, polynomial.stretches(sums, starts, ends + length - 1), starts - bounds[rows], ends - starts, again


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """The runs of every text, with its hash."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        polynomial = Polynomial()
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            names = batch.column("text_hash").to_numpy()
            for first, last in groups(bounds):
                rows, mark, body, start, size, again = find_runs(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first], length, polynomial)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (names[first + rows], mark.view(np.int64), body.view(np.int64), start.astype(np.int32), size.astype(np.int32), again)],
                    ["text_hash", *RUNS])

    return docs.select("text_hash", "text").mapInArrow(cut, "text_hash bigint, mark bigint, body bigint, start int, size int, again boolean")


def find_pieces(data: np.ndarray, bounds: np.ndarray, length: int, polynomial: Polynomial) -> tuple[np.ndarray, ...]:
    """Cut runs into pieces of up to ``PIECE`` strings by their distance from the run's mark.

    Each row of the data holds one run.  The distance is a property of the string, so equal strings lie in equal places of their
    pieces, and have the piece's core in common: the bytes that any string at these distances holds.  Returns row, hash of
    the core, hash of all bytes of the piece, start in the row and number of strings."""
    half = length // 2
    sums = polynomial.prefixes(data)
    hashes = polynomial.windows(sums, half)
    marks = sliding_min(hashes, length - half + 1)[bounds[:-1]]
    of_row = np.repeat(np.arange(len(marks)), np.diff(bounds))
    at = np.arange(len(hashes))
    mark_from = np.minimum.accumulate(np.where(hashes == marks[of_row[:len(hashes)]], at, len(data))[::-1])[::-1]
    strings = np.flatnonzero(np.arange(len(data)) <= bounds[1:][of_row] - length)
    rows, place = of_row[strings], mark_from[strings]
    last = place - (place - strings) // PIECE * PIECE
    first = np.flatnonzero(np.append(True, (last[1:] != last[:-1]) | (place[1:] != place[:-1]) | (rows[1:] != rows[:-1])))
    cores = polynomial.stretches(sums, last[first], last[first] - PIECE + 1 + length)
    sizes = np.diff(np.append(first, len(strings)))
    bodies = polynomial.stretches(sums, strings[first], strings[first] + sizes + length - 1)
    return rows[first], cores, bodies, strings[first] - bounds[rows[first]], sizes


def _places_in_runs(texts: DataFrame, length: int) -> DataFrame:
    """Where strings start that are repeated although their run as a whole isn't: ``text_hash``, ``start`` and how many from there on.

    The bytes of open runs are cut out of the texts once.  Pieces that occur twice are decided as a whole, and those whose
    core occurs nowhere else are ruled out.  Of pieces that share their core with a different one, the strings are compared one by one."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content, own in zip(batch.column("text_hash").to_pylist(), batch.column("text"), batch.column("runs").to_pylist(), strict=True):
                runs = [r for r in own if r["open"]]
                if runs:
                    data = content.as_buffer()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(runs)), pa.array([r["start"] for r in runs], pa.int32()), pa.array([r["decided"] for r in runs]),
                         pa.array([data[r["start"]:r["start"] + r["size"] + length - 1].to_pybytes() for r in runs], pa.binary())],
                        ["text_hash", "run", "decided", "bytes"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        polynomial = Polynomial()
        for batch in batches:
            data, bounds = text_bytes(batch.column("bytes"))
            names, runs = batch.column("text_hash").to_numpy(), batch.column("run").to_numpy()
            for first, last in groups(bounds):
                rows, cores, bodies, starts, sizes = find_pieces(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first], length, polynomial)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (cores.view(np.int64), bodies.view(np.int64), names[first + rows], runs[first + rows], starts.astype(np.int32), sizes.astype(np.int32))],
                    ["core", "body", "text_hash", "run", "start", "size"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        polynomial = Polynomial()
        for batch in batches:
            data, bounds = text_bytes(batch.column("bytes"))
            own = batch.column("pieces")
            parts = own.flatten()
            row = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
            starts, sizes = parts.field("start").to_numpy(), parts.field("size").to_numpy().astype(np.int64)
            settled = parts.field("decided").to_numpy(zero_copy_only=False)
            names, runs, decided = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("text_hash", "run", "decided"))
            edges = np.searchsorted(row, np.arange(len(own) + 1))
            for first, last in groups(bounds):
                some = slice(edges[first], edges[last])
                within = np.arange(sizes[some].sum()) - np.repeat(np.cumsum(sizes[some]) - sizes[some], sizes[some])
                of_row, offset = np.repeat(row[some], sizes[some]), np.repeat(starts[some], sizes[some]) + within
                at = bounds[of_row] - bounds[first] + offset
                sums = polynomial.prefixes(data[bounds[first]:bounds[last]])
                head, whole = (polynomial.stretches(sums, at, at + n).view(np.int64) for n in (length // 2, length))
                known = decided[of_row] | np.repeat(settled[some], sizes[some])
                place = np.where(known, -1, runs[of_row] + offset).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (head, whole, names[of_row], place)], ["head", "string", "text_hash", "start"])

    opened = (texts.select("text_hash", "text", "runs").mapInArrow(cut, "text_hash bigint, run int, decided boolean, bytes binary")
              .repartition("text_hash", "run"))
    # all columns are read here too, so that both uses share one shuffle
    cut_up = opened.mapInArrow(pieces, "core bigint, body bigint, text_hash bigint, run int, start int, size int")
    kinds = cut_up.groupBy("core", "body").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("text_hash", "run", "start")).alias("one"))
    mixed = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("bodies")).filter("bodies > 1").select("core", F.lit(True).alias("mixed"))
    known = (kinds.join(mixed, "core", "left").select("core", "body", (F.col("times") > 1).alias("decided"), F.when(F.col("mixed"), F.col("one")).alias("one"))
             .filter("decided or one is not null"))
    found = (cut_up.join(known, ["core", "body"])
             .withColumn("open", F.coalesce(F.col("one") == F.struct("text_hash", "run", "start"), F.lit(False)))
             .filter("decided or open").select("text_hash", "run", "start", "size", "decided", "open"))
    close = found.filter("open").groupBy("text_hash", "run").agg(F.collect_list(F.struct("start", "size", "decided")).alias("pieces"))
    single = (opened.join(close, ["text_hash", "run"]).select("text_hash", "run", "decided", "bytes", "pieces")
              .mapInArrow(strings, "head bigint, string bigint, text_hash bigint, start int"))
    twice = single.groupBy("head", "string").agg(F.count(F.lit(1)).alias("times")).filter("times > 1").select("head", "string")
    return (single.filter("start >= 0").join(twice, ["head", "string"]).select("text_hash", "start", F.lit(1).alias("size"))
            .unionByName(found.filter("decided").select("text_hash", (F.col("run") + F.col("start")).alias("start"), "size")))


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans joined."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def repeated_spans(docs: DataFrame, length: int = 200, text: str = "text", whole_characters: bool = False) -> DataFrame:
    """For each distinct text with repeated strings of ``length`` bytes: the text, the removed spans and what is left.

    Returns ``text_hash`` (xxhash64 of the text), ``starts`` and ``ends`` of the
    maximal spans in bytes, and ``kept``, the remaining bytes.  A byte goes if any string of
    ``length`` bytes over it also starts elsewhere in the table, in the same text
    or another; copies of a text count as elsewhere.  Texts without such strings,
    and null or empty ones, have no row.  With ``whole_characters``, a character that loses some of its bytes goes as a whole.

    Strings are equal when two 64-bit hashes are: that of all bytes, and that of a
    part.  Runs of strings that occur as a whole more than once are decided with one
    row for each run.  Only runs that share their mark with a different one, as at
    the ends of a repeated passage, are cut into pieces, and only pieces that have
    their core in common with another are decided string by string."""
    rows = docs.select(F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")).filter(F.octet_length("text") >= length)
    runs = _runs(rows, length)
    marks = (runs.groupBy("mark").agg(F.count(F.lit(1)).alias("total"), F.max("again").alias("again"))
             .filter("total > 1 or again").select("mark", "again").checkpoint())
    shared = runs.drop("again").join(marks, "mark").checkpoint()
    kinds = shared.groupBy("mark", "body").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("text_hash", "start")).alias("one"), F.max("again").alias("again"))
    mixed = kinds.groupBy("mark").agg(F.count(F.lit(1)).alias("bodies")).filter("bodies > 1").withColumn("mixed", F.lit(True)).drop("bodies")
    # decided: all strings of the run are repeated.  one: the run whose strings are compared one by one.
    known = (kinds.join(mixed, "mark", "left")
             .select("mark", "body", (F.col("times") > 1).alias("decided"), F.when(F.col("mixed") | F.col("again"), F.col("one")).alias("one"))
             .filter("decided or one is not null").checkpoint())
    found = (shared.select("text_hash", "mark", "body", "start", "size").join(known, ["mark", "body"])
             .withColumn("open", F.coalesce(F.col("one") == F.struct("text_hash", "start"), F.lit(False)))
             .filter("decided or open").select("text_hash", "start", "size", "decided", "open"))
    spans = found.groupBy("text_hash").agg(F.sort_array(F.collect_set(F.struct("start", "size", "decided", "open"))).alias("runs")).checkpoint()
    texts = rows.groupBy("text_hash").agg(F.first("text").alias("text")).join(spans, "text_hash")
    places = _places_in_runs(texts, length).groupBy("text_hash").agg(F.collect_list(F.struct("start", "size")).alias("places"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for name, content, own, more in zip(batch.column("text_hash").to_pylist(), batch.column("text"), batch.column("runs").to_pylist(),
                                                batch.column("places").to_pylist(), strict=True):
                data = np.frombuffer(content.as_buffer(), np.uint8)
                whole = [(r["start"], r["start"] + r["size"] + length - 1) for r in own if r["decided"]] + [(p["start"], p["start"] + p["size"] + length - 1) for p in more or ()]
                if whole:
                    starts, ends = np.array(whole, np.int64).T
                    if whole_characters:  # at most three bytes continue a character
                        inside = np.append(data & 0xC0 == 0x80, False)
                        for _ in range(3):
                            starts, ends = starts - inside[starts], ends + inside[ends]
                    starts, ends = merged(starts, ends)
                    change = np.zeros(len(data) + 1, np.int8)
                    change[starts] += 1
                    change[ends] -= 1
                    out.append((name, starts, ends, data[np.cumsum(change[:-1]) == 0].tobytes()))
            if out:
                kinds_ = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*out, strict=True), kinds_, strict=True)], ["text_hash", "starts", "ends", "kept"])

    return (texts.join(places, "text_hash", "left").select("text_hash", "text", "runs", "places")
            .mapInArrow(remove, "text_hash bigint, starts array<bigint>, ends array<bigint>, kept binary"))


def without_repeats(docs: DataFrame, length: int = 200, text: str = "text") -> DataFrame:
    """All rows and columns, with repeated strings removed from the texts.

    Characters that lose some of their bytes go as a whole; texts without repeated strings, null and empty ones stay as
    they are, and an empty table stays empty.  All copies of a repeated row are kept, each with what is left of its text."""
    kept = repeated_spans(docs, length, text, whole_characters=True).select("text_hash", F.col("kept").cast("string").alias("kept"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(text).alias("text_hash")).join(kept, "text_hash", "left")
    return rows.select(*(F.coalesce("kept", F.col("row")[c]).alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))

"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components are stored as floor(SCALE * x), between -LIMIT and LIMIT, so that all sums below stay exact.
SCALE, LIMIT = 1024, 1 << 24
#: Vectors sorted together.
CHUNK_ROWS = 1 << 14
#: Sorting looks at this many axes, with 4 bits each.
AXES = 16


def hilbert_keys(points: np.ndarray, bits: int = 4) -> np.ndarray:
    """Each point's place on a Hilbert curve through the points' own bounding box.

    With more than AXES components, sums of neighbouring ones stand for them."""
    if points.shape[1] > AXES:
        points = np.add.reduceat(points, np.arange(0, points.shape[1], -(-points.shape[1] // AXES)), axis=1)
    low, spread = points.min(0), np.maximum(np.ptp(points, axis=0), 1)
    axes = list((((points - low) * ((1 << bits) - 1)) // spread).astype(np.uint64).T)
    for bit in range(bits - 1, 0, -1):  # undo the turns and reflections of each level
        here, below = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for i, axis in enumerate(axes):
            far = (axis & here) > 0
            swap = np.where(far, np.uint64(0), (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(far, below, swap)
            axes[i] = axes[i] ^ swap if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros(len(points), np.uint64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> np.uint64(bit)) & np.uint64(1) > 0, np.uint64((1 << bit) - 1), np.uint64(0))
    keys = np.zeros(len(points), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << np.uint64(1)) | (((axis ^ flip) >> np.uint64(bit)) & np.uint64(1))
    return keys


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which entries can be nearest to some point of each box; lower numbers win ties.

    Each entry is set against the one that is nearest to the box's middle: it
    stays if some corner of the box is at least as near to it."""
    norms = (entries ** 2).sum(1)
    nearest = (norms - (low + high) @ entries.T).argmin(1)
    step = entries[None] - entries[nearest][:, None]
    lead = 2 * (np.maximum(step, 0) * high[:, None] + np.minimum(step, 0) * low[:, None]).sum(2) + norms[nearest][:, None] - norms
    return (lead > 0) | ((lead == 0) & (np.arange(len(entries)) <= nearest[:, None]))


def nearest_entries(points: np.ndarray, low: np.ndarray, high: np.ndarray, entries: np.ndarray, block: int) -> np.ndarray:
    """The nearest entry of every point, block by block.  Exact: whole numbers below 2**53 lose nothing as doubles."""
    found = np.empty(len(points), np.int64)
    largest = int(max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)))
    kind = np.float64 if 4 * points.shape[1] * largest ** 2 < 1 << 53 else np.int64
    points, twice, norms = points.astype(kind), 2 * entries.T.astype(kind), (entries ** 2).sum(1).astype(kind)
    for at, listed in enumerate(shortlists(low, high, entries)):
        some, rows = np.flatnonzero(listed), slice(at * block, (at + 1) * block)
        found[rows] = some[0] if len(some) == 1 else some[(norms[some] - points[rows] @ twice[:, some]).argmin(1)]
    return found


def _chunk(points: np.ndarray, parts: int, block: int) -> dict[str, list[bytes]]:
    """Flat blocks of each part: the sorted points, their places before sorting, and the blocks' least, largest and summed components."""
    columns: dict[str, list[bytes]] = {"places": [], "points": [], "boxes": []}
    for part in np.split(points, parts, axis=1):
        places = np.argsort(hilbert_keys(part), kind="stable") if part.shape[1] else np.arange(len(part))
        part, starts = part[places], np.arange(0, len(part), block)
        boxes = np.stack([f.reduceat(part, starts, axis=0) for f in (np.minimum, np.maximum, np.add)])
        columns["places"].append(places.astype(np.int32).tobytes())
        columns["points"].append(part.astype(np.int16 if np.abs(part).max(initial=0) < 1 << 15 else np.int32).tobytes())
        columns["boxes"].append(boxes.tobytes())
    return columns


def _parts(chunk: dict, rows: int, codebooks: np.ndarray, block: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Each part's places, points, block sums and nearest entries."""
    width = codebooks.shape[2]
    for places, points, boxes, entries in zip(chunk["places"], chunk["points"], chunk["boxes"], codebooks, strict=True):
        kind = np.int16 if len(points) == 2 * rows * width else np.int32
        points = np.frombuffer(points, kind).reshape(rows, width).astype(np.int64)
        low, high, sums = np.frombuffer(boxes, np.int64).reshape(3, -1, width)
        yield np.frombuffer(places, np.int32), points, sums, nearest_entries(points, low, high, entries, block)


def vector_codes(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, block: int = 128, vec_id: str = "vec_id",
                 embedding: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Code each vector as the numbers of its parts' nearest codebook entries.

    Returns the rows that have a code, with all their columns in the struct
    ``row``, and ``codes`` (one number a part) and ``error`` (squared distance
    from the coded vector, in units of 1/SCALE squared); and the codebooks, as
    an array by part, entry and component.

    Components become whole numbers, floor(1024 * x); beyond +-16384 they are cut
    to that.  The codebooks start from the vectors with the smallest ids and are
    improved ``rounds`` times: every part joins its nearest entry (ties: the lower
    number), and each entry moves to the mean of its parts, rounded down.  Entries
    without parts stay.

    Left out are null vectors, those shorter than ``parts``, those with null or
    non-finite components, and those whose length differs from that of the smallest id.  Components left over
    when the length is cut into equal parts are ignored.  Repeated rows each get
    their code.  With fewer rows than ``entries`` the codebooks are shorter, and
    an empty table gives an empty table and codebooks without entries.

    Vectors are never shuffled.  Tasks sort them along a Hilbert curve in chunks and
    write them once, in blocks of ``block`` with a bounding box; each round compares a block's
    vectors only with the entries that its box allows, and passes one sum for each
    entry and task through a shuffle.  Only codebooks reach the driver."""
    x = F.col(embedding)
    sound = (F.size(x) >= parts) & F.forall(x, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    kept = rows.filter(sound).select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.col(vec_id).alias("vec_id"), x.alias("x"))

    def firsts(frame: DataFrame) -> list:
        return [r["x"] for r in frame.orderBy("vec_id", "x").select("x").limit(entries).collect()]

    first = firsts(kept)
    length = len(first[0]) if first else 0
    kept = kept.filter(F.size("x") == length)
    if any(len(v) != length for v in first):
        first = firsts(kept)
    width = length // parts

    def whole(values: np.ndarray, count: int) -> np.ndarray:
        scaled = np.clip(np.floor(values.astype(np.float64) * SCALE), -LIMIT, LIMIT)
        return scaled.reshape(count, length)[:, :width * parts].astype(np.int64)

    codebooks = np.stack(np.split(whole(np.array(first), len(first)), parts, axis=1))
    row_type = kept.schema["row"].dataType.simpleString()

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                points = whole(part.column("x").flatten().to_numpy(zero_copy_only=False), part.num_rows)
                members = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("row"))
                yield pa.RecordBatch.from_arrays([members, *(pa.array([v], pa.list_(pa.binary())) for v in _chunk(points, parts, block).values())],
                                                 ["members", "places", "points", "boxes"])

    chunks = kept.select("row", "x").mapInArrow(
        sort, f"members array<{row_type}>, places array<binary>, points array<binary>, boxes array<binary>").checkpoint()

    def sums(codebooks: np.ndarray):
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
            for batch in batches:
                for chunk in batch.select(["places", "points", "boxes"]).to_pylist():
                    for part, (places, points, blocks, found) in enumerate(_parts(chunk, len(chunk["places"][0]) // 4, codebooks, block)):
                        counts[part] += np.bincount(found, minlength=codebooks.shape[1])
                        starts = np.arange(0, len(found), block)
                        one = np.minimum.reduceat(found, starts) == np.maximum.reduceat(found, starts)
                        np.add.at(totals[part], found[starts[one]], blocks[one])  # whole blocks by their stored sums
                        apart = np.flatnonzero(~np.repeat(one, block)[:len(found)])
                        apart = apart[np.argsort(found[apart], kind="stable")]
                        present, begins = np.unique(found[apart], return_index=True)
                        if len(present):
                            totals[part, present] += np.add.reduceat(points[apart], begins, axis=0)
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(totals[part, entry].tolist(), pa.list_(pa.int64()))],
                ["part", "entry", "count", "total"])
        return add_up

    for _ in range(rounds if first else 0):
        joined = (chunks.select("places", "points", "boxes")
                  .mapInArrow(sums(codebooks), "part bigint, entry bigint, count bigint, total array<bigint>").groupBy("part", "entry")
                  .agg(F.sum("count"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)])))
        codebooks = codebooks.copy()
        for part, entry, count, total in joined.collect():  # one row an entry
            codebooks[part, entry] = np.array(total, np.int64) // count

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, chunk in enumerate(batch.select(["places", "points", "boxes"]).to_pylist()):
                members = batch.column("members").slice(i, 1).flatten()
                codes, errors = np.empty((len(members), parts), np.int32), np.zeros(len(members), np.int64)
                for part, (places, points, _, found) in enumerate(_parts(chunk, len(members), codebooks, block)):
                    codes[places, part] = found
                    errors[places] += ((points - codebooks[part][found]) ** 2).sum(1)
                listed = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, parts), pa.int32()), pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([members, listed, pa.array(errors)], ["row", "codes", "error"])

    return chunks.mapInArrow(code, f"row {row_type}, codes array<int>, error bigint"), codebooks

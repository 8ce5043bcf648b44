"""Near-duplicate vectors, found by hashing to lattice points."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.components import connected_components
from paystream.llm.textbatches import mix

#: Lattice points nearest to the origin: (+-1, +-1, 0, ...) in any places, and (+-1/2, ...) with an even number of minus signs.
STEPS = np.array([[dict(zip(at, signs, strict=True)).get(i, 0) for i in range(8)]
                  for at in combinations(range(8), 2) for signs in product((1, -1), repeat=2)]
                 + [s for s in product((0.5, -0.5), repeat=8) if np.prod(s) > 0])


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest points with integer coordinates of even sum."""
    point = np.rint(x)
    off = x - point
    odd = np.flatnonzero(point.sum(1) % 2)
    worst = np.abs(off[odd]).argmax(1)
    point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return point


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest points of the E8 lattice, which is the even one and its copy moved by (1/2, ...)."""
    one, two = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    return np.where((((x - one) ** 2).sum(1) < ((x - two) ** 2).sum(1))[:, None], one, two)


def two_cells(x: np.ndarray) -> np.ndarray:
    """Codes of the cell of each 8-dimensional point and of the neighbouring cell that is nearest."""
    home = nearest_e8(x)
    beside = home + STEPS[((x - home) @ STEPS.T - (STEPS ** 2).sum(1) / 2).argmax(1)]
    codes = []
    for points in (home, beside):
        code = np.zeros(len(x), np.uint64)
        for value in np.rint(2 * points).astype(np.int64).T:
            code = mix(code + value.astype(np.uint64) + np.uint64(1))
        codes.append(code)
    return np.stack(codes, 1)


def lattice_cells(vectors: np.ndarray, tables: int, cell: float) -> np.ndarray:
    """For each unit vector and table, the four cells it is filed under, as 64-bit codes.

    A table projects vectors to 16 random dimensions and takes the lattice cells
    of both halves, and their nearest neighbours."""
    dims, found = vectors.shape[1], []
    for table in range(tables):
        plane = np.linalg.qr(np.random.default_rng((dims, table)).normal(size=(max(dims, 16), 16)))[0][:dims]
        x = vectors @ plane * (np.sqrt(dims / 8) / cell)
        one, two = two_cells(x[:, :8]), two_cells(x[:, 8:])
        found.append(mix(one[:, :, None] + mix(two + np.uint64(table * 1000 + dims))[:, None, :]).reshape(-1, 4))
    return np.concatenate(found, 1).view(np.int64)


def _first_shared(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The smallest cell that both vectors of a pair are filed under."""
    least = np.full(len(one), np.iinfo(np.int64).max)
    for table in range(0, one.shape[1], 4):
        for i, j in product(range(table, table + 4), repeat=2):
            least = np.where(one[:, i] == two[:, j], np.minimum(least, one[:, i]), least)
    return least


def _links_in(cell: int, crossing: bool, side: np.ndarray, x: np.ndarray, cells: np.ndarray, copies: np.ndarray,
              least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector of a cell's block that belong to this cell, and the block's components."""
    alike = np.triu(x @ x.T >= least, 1)
    if crossing:
        alike &= side[:, None] != side[None]
    a, b = np.nonzero(alike)
    links, root = np.zeros(len(x), np.int64), np.arange(len(x))
    for at in range(0, len(a), 1 << 16):
        p, q = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
        here = _first_shared(cells[p], cells[q]) == cell
        np.add.at(links, p[here], copies[q[here]])
        np.add.at(links, q[here], copies[p[here]])
    while len(a):
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        np.minimum.at(lower, b, root[a])
        lower = lower[lower]
        if np.array_equal(lower, root):
            break
        root = lower
    return links, root


def near_vectors(rows: DataFrame, cosine: float = 0.98, tables: int = 4, cell: float = 0.7, block: int = 1024,
                 vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``.

    Returns for each row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (whether that is its own id).  A null vector or label, a zero
    vector, and one with null or non-finite components link with nothing.  Rows
    with equal vectors and labels are linked and compared once for all.

    Candidates share a cell in one of the ``tables``; each candidate's cosine
    is then computed in double precision.  With the defaults, a pair with a cosine
    of just 0.98 is missed about once in 1,500 pairs, and closer pairs less often.
    A cell with more than ``block`` vectors is compared in pairs of blocks, so no
    task holds more than two blocks, and pairs are counted, not written."""
    vectors = rows.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(embedding).cast("array<double>").alias("x"), F.col(label).cast("string").alias("label"))
    vectors = vectors.withColumn("key", F.when(F.col("x").isNotNull() & F.col("label").isNotNull(), F.xxhash64("label", F.size("x"), "x")))
    classes = (vectors.filter("key is not null").groupBy("key", "label", "x")
               .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("x")])
            salt = batch.column("salt").to_numpy().view(np.uint64)
            for dims in np.unique(sizes[sizes > 0]):
                at = np.flatnonzero(sizes == dims)
                x = np.array(batch.column("x").take(pa.array(at)).to_pylist(), np.float64).reshape(-1, dims)
                largest = np.abs(x).max(1, keepdims=True)
                good = np.isfinite(largest[:, 0]) & (largest[:, 0] > 0)
                at, x = at[good], x[good] / largest[good]
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                found = mix(lattice_cells(x, tables, cell).view(np.uint64) + salt[at][:, None]).view(np.int64)
                taken = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [*(taken.column(c) for c in ("key", "copies", "first_id")), pa.array(list(x), pa.list_(pa.float64())), pa.array(list(found), pa.list_(pa.int64()))],
                    ["key", "copies", "first_id", "x", "cells"])

    filed = (classes.withColumn("salt", F.xxhash64("label")).select("key", "copies", "first_id", "x", "salt")
             .mapInArrow(file, "key bigint, copies bigint, first_id bigint, x array<double>, cells array<bigint>").checkpoint())
    places = filed.select("key", F.explode(F.array_distinct("cells")).alias("cell"))
    shared = places.groupBy("cell").count().filter("count > 1").withColumn("blocks", F.ceil(F.col("count") / block)).drop("count")
    blocks = (places.join(shared, "cell").withColumn("own", F.pmod("key", "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("key", "cell", "own", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = (blocks.join(filed.drop("first_id"), "key").repartition(n, "cell", "one", "two")
               .sortWithinPartitions("cell", "one", "two", "key"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def links(table: pa.Table, whole: bool) -> tuple[pa.RecordBatch | None, pa.Table]:
            columns = {c: table.column(c).to_numpy() for c in ("cell", "one", "two", "own", "copies", "key")}
            change = np.zeros(len(table), bool)
            for c in ("cell", "one", "two"):
                change[1:] |= columns[c][1:] != columns[c][:-1]
            starts = np.concatenate([[0], np.flatnonzero(change), *([[len(table)]] if whole else [])])
            found = []
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                x = np.stack(table.column("x").slice(a, b - a).to_numpy())
                cells = np.stack(table.column("cells").slice(a, b - a).to_numpy())
                own, key = columns["own"][a:b], columns["key"][a:b]
                count, root = _links_in(columns["cell"][a], columns["one"][a] != columns["two"][a], own, x, cells, columns["copies"][a:b], cosine)
                some = np.flatnonzero((count > 0) | (root != np.arange(len(root))))
                if len(some):
                    found.append((key[some], key[root[some]], count[some]))
            done = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
            return (pa.RecordBatch.from_arrays(done, ["key", "root", "links"]) if done else None), table.slice(starts[-1])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            out, held = links(pa.concat_tables([held, table]) if held else table, False)
            if out:
                yield out
        if held:
            out, held = links(held, True)
            if out:
                yield out

    linked = members.mapInArrow(compare, "key bigint, root bigint, links bigint").checkpoint()
    counts = linked.groupBy("key").agg(F.sum("links").alias("links"))
    groups = connected_components(linked.filter("key <> root"), "key", "root").withColumnRenamed("v", "key")
    firsts = filed.select("key", "copies", "first_id").join(groups, "key", "left").withColumn("label", F.coalesce("label", "key"))
    lowest = firsts.groupBy("label").agg(F.min("first_id").alias("component_id"))
    known = (firsts.join(lowest, "label").join(counts, "key", "left")
             .select("key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).checkpoint())
    return (vectors.select("vec_id", "key").join(known, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))

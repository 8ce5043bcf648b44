"""Vector codes against a plain computation of the same rounds.  All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from paystream.llm.vector_codes import hilbert_keys, shortlists, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, row string"


def plainly(vectors, entries, rounds, parts=4):
    """Codes, errors and codebooks by comparing each part with every entry.  ``vectors`` are sorted by id."""
    points = [[math.floor(1024 * c) for c in v] for v in vectors]
    width = len(points[0]) // parts
    cut = [[p[i * width:(i + 1) * width] for p in points] for i in range(parts)]
    books = [part[:entries] for part in cut]

    def nearest(part, book):
        far = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        for i in range(parts):
            found = [nearest(p, books[i])[0] for p in cut[i]]
            books[i] = [[sum(c) // found.count(e) for c in zip(*(p for p, f in zip(cut[i], found) if f == e))] if e in found else entry
                        for e, entry in enumerate(books[i])]
    last = [[nearest(p, books[i]) for p in cut[i]] for i in range(parts)]
    return [([c for c, _ in v], sum(e for _, e in v)) for v in zip(*last)], books


@pytest.mark.parametrize("scale", [0.2, 3000.0])
def test_codes_match_plain_rounds(spark, scale):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(6, 8)) * scale
    x = np.concatenate([middles[rng.integers(0, 6, 150)] + rng.normal(size=(150, 8)) * scale / 50, np.zeros((40, 8))]).astype(np.float32)
    x[100:130] = x[3]  # repeated vectors
    rows = [(i * 3, v.tolist(), "own") for i, v in enumerate(x)] + [(9, x[3].tolist(), "repeated id")]
    rows.sort(key=lambda r: (r[0], r[1]))
    odd = [(-1, None, "a"), (-2, [math.nan] * 8, "b"), (-3, [math.inf] + [0.0] * 7, "c"), (-4, [None] + [0.0] * 7, "d"), (-5, [], "e"), (700, [1.0] * 4, "f")]
    frame = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    found, books = vector_codes(frame, entries=12, rounds=3, block=8)
    expected, plain = plainly([r[1] for r in rows], 12, 3)
    assert books.tolist() == plain
    assert found.columns == ["row", "codes", "error"] and found.select("row.*").columns == frame.columns
    assert sorted((r["row"]["vec_id"], r["codes"], r["error"]) for r in found.collect()) == sorted((r[0], *e) for r, e in zip(rows, expected))


def test_shortlists_hold_every_nearest_entry():
    rng = np.random.default_rng(4)
    entries = rng.integers(-40, 40, (50, 3))
    entries[7] = entries[20]
    points = (rng.integers(-40, 40, (60, 1, 3)) + rng.integers(0, 6, (60, 20, 3)))
    listed = shortlists(points.min(1), points.max(1), entries)
    nearest = ((points[:, :, None] - entries) ** 2).sum(3).argmin(2)
    assert all(listed[box, nearest[box]].all() for box in range(60)) and listed.mean() < 0.3


def test_curve_visits_neighbours_in_turn():
    grid = np.stack(np.meshgrid(*[np.arange(16)] * 3), -1).reshape(-1, 3)
    along = grid[np.argsort(hilbert_keys(grid))]
    assert (np.abs(np.diff(along, axis=0)).sum(1) == 1).all()


def test_few_and_no_vectors(spark):
    one, books = vector_codes(spark.createDataFrame([(5, [0.5] * 9, "x")], SCHEMA))
    assert [(r["codes"], r["error"]) for r in one.collect()] == [([0, 0, 0, 0], 0)] and books.shape == (4, 1, 2)
    none, books = vector_codes(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0 and books.size == 0

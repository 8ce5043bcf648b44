"""Token ids packed into fixed windows, as rows of a binary matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from paystream.llm.tokens import word_tokenizer

SCHEMA = ("sequence_id bigint, n_tokens int, ids binary, doc_ids array<bigint>, doc_starts array<bigint>, "
          "cu_seqlens array<int>, position_resets array<int>")


class Capacities:
    """Open windows by free space, in a segment tree over all free spaces from 0 to the window's length."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: dict[int, list[int]] = {}

    def add(self, free: int, window: int) -> None:
        self.open.setdefault(free, []).append(window)
        self._change(free, 1)

    def _change(self, free: int, by: int) -> None:
        node = free + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (free space, window) of the fullest window with room for ``length``."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: what follows lies beside its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._change(free, -1)
        return free, self.open[free].pop()


def best_fit_decreasing(lengths: np.ndarray, window: int) -> list[list[int]]:
    """Pieces of at most ``window`` packed into few windows: each, longest first, goes where it leaves least room."""
    windows: list[list[int]] = []
    room = Capacities(window)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        free, at = room.take(length) or (window, len(windows))
        if at == len(windows):
            windows.append([])
        windows[at].append(piece)
        room.add(free - length, at)
    return windows


def pack_token_matrix(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 2, pad_id: int = 0,
                      group_tokens: int = 4 << 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of all texts, packed into windows, with one row for each window.

    ``ids`` holds ``window`` little-endian ids (of 2 bytes if the vocabulary
    allows, else 4), padded with ``pad_id``: the rows' binary values in turn are
    the id matrix.  Segment i has document ``doc_ids[i]``'s ids from
    ``doc_starts[i]`` on and lies between ``cu_seqlens[i]`` and
    ``cu_seqlens[i + 1]``; position ids start again from 0 at each of
    ``position_resets`` (the segments' starts and that of the padding).

    Every text ends with ``end_id``, so a null or empty text has that id only.
    Texts longer than a window are split into whole windows and a rest, and lose
    nothing.  Tasks pack about ``group_tokens`` ids at a time, so nothing is
    shuffled and memory is bounded.  Ids of sequences are unique, not gapless."""
    size = window

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        number = TaskContext.get().partitionId() << 33
        pieces: list[tuple[int | None, int, np.ndarray]] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows: dict[str, list] = {f.split()[0]: [] for f in SCHEMA.split(", ")}
            for members in best_fit_decreasing(np.array([len(p[2]) for p in pieces], np.int64), size):
                chosen = [pieces[m] for m in members]
                ends = np.cumsum([0, *(len(p[2]) for p in chosen)], dtype=np.int32)
                ids = np.full(size, pad_id, encoder.dtype)
                ids[:ends[-1]] = np.concatenate([p[2] for p in chosen])
                for name, value in zip(rows, (number, int(ends[-1]), ids.tobytes(), [p[0] for p in chosen], [p[1] for p in chosen],
                                              ends, ends if ends[-1] < size else ends[:-1]), strict=True):
                    rows[name].append(value)
                number += 1
            kinds = (pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()))
            yield from pa.table([pa.array(v, k) for v, k in zip(rows.values(), kinds, strict=True)], list(rows)).to_batches(1000)

        for batch in batches:
            ids, bounds = encoder.encode(batch.column("text"))
            for name, first, last in zip(batch.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                whole = np.append(ids[first:last], encoder.dtype.type(end_id))
                pieces += [(name, at, whole[at:at + size]) for at in range(0, len(whole), size)]
                held += len(whole)
            if held >= group_tokens:
                yield from packed()
                pieces, held = [], 0
        if pieces:
            yield from packed()

    return docs.selectExpr(f"cast(`{doc_id}` as bigint) doc_id", f"`{text}` text").mapInArrow(pack, SCHEMA)

"""Training sequences of related documents, found with a sharded BM25 index."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.tokens import word_tokenizer

K1, B = 1.2, 0.75


class Shard:
    """An inverted index of token ids over some documents, with BM25 weights from corpus-wide frequencies.

    Terms that an eighth of the documents hold or more have a row of weights for all
    documents instead of postings, as rows add up faster."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, rarity: np.ndarray, mean_length: float) -> None:
        lengths = np.diff(bounds)
        self.documents = len(lengths)
        cells = ids.astype(np.int64) * self.documents + np.repeat(np.arange(self.documents), lengths)
        cells.sort()
        first = np.flatnonzero(np.diff(cells, prepend=-1))
        times = np.diff(first, append=len(cells))
        self.terms, self.holders = np.divmod(cells[first], self.documents)
        norm = K1 * (1 - B + B * lengths[self.holders] / mean_length)
        self.weights = (rarity[self.terms] * times * (K1 + 1) / (times + norm)).astype(np.float32)
        self.postings = np.searchsorted(self.terms, np.arange(len(rarity) + 1))
        common = np.flatnonzero(8 * np.diff(self.postings) >= self.documents)
        self.row = np.full(len(rarity), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), self.documents), np.float32)
        held = self.row[self.terms] >= 0
        self.rows[self.row[self.terms[held]], self.holders[held]] = self.weights[held]
        by_document = np.argsort(self.holders, kind="stable")
        self.by_document, self.starts = by_document, np.searchsorted(self.holders[by_document], np.arange(self.documents + 1))

    def neighbours(self, document: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share terms with the given one, best first."""
        own = self.terms[self.by_document[self.starts[document]:self.starts[document + 1]]]
        row = self.row[own]
        scores = self.rows[row[row >= 0]].sum(0)
        if spans := [slice(self.postings[t], self.postings[t + 1]) for t in own[row < 0]]:
            scores = scores + np.bincount(np.concatenate([self.holders[s] for s in spans]), np.concatenate([self.weights[s] for s in spans]), self.documents)
        scores *= unused
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def fill_windows(shard: Shard, lengths: np.ndarray, window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that use up all documents and fill every window but the last.

    The first unused document is the seed.  Its best neighbours follow until the
    window is full; what no longer fits stays for later.  Without neighbours, the
    next unused document follows and is the new seed."""
    left, windows, current, room, seed = lengths.copy(), [], [], window, 0
    while True:
        while seed < len(left) and not left[seed]:
            seed += 1
        if seed == len(left):
            break
        chosen = seed
        queue = iter(())
        while chosen is not None:
            taken = int(min(left[chosen], room))
            current.append((chosen, int(lengths[chosen] - left[chosen]), taken))
            left[chosen] -= taken
            room -= taken
            if not room:
                windows.append(current)
                current, room = [], window
                break
            if chosen == seed:
                queue = iter(shard.neighbours(seed, left > 0).tolist())
            chosen = next(queue, None)
    return [*windows, current] if current else windows


def halve(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut a sequence into sequences whose lengths are powers of two, longest first."""
    total = sum(p[2] for p in pieces)
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        part = []
        while room:
            document, start, length = pieces[0]
            taken = min(length, room)
            part.append((document, start, taken))
            pieces = [(document, start + taken, length - taken), *pieces[1:]] if taken < length else pieces[1:]
            room -= taken
        yield part


def pack_related(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2, shard_tokens: int = 2 << 20,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all texts into sequences of ``window`` ids in which related documents follow one another.

    Returns one row a piece: ``doc_id``, ``start`` (its document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` (unique, not gapless) and ``offset`` in the sequence.  Every
    text ends with ``end_id``; a null or empty one has that id only.  Each id
    lies in one piece.  The last sequence of a shard is cut into powers of two,
    so none needs padding.

    Documents are range-partitioned by the last of their words in code-point
    order, which brings documents that share a rare word together and splits
    large groups of copies.  Tasks index about ``shard_tokens`` ids at a time.  Term weights
    come from all documents: the document frequencies, one for each id of the
    vocabulary, and the mean length pass through the driver."""
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"),
                       F.array_max(F.split(text, " ")).alias("_near"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = rows.repartitionByRange(n, "_near", "doc_id").sortWithinPartitions("_near", "doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            ids, bounds = encoder.encode(batch.column("text"))
            each = [np.append(ids[a:b], encoder.dtype.type(end_id)).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(each, pa.binary())], ["doc_id", "ids"])
            pa.default_memory_pool().release_unused()

    encoded = near.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids binary").checkpoint()
    from tokenizers import Tokenizer
    vocabulary = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    kind = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, place, documents, tokens = np.zeros(vocabulary, np.int64), np.zeros(vocabulary, np.int64), 0, 0
        for batch in batches:
            for ids in batch.column("ids"):
                own = np.frombuffer(ids.as_buffer(), kind)
                at = np.arange(len(own))
                place[own] = at
                seen[own[place[own] == at]] += 1  # each id once, where it stands last
                tokens += len(own)
            documents += batch.num_rows
        terms = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *terms.tolist()], pa.int32()), pa.array([tokens, documents, *seen[terms].tolist()], pa.int64())],
                                         ["term", "documents"])

    counts = dict(encoded.select("ids").mapInArrow(frequencies, "term int, documents bigint").groupBy("term").sum("documents").collect())
    tokens, documents = counts.pop(-2, 0), counts.pop(-1, 0)
    rarity = np.zeros(vocabulary, np.float32)
    for term, holders in counts.items():
        rarity[term] = math.log1p((documents - holders + 0.5) / (holders + 0.5))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        names: list[int | None] = []
        texts: list[np.ndarray] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            lengths = np.array([len(t) for t in texts], np.int64)
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            windows = fill_windows(Shard(np.concatenate(texts), bounds, rarity, tokens / documents), lengths, window)
            if sum(p[2] for p in windows[-1]) < window:
                windows[-1:] = halve(windows[-1])
            rows = []
            for pieces in windows:
                offset = 0
                for document, start, length in pieces:
                    rows.append((names[document], start, length, texts[document][start:start + length].astype("<u4").tobytes(), int(lengths[document]), number, offset))
                    offset += length
                number += 1
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(v, k) for v, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield from pa.table(columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]).to_batches(2000)

        for batch in batches:
            names += batch.column("doc_id").to_pylist()
            own = [np.frombuffer(x.as_buffer(), kind) for x in batch.column("ids")]
            texts += own
            held += sum(map(len, own))
            if held >= shard_tokens:
                yield from packed()
                names, texts, held = [], [], 0
        if texts:
            yield from packed()

    return encoded.mapInArrow(pack, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")

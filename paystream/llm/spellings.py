"""Groups of words that differ by one letter, each under its most frequent spelling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.bloom import ITEM_BITS, filter_bits, may_hold
from paystream.llm.textbatches import text_bytes

#: Edits tried at a time.
EDITS_AT_ONCE = 1 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def letter_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Where the maximal runs of Latin letters start, and the runs, with A-Z in lower case.

    ``data`` and ``bounds`` are a column's UTF-8 bytes and the rows' boundaries.
    Letters are A-Z, a-z and U+00C0 to U+00FF, whose first byte is C3."""
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    accented = data == 0xC3
    letter = ((data >= 97) & (data <= 122)) | accented
    letter[1:] |= accented[:-1]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    edges = bounds[bounds < len(data)]
    begins[edges] = letter[edges]
    starts = np.flatnonzero(begins)
    before = np.cumsum(letter)
    offsets = np.append(before[starts] - 1, before[-1] if len(before) else 0)
    return starts, pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[letter]))


def count_words(docs: DataFrame, least: int = 3, shortest: int = 5, text: str = "text") -> DataFrame:
    """How often (``n``) each ``word`` of at least ``shortest`` letters occurs in all texts, if ``least`` times or more.

    Words are maximal runs of Latin letters, with A-Z in lower case.  Null and
    empty texts have none.  Tasks count before they shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = letter_runs(*text_bytes(batch.column("text")))[1].dictionary_encode()
            times = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
            long = pc.greater_equal(pc.utf8_length(coded.dictionary), shortest)
            yield pa.RecordBatch.from_arrays([coded.dictionary.filter(long).cast(pa.string()), pa.array(times).filter(long)], ["word", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _matrices(words: pa.Array, counts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The letters of words of equal length as rows of a matrix, and the words' counts."""
    coded = [w.encode("latin-1") for w in words.to_pylist()]
    lengths, counts = np.fromiter(map(len, coded), np.int64, len(coded)), counts.to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        letters = np.frombuffer(b"".join(coded[i] for i in at), np.uint8).reshape(-1, length)
        step = max(1, EDITS_AT_ONCE // int(length))
        for first in range(0, len(at), step):
            yield letters[first:first + step], counts[at[first:first + step]]


def _hashes(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The factor of each place, and the sums of letter * factor over the letters before each place and in all."""
    factors = np.multiply.accumulate(np.full(letters.shape[1] + 1, FACTOR))
    sums = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
    np.cumsum(letters.astype(np.uint64) * factors[:-1], axis=1, out=sums[:, 1:])
    return factors, sums


def word_filters(words: DataFrame, most_bytes: int) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for the words of each length, as arrays of 64-bit blocks.

    All filters together take at most about ``most_bytes``.  If the vocabulary
    needs more, they let more wrong candidates through."""
    sizes = {r["length"]: r["count"] for r in words.groupBy(F.char_length("word").alias("length")).count().collect()}
    share = min(1.0, most_bytes * 8 / max(1, ITEM_BITS * sum(sizes.values())))
    blocks = {length: int(count * ITEM_BITS * share) // 64 + 1 for length, count in sizes.items()}

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for letters, _ in _matrices(batch.column("word"), batch.column("n")):
                at, mask = filter_bits(_hashes(letters)[1][:, -1], blocks[letters.shape[1]])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), letters.shape[1])), pa.array(at.astype(np.int64)), pa.array(mask.view(np.int64))],
                                                 ["length", "block", "mask"])

    marked = words.select("word", "n").mapInArrow(mark, "length bigint, block bigint, mask bigint").groupBy("length", "block").agg(F.bit_or("mask").alias("mask"))
    filters = {length: np.zeros(n, np.uint64) for length, n in blocks.items()}
    for batch in marked.toArrow().to_batches():  # at most one row for each block
        lengths, at, mask = (batch.column(c).to_numpy() for c in ("length", "block", "mask"))
        for length in np.unique(lengths):
            own = lengths == length
            filters[int(length)][at[own]] = mask[own].view(np.uint64)
    return filters


def _present(filters: dict[int, np.ndarray], length: int, hashes: np.ndarray) -> np.ndarray:
    blocks = filters.get(length)
    if blocks is None:
        return np.zeros(hashes.shape, bool)
    return may_hold(blocks, hashes)


def _edits(letters: np.ndarray, alphabet: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Row numbers and edited forms that pass the filters: one letter less, or one letter replaced with a later one.

    Insertions and earlier letters are the same pairs seen from the other word."""
    length = letters.shape[1]
    factors, sums = _hashes(letters)
    whole = sums[:, -1:]
    # a run of equal letters gives the same word whichever of them goes, so only its first does
    shorter = sums[:, :-1] + (whole - sums[:, 1:]) * INVERSE
    passing = _present(filters, length - 1, shorter)
    passing[:, 1:] &= letters[:, 1:] != letters[:, :-1]
    rows, at = np.nonzero(passing)
    yield rows, [(w := letters[r].tobytes())[:i] + w[i + 1:] for r, i in zip(rows.tolist(), at.tolist())]
    for letter in alphabet:
        earlier = letters < letter
        changed = whole + (np.uint64(letter) - letters.astype(np.uint64)) * factors[:-1]
        rows, at = np.nonzero(earlier & _present(filters, length, changed))
        yield rows, [(w := letters[r].tobytes())[:i] + bytes([letter]) + w[i + 1:] for r, i in zip(rows.tolist(), at.tolist())]


def near_words(words: DataFrame, most_bytes: int = 32 << 20) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, each once.

    ``words`` has distinct Latin ``word`` and their ``n``; the result has
    ``word``, ``n``, ``other``, ``other_n``.  Tasks make the edits of their words and
    look them up in broadcast Bloom filters; only edits that pass are shuffled, to be
    joined with the words themselves, which removes those that passed wrongly."""
    filters = words.sparkSession.sparkContext.broadcast(word_filters(words, most_bytes))
    letters = [r[0] for r in words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()]  # at most 90
    alphabet = np.array(sorted(ord(c) for c in letters if c), np.uint8)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for matrix, counts in _matrices(batch.column("word"), batch.column("n")):
                for rows, edited in _edits(matrix, alphabet, filters.value):
                    if len(rows):
                        own = [matrix[r].tobytes().decode("latin-1") for r in rows.tolist()]
                        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(counts[rows]), pa.array([e.decode("latin-1") for e in edited])],
                                                         ["other", "other_n", "word"])

    candidates = words.select("word", "n").mapInArrow(probe, "other string, other_n bigint, word string")
    return candidates.join(words.select("word", "n"), "word").select("word", "n", "other", "other_n")


def spelling_forms(words: DataFrame, ratio: int = 2, most_bytes: int = 32 << 20) -> DataFrame:
    """Lead each word to its usual spelling.

    ``words`` has distinct ``word`` (Latin letters) and ``n``.  Adds ``n_near``, the
    number of words one letter away; ``form``, the most frequent of them (ties: the
    first in code-point order) if it is at least ``ratio`` times as frequent as the
    word, and its ``form_n``; and ``root``, the last word reached from form to form,
    which is the word itself if it has no form.  An empty table stays empty.

    As forms grow more frequent by the ratio (at least 2), chains are short, and
    each turn of the search for roots doubles the steps it has gone."""
    words = words.select("word", "n").checkpoint()
    pairs = near_words(words, most_bytes)
    both = pairs.union(pairs.select("other", "other_n", "word", "n")).toDF("word", "n", "other", "other_n")
    near = (both.groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
            .select("word", "n_near", F.when(-F.col("best.col1") >= ratio * F.col("n"), F.struct(F.col("best.other").alias("form"), (-F.col("best.col1")).alias("form_n"))).alias("lead"))
            .checkpoint())
    roots = near.filter("lead is not null").select("word", F.col("lead.form").alias("root")).checkpoint()
    moved = roots.count()
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        turned = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        moved = turned.filter("moved").count()
        roots = turned.drop("moved")
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", F.col("lead.form").alias("form"), F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.col("lead.form_n").alias("form_n")))

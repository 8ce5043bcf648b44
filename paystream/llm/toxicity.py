"""Severity of toxic texts, by ordinal regression on their words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.language import letters
from paystream.llm.textbatches import Polynomial, distinct, groups, text_bytes, words


def word_hashes(column: pa.Array, polynomial: Polynomial) -> tuple[np.ndarray, np.ndarray]:
    """Row number and hash of every distinct word of each row."""
    data, bounds = text_bytes(column)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for first, last in groups(bounds):
        rows, hashes = distinct(*words(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first], polynomial))
        found.append((rows + first, hashes))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass(frozen=True)
class OrdinalModel:
    """P(grade > k) = sigmoid(sum of the words' weights - cuts[k]), with the same weights for all k."""

    words: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def exceeds(self, rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
        """For each of n texts, the probabilities that its grade is above 0, 1, ..."""
        if not len(self.words):
            return np.tile(sigmoid(-self.cuts), (n, 1))
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        sums = np.bincount(rows, np.where(self.words[at] == hashes, self.weights[at], 0.0), n)
        return sigmoid(sums[:, None] - self.cuts)


def fit_ordinal(rows: np.ndarray, hashes: np.ndarray, grades: np.ndarray, levels: int, least_texts: int = 5,
                penalty: float = 1e-4, steps: int = 300, rate: float = 0.05) -> OrdinalModel:
    """Fit the cumulative-link model by gradient steps with momentum.  Words in fewer than ``least_texts`` texts are left out."""
    words, index, texts = np.unique(hashes, return_inverse=True, return_counts=True)
    common = texts >= least_texts
    place = np.cumsum(common) - 1
    kept = common[index]
    rows, index, words = rows[kept], place[index[kept]], words[common]
    above = (grades[:, None] > np.arange(levels - 1)).astype(np.float64)
    share = np.clip(above.mean(0), 1e-6, 1 - 1e-6) if len(grades) else np.full(levels - 1, 0.5)
    weights, cuts = np.zeros(len(words)), np.log((1 - share) / share)
    state = [np.zeros_like(x) for x in (weights, weights, cuts, cuts)]
    for step in range(1, steps + 1 if len(grades) else 1):
        sums = np.bincount(rows, weights[index], len(grades))
        error = sigmoid(sums[:, None] - cuts) - above
        slopes = (np.bincount(index, error.sum(1)[rows], len(words)) / len(grades) + penalty * weights, -error.mean(0))
        for i, (value, slope) in enumerate(zip((weights, cuts), slopes, strict=True)):
            state[2 * i] = 0.9 * state[2 * i] + 0.1 * slope
            state[2 * i + 1] = 0.999 * state[2 * i + 1] + 0.001 * slope ** 2
            value -= rate * (state[2 * i] / (1 - 0.9 ** step)) / (np.sqrt(state[2 * i + 1] / (1 - 0.999 ** step)) + 1e-8)
    return OrdinalModel(words, weights, np.sort(cuts))


def fit_severity(docs: DataFrame, labels: DataFrame, grade: str = "toxic", per_grade: int = 5000,
                 doc_id: str = "doc_id", text: str = "text") -> OrdinalModel:
    """Learn from about ``per_grade`` labelled texts of each grade (0, 1, ...), chosen by a hash of their id.

    Null grades and texts are left out.  The sample's distinct word hashes are what reaches the driver."""
    graded = labels.select(F.col(doc_id).alias("doc_id"), F.col(grade).cast("int").alias("grade")).filter("grade >= 0 and doc_id is not null")
    sizes = dict(graded.groupBy("grade").count().collect())
    if not sizes:
        return OrdinalModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(1))
    share = F.create_map(*[F.lit(x) for level, n in sizes.items() for x in (level, per_grade / n)])
    chosen = graded.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("grade")] * (1 << 20))
    texts = (docs.filter(F.col(text).isNotNull()).select(F.col(doc_id).alias("doc_id"), letters(F.col(text)).alias("text"))
             .join(F.broadcast(chosen), "doc_id"))  # at most about per_grade ids of each grade

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        polynomial = Polynomial()
        for batch in batches:
            rows, hashes = word_hashes(batch.column("text"), polynomial)
            ends = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            each = [hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("grade"), pa.array(each, pa.binary())], ["doc_id", "grade", "words"])

    sample = texts.mapInArrow(read, "doc_id bigint, grade int, words binary").toArrow().sort_by([("doc_id", "ascending"), ("words", "ascending")])
    found = [np.frombuffer(x.as_buffer(), np.uint64) for x in sample.column("words")]
    rows = np.repeat(np.arange(len(found)), [len(w) for w in found])
    return fit_ordinal(rows, np.concatenate([np.zeros(0, np.uint64), *found]), sample.column("grade").to_numpy(), max(2, max(sizes) + 1))


def grade_severity(docs: DataFrame, model: OrdinalModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``severity``, the expected grade of every whole text, and ``grade``, the highest that it reaches with a chance of a half.

    ``toxic`` says whether that is above 0.  A null text or one without letters has no words, severity 0 and grade 0."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        polynomial = Polynomial()
        for batch in batches:
            rows, hashes = word_hashes(batch.column("text"), polynomial)
            above = model.exceeds(rows, hashes, batch.num_rows)
            above[np.bincount(rows, minlength=batch.num_rows) == 0] = 0
            grade = (above >= 0.5).sum(1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(above.sum(1)), pa.array(grade), pa.array(grade > 0)],
                                             ["doc_id", "severity", "grade", "toxic"])

    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), letters(F.col(text)).alias("text"))
    return texts.mapInArrow(predict, "doc_id bigint, severity double, grade int, toxic boolean")

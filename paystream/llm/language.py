"""Language identification with bit-sliced n-gram filters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystream.llm.textbatches import groups, text_bytes

GRAM = 4
UNKNOWN = "und"
MAX_LANGUAGES = 64


def letters(text: Column) -> Column:
    """The text in lower case, with one space for each run of other characters."""
    return F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}]+", " "))


def _slots(data: np.ndarray, bits: int) -> list[np.ndarray]:
    """Two filter slots for the n-gram of bytes from each position."""
    n = len(data) - GRAM + 1
    if n <= 0:
        return [np.zeros(0, np.int64)] * 2
    gram = data[:n].astype(np.uint32)
    for i in range(1, GRAM):
        gram |= data[i:n + i].astype(np.uint32) << np.uint32(8 * i)
    return [(gram * np.uint32(factor)) >> np.uint32(32 - bits) for factor in (0x9E3779B1, 0x85EBCA6B)]


@dataclass(frozen=True)
class LanguageFilter:
    """Bloom filters of all languages in one table: bit l of a slot belongs to language l.

    A lookup is the AND of an n-gram's two slots, whose bits are the
    languages that have the n-gram."""

    languages: tuple[str, ...]
    slots: np.ndarray
    bits: int

    def false_positives(self) -> np.ndarray:
        """For each language, how often an n-gram that it lacks seems to be there."""
        return np.array([np.mean((self.slots >> np.uint64(i)) & np.uint64(1)) ** 2 for i in range(len(self.languages))])

    def counts(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """N-grams of each text, and how many of them each language has, without the expected false positives."""
        starts, ends = bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - GRAM + 1)
        one, two = _slots(data, self.bits)
        found = self.slots[one] & self.slots[two]
        grams, rates = ends - starts, self.false_positives()
        hits = np.zeros((len(starts), len(self.languages)))
        sums = np.zeros(len(found) + 1, np.int64)
        for i, rate in enumerate(rates):
            np.cumsum((found >> np.uint64(i)) & np.uint64(1), out=sums[1:])
            seen = sums[np.minimum(ends, len(found))] - sums[np.minimum(starts, len(found))]
            hits[:, i] = np.maximum(0, seen - rate * grams) / max(1 - rate, 1e-9)
        return grams, hits


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1000,
                  least_share: float = 0.02, bits: int = 20) -> LanguageFilter:
    """Learn each language's n-grams from about ``per_language`` labelled texts.

    Every language's sample is chosen by a hash of its texts.  An n-gram
    belongs to a language if at least ``least_share`` of its sample has it.  The
    filter has 2**bits slots, whatever the size of the table.  Null labels and
    texts without letters are left out; more than 64 languages are an error."""
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()}
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(sizes, key=lambda name: (-sizes[name], name)))
    table = np.zeros(1 << bits, np.uint64)
    if not languages:
        return LanguageFilter(languages, table, bits)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, per_language / sizes[name])])
    chosen = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    index = F.create_map(*[F.lit(x) for i, name in enumerate(languages) for x in (name, i)])

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            for row, language in enumerate(batch.column("lang").to_pylist()):
                one, two = _slots(data[bounds[row]:bounds[row + 1]], bits)
                both = np.unique(one.astype(np.int64) << 32 | two)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(both), language, np.int32)), pa.array(both)], ["lang", "gram"])

    samples = chosen.select(index[F.col("lang")].alias("lang"), letters(F.col("text")).alias("text")).filter("trim(text) <> ''")
    seen = samples.mapInArrow(grams, "lang int, gram bigint").groupBy("lang", "gram").count()
    least = F.create_map(*[F.lit(x) for i, name in enumerate(languages) for x in (i, least_share * min(per_language, sizes[name]))])
    kept = seen.filter(F.col("count") >= least[F.col("lang")])
    slots = (kept.select("lang", F.explode(F.array(F.shiftright("gram", 32), F.col("gram").bitwiseAND(0xFFFFFFFF))).alias("slot"))
             .groupBy("slot").agg(F.bit_or(F.expr("shiftleft(1L, lang)")).alias("mask")).toArrow())  # at most 2**bits rows
    table[slots.column("slot").to_numpy()] = slots.column("mask").to_numpy().view(np.uint64)
    return LanguageFilter(languages, table, bits)


def identify_languages(docs: DataFrame, model: LanguageFilter, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The language whose filter has most of a text's n-grams, for every row.

    Returns the ``keep`` columns, ``lang_pred`` and ``score``, the share of the
    text's n-grams that the language has (0 to 1).  A null text, a text without
    letters, and any text if no language was learned, are ``und`` with score 0.
    Equal counts go to the more common language."""
    fields = docs.select(*keep).schema
    names = np.array([*model.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("_letters"))
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            for first, last in groups(bounds) if model.languages else ():
                part = bounds[first:last + 1]
                grams, hits = model.counts(data[part[0]:part[-1]], part - part[0])
                best[first:last] = np.where(grams > 0, hits.argmax(1), len(names) - 1)
                score[first:last] = np.minimum(1, hits.max(1) / np.maximum(grams, 1))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in fields), pa.array(names[best], pa.string()), pa.array(score)],
                                             [*fields.names, "lang_pred", "score"])

    spaced = letters(F.col(text))
    padded = F.when(F.trim(spaced) == "", F.lit("")).otherwise(F.concat(F.lit("  "), F.trim(spaced), F.lit("  ")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return docs.select(*keep, padded.alias("_letters")).mapInArrow(predict, f"{schema}, lang_pred string, score double")

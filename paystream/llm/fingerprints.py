"""Order-independent document fingerprints."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lanes hashed from whole paragraphs, and from the sentences in them.
LANES = 128
LOWEST = -(1 << 63)


def _vectors(pieces: list[bytes]) -> np.ndarray:
    """The sum of a pseudo-random vector of +1 and -1 for each piece."""
    digests = b"".join([hashlib.blake2b(p, digest_size=LANES // 8).digest() for p in pieces])
    ones = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, LANES // 8), axis=1)
    return 2 * ones.sum(0, dtype=np.int64) - len(pieces)


def multiset_hash(text: str | None) -> np.ndarray:
    """The sum, modulo 2**16 in each of 256 lanes, of vectors hashed from the text's paragraphs.

    Paragraphs are the pieces between line feeds; a null text counts as an
    empty one.  Half of a paragraph's vector is hashed from it as a whole, the
    other half is the sum over its sentences, so that edited paragraphs stay
    alike.  Sums don't depend on order: adding or subtracting the hash of a
    paragraph updates a fingerprint after an insertion or deletion.  Texts with
    the same paragraphs, as often each, have the same fingerprint, and others
    differ but for a chance of about 2**-128 (or a paragraph repeated 65,536 times)."""
    paragraphs = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    sentences = [s for p in paragraphs for s in p.split(b". ")]
    return np.concatenate([_vectors(paragraphs), _vectors(sentences)]).astype(np.uint16)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """An estimate, from 0 to 1, of the share of sentences that two fingerprints have in common.

    The squared length of a sum of random +1 and -1 vectors is about the number of vectors in it, so
    that of the difference tells how many sentences differ.  Equal fingerprints give 1."""
    a, b = (x[LANES:].view(np.int16).astype(np.int64) for x in (one, other))
    size = int(a @ a + b @ b)
    return max(0.0, 1.0 - int((a - b) @ (a - b)) / size) if size else float(np.array_equal(one, other))


def encode(fingerprint: np.ndarray) -> str:
    return base64.b64encode(fingerprint.astype("<u2").tobytes()).decode()


def with_next(rows: DataFrame, work: Callable[[dict, dict], dict], schema: str, key: str = "doc_id") -> DataFrame:
    """Apply ``work(row, next row)`` to every row, in descending order of an integer key; the first follows the last.

    Rows are cut into ranges of the key, and each range also gets the first
    row of the next one, so a row is shuffled once and tasks hold two rows at a
    time.  Only range limits, at most one a task, pass through the driver.  Rows
    with equal keys are ordered by their other columns; null keys come last."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = rows.withColumn("_key", F.coalesce(F.col(key).cast("bigint"), F.lit(LOWEST)))
    limits = np.unique(np.array(keyed.approxQuantile("_key", [i / n for i in range(1, n)], 0.1 / n), np.float64))

    def ranges(keys: pd.Series) -> np.ndarray:
        return len(limits) - np.searchsorted(limits, keys.to_numpy().astype(np.float64), "right")

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(ranges(keys))

    firsts = sorted(tuple(r) for r in keyed.select("_key", range_of("_key").alias("range")).groupBy("range").agg(F.max("_key")).collect())
    before = {first[1]: firsts[i - 1][0] for i, first in enumerate(firsts)}  # at i = 0, the last range

    @F.pandas_udf("array<struct<range:int,extra:boolean>>")
    def places(keys: pd.Series) -> pd.Series:
        return pd.Series([[{"range": int(r), "extra": False}, *([{"range": before[k], "extra": True}] if k in before else [])]
                          for k, r in zip(keys.tolist(), ranges(keys).tolist(), strict=True)])

    names = rows.columns
    placed = (keyed.withColumn("_place", F.explode(places("_key"))).select(*names, "_key", "_place.range", "_place.extra")
              .repartitionById(n, F.col("range"))
              .sortWithinPartitions("range", "extra", F.desc("_key"), *[c for c in names if c != key]))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if last and not last["extra"]:
                    done.append(work(last, row))
                last = row
            if done:
                yield pa.RecordBatch.from_pylist(done, out)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string
    out = to_arrow_schema(_parse_datatype_string(schema))
    return placed.mapInArrow(pairs, schema)


def replace_second_half(text: str, donor: str) -> str:
    """The text with its last half replaced by as much from the start of the donor, or by all of it."""
    half = len(text) // 2
    return text[:len(text) - half] + donor[:half]


def compare_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and its edited form, and compare it with that and with the next text.

    The edited form has the second half replaced from the start of the next
    document in descending order of the id.  Null texts count as empty, repeated
    rows are rows of their own, a null id comes last, and a single document is its own next."""

    def work(row: dict, following: dict) -> dict:
        edited = replace_second_half(row["text"], following["text"])
        own, new, other = (multiset_hash(x) for x in (row["text"], edited, following["text"]))
        return {"doc_id": row["doc_id"], "n_chars": len(row["text"]),
                "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                "fingerprint": encode(own), "edited_fingerprint": encode(new),
                "near_edited": likeness(own, new), "near_next": likeness(own, other)}

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    return with_next(rows, work, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double")

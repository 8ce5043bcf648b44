"""Blocked Bloom filters: each item sets its bits in a single 64-bit block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.llm.textbatches import mix

#: Filter bits for each item, and how many of them an item sets.
ITEM_BITS, SET_BITS = 16, 4


def filter_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter block of each hash and the bits that it sets there."""
    hashes = mix(hashes)
    mask = np.zeros(hashes.shape, np.uint64)
    for i in range(SET_BITS):
        mask |= np.uint64(1) << ((hashes >> np.uint64(6 * i)) & np.uint64(63))
    return (hashes >> np.uint64(6 * SET_BITS)) % np.uint64(blocks), mask


def hash_filter(hashes: DataFrame, most_bytes: int = 32 << 20) -> np.ndarray:
    """A filter of the 64-bit hashes in the only column, of at most about ``most_bytes``.

    With more hashes than fit well, it lets more others through."""
    name = hashes.columns[0]
    blocks = min(hashes.count() * ITEM_BITS // 64, most_bytes // 8) + 1

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, mask = filter_bits(batch.column(0).to_numpy().view(np.uint64), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int64)), pa.array(mask.view(np.int64))], ["block", "mask"])

    marked = hashes.select(name).mapInArrow(mark, "block bigint, mask bigint").groupBy("block").agg(F.bit_or("mask").alias("mask")).toArrow()
    found = np.zeros(blocks, np.uint64)
    found[marked.column("block").to_numpy()] = marked.column("mask").to_numpy().view(np.uint64)
    return found


def may_hold(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among those in the filter; all that are in it pass."""
    at, mask = filter_bits(hashes, len(blocks))
    return blocks[at] & mask == mask

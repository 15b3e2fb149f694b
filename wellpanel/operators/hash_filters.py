"""Bloom filters over a column of hashes, built by Spark and small enough to broadcast.

Each hash has two places in a table of bits, one for each of its halves. A place is set if at
least `times` rows have it, so a filter for two times holds all hashes that occur twice, and few
others. Every task sends its places on; they are counted for each segment of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_ROW = 16
#: At 16 bits a row, 1.4 % of other hashes pass for one that is held. This size, 128 MB, is enough
#: for 67 million rows; beyond them more hashes pass, 15 % at four times and 75 % at sixteen times
#: as many rows, so that a filter saves less work but never misses a hash.
MAX_BITS = 1 << 30
_SEGMENT_BITS = 18


class HashFilter:
    """A finished table of bits; its number is a power of two."""

    def __init__(self, table: np.ndarray):
        self.table, self.mask = table, np.uint64(8 * len(table) - 1)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be among those that the filter was made of."""
        found = np.ones(len(hashes), bool)
        for place in _places(hashes.view(np.uint64), self.mask):
            found &= (self.table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found


def _places(hashes: np.ndarray, mask: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    return hashes & mask, hashes >> np.uint64(32) & mask


def hash_filter(hashes: DataFrame, rows: int, times: int = 1, max_bits: int = MAX_BITS) -> HashFilter:
    """A filter of the hashes, the only column of a table of about so many rows, that occur in at
    least `times` rows."""
    bits = min(max(1 << _SEGMENT_BITS, 1 << (BITS_PER_ROW * rows - 1).bit_length()), max_bits)
    mask = np.uint64(bits - 1)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.concatenate(_places(b.column(0).to_numpy(zero_copy_only=False).view(np.uint64), mask)) for b in batches if b.num_rows]
        if not found:
            return
        place = np.sort(np.concatenate(found))
        if times < len(place):  # more of a place than needed says nothing new
            place = place[np.append(np.ones(times, bool), place[times:] != place[:-times])]
        segment = (place >> np.uint64(_SEGMENT_BITS)).astype(np.int32)
        numbers, start = np.unique(segment, return_index=True)
        inner = np.split((place & np.uint64((1 << _SEGMENT_BITS) - 1)).astype("<u4"), start[1:])
        for i in range(0, len(numbers), 1024):
            yield pa.RecordBatch.from_arrays([pa.array(numbers[i : i + 1024]), pa.array([p.tobytes() for p in inner[i : i + 1024]], pa.binary())], names=["segment", "places"])

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        count = np.zeros(1 << _SEGMENT_BITS, np.int64)
        for part in table.column("places"):
            count += np.bincount(np.frombuffer(part.as_buffer(), "<u4"), minlength=len(count))
        return pa.table({"segment": pa.array([key[0].as_py()], pa.int32()), "bits": pa.array([np.packbits(count >= times, bitorder="little").tobytes()], pa.binary())})

    table = np.zeros(bits // 8, np.uint8)
    size = (1 << _SEGMENT_BITS) // 8
    for row in hashes.mapInArrow(places, "segment int, places binary").groupBy("segment").applyInArrow(merged, "segment int, bits binary").toLocalIterator():
        table[row.segment * size : (row.segment + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return HashFilter(table)


#: Up to so many keys are broadcast as they are.
MAX_BROADCAST_KEYS = 200_000


def without_keys(rows: DataFrame, keys: DataFrame, n_keys: int, most: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """The rows whose key, in the columns of the stored table ``keys``, is none of its ``n_keys`` rows.
    NULL equals nothing.

    Many keys are not broadcast. A filter of their hashes then finds the rows that can't have one of them;
    these stay where they are, and only the others are shuffled to be compared with the keys.
    """
    if n_keys <= most:
        return rows.join(F.broadcast(keys), keys.columns, "left_anti")
    code = F.xxhash64(*keys.columns)
    held = rows.sparkSession.sparkContext.broadcast(hash_filter(keys.select(code), n_keys))

    @F.pandas_udf("boolean")
    def may_match(codes: pd.Series) -> pd.Series:
        return pd.Series(held.value.holds(codes.to_numpy()))

    doubtful = rows.where(may_match(code)).join(keys.hint("merge"), keys.columns, "left_anti")
    return rows.where(~may_match(code)).unionByName(doubtful)

"""Whitening of embedding vectors whose values repeat.

Vectors are rounded to whole numbers first, which makes near copies equal. Each distinct vector is
then worked on once: it enters the covariance with the number of its rows as its weight, is
projected on the principal components, and its result is joined back to all of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpanel.llm.columns import joined_to_groups, packed, unpacked
from wellpanel.sources.tables import stored

STEP, OFFSET = 64, 1_000_000
#: Entries from this size on count as broken, since sums over them would leave 64 bits.
MAX_ENTRY = float(1 << 24)
#: Components with less than this share of the first one's variance are rounding errors.
_LEAST_SHARE = 1e-12


class Whitening(NamedTuple):
    """What holds for all vectors: the number fitted to, and of each component its share of the
    variance; identity_error tells how far whitened vectors are from having unit covariance."""

    n: int
    explained: list[float]
    identity_error: float


def with_whitening(
    df: DataFrame, vector: str = "embedding", components: int = 32, weigh_copies: bool = True, keep: list[str] | None = None
) -> tuple[DataFrame, Whitening]:
    """The rows of df with a sound vector, with whitened and deviation, and the fit.

    An entry c counts as x = floor(64 * c) + 1,000,000. whitened is an array of x's coordinates on
    the principal components, by falling variance, each divided by its standard deviation.
    deviation is the exact sum over dimensions of (n * x - the sum of all x) squared. Every row
    counts in the fit, or every distinct x once if weigh_copies is false.

    Rows are left out if their vector is NULL, empty or of another length than most, or has
    entries that are NULL, not finite or 2^24 and larger. Components without variance are left out
    too: with a single distinct vector, whitened is empty. A table without sound vectors gives no
    rows. Columns of df named as a result are replaced. keep names the columns of df to return.
    """
    sound = F.forall(df[vector], lambda c: F.coalesce(F.abs(c.cast("double")) < MAX_ENTRY, F.lit(False)))
    x = F.transform(df[vector], lambda c: F.floor(c.cast("double") * STEP) + F.lit(OFFSET).cast("long"))
    rows = packed(df.where(sound & (F.size(df[vector]) > 0)), keep, x=x)
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    rows = stored(rows.where(F.size("x") == size))

    distinct = stored(rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")))
    distinct = distinct.withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("long"))
    totals = distinct.agg(F.sum("weight"), F.sum("copies"), *(F.sum(F.col("x")[i] * F.col("weight")) for i in range(size))).first()
    n, n_rows, sums = totals[0] or 0, totals[1] or 0, np.array(totals[2:], np.int64)

    variance, axes = np.linalg.eigh(_covariance(distinct, "x", n, sums)) if size and n else (np.zeros(0), np.zeros((size, 0)))
    order = [i for i in np.argsort(-variance)[:components] if variance[i] > _LEAST_SHARE * variance.max()]
    scaled = axes[:, order] / np.sqrt(variance[order])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x = _matrix(batch.column(0))
            around = (n * (x - sums // n) - sums % n).astype(object)  # whole numbers of any size
            deviation = [Decimal(d) for d in (around * around).sum(axis=1)]
            found = _centred(x, n, sums) @ scaled
            arrays = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(order), found.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, arrays, pa.array(deviation, pa.decimal128(38))], names=["x", "copies", "weight", "whitened", "deviation"])

    fields = "x array<long>, copies long, weight long, whitened array<double>, deviation decimal(38,0)"
    result = stored(distinct.mapInArrow(whiten, fields))
    error = np.abs(_covariance(result, "whitened", n, np.zeros(len(order), np.int64)) - np.eye(len(order))).max() if order else 0.0
    fit = Whitening(n, (variance[order] / variance.sum()).tolist() if order else [], float(error))
    joined = joined_to_groups(rows, result.select("x", "copies", "whitened", "deviation"), "x", "copies", n_rows)
    return unpacked(joined, "whitened", "deviation"), fit


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x minus the mean, sums / n. Its whole part is taken off first, which loses no digits."""
    return (x - sums // n) - (sums % n) / n


def _covariance(df: DataFrame, vector: str, n: int, sums: np.ndarray) -> np.ndarray:
    """The weighted covariance, divisor n, of vectors with these sums. Each task multiplies its
    centred vectors and sends one matrix on, of which Spark adds up the rows."""
    size = len(sums)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in filter(len, batches):
            x = _centred(_matrix(batch.column(0)), n, sums)
            total += (x * batch.column(1).to_numpy()[:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(list(total), pa.list_(pa.float64()))], names=["line", "products"])

    parts = df.select(vector, "weight").mapInArrow(multiply, "line int, products array<double>")
    lines = parts.groupBy("line").agg(*(F.sum(F.col("products")[i]) for i in range(size))).collect()
    return np.array([row[1:] for row in sorted(lines)]) / n

"""Collapse repeated rows before a shuffle and expand them again afterwards.

A panel can hold very many exact copies of a few rows (one extract loaded many times).
Grouping on the columns that matter is a partial aggregation, so copies shrink map-side
before anything is shuffled. The grouping is deterministic, so Spark can reuse the shuffle
when the collapsed rows feed several branches of one plan.

Expanding is bounded too: entries with at most ``chunk`` copies are repeated where they are;
larger entries are first cut into chunks of ``chunk`` copies and those chunk rows (few) are
spread over tasks before each is repeated, so no task emits all copies of a hot row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"
COPY_INDEX = "_copy"
EXPAND_CHUNK = 100_000


def collapse_copies(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per distinct ``cols`` value with its number of ``_copies``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(
    df: DataFrame, count_col: str = COPIES, index_col: str | None = None, chunk: int = EXPAND_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times and drop the count. With ``index_col`` each copy
    gets its 1-based index among the copies of its row."""
    n = F.col(count_col).cast("long")
    small = df.where(n <= chunk).select("*", F.explode(F.sequence(F.lit(1).cast("long"), n)).alias(COPY_INDEX))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / F.lit(chunk)).cast("long") - 1)).alias("_chunk")
    big = df.where(n > chunk).select("*", parts)
    big = big.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    first = F.col("_chunk") * chunk + 1
    last = F.least(n, (F.col("_chunk") + 1) * chunk)
    big = big.select(*df.columns, F.explode(F.sequence(first, last)).alias(COPY_INDEX))
    out = small.unionByName(big)
    keep = [c for c in out.columns if c != count_col and (c != COPY_INDEX or index_col)]
    out = out.select(*keep)
    return out.withColumnRenamed(COPY_INDEX, index_col) if index_col and index_col != COPY_INDEX else out

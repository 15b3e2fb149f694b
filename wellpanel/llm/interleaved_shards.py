"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpanel.llm.columns import broadcast_if_bounded, checkpointed, numbered, packed, unpacked


def with_interleaved_shards(df: DataFrame, source: str = "source", shards: int = 16, seed: int = 0, keep: list[str] | None = None) -> DataFrame:
    """df with shard (from 0) and slot, the row's place in its shard (gapless from 0).

    The rows of each source are shuffled by a seeded hash and numbered. Sorting all rows by how
    far they are through their source spreads every source evenly over the order, and the shards
    are equal cuts of it: their row counts are at most one apart, and each holds its share of
    every source within a row or two. The same rows and seed give the same shards.

    Equal rows may lie in any of their places; rows with a NULL source form a source; texts play
    no part but in the hash; columns of df named as a result are replaced; an empty table gives an
    empty table. keep names the columns of df to return (all by default); these are sorted twice.
    """
    # The hash is of the rows as given: an order that depends on nothing else.
    rows = packed(df, keep, source=df[source].cast("string"), shuffled=F.xxhash64(F.lit(seed), *(df[c] for c in (keep or df.columns))))
    rows = numbered(rows, "source", "shuffled")
    sources = checkpointed(rows.groupBy("source").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows")))
    sources = sources.select(F.col("source").alias("of"), "first", "rows")
    total = sources.agg(F.sum("rows")).first()[0] or 0
    through = (F.col("place") - F.col("first") + 0.5) / F.col("rows")
    spread = rows.join(broadcast_if_bounded(sources), F.col("source").eqNullSafe(F.col("of"))).select("row", "source", "shuffled", through.alias("through"))
    placed = numbered(spread, "through", "source", "shuffled")
    # Whole-number division keeps the cuts exact at any size.
    cut = placed.withColumn("shard", F.expr(f"place * {shards} DIV {max(total, 1)}"))
    first = F.expr(f"(shard * {total} + {shards - 1}) DIV {shards}")
    result = cut.select("row", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))
    return unpacked(result, "shard", "slot")

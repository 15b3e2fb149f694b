"""Exact duplicates of whole texts, found with two passes over their hashes.

The first pass puts the hashes of all rows into a Bloom filter that keeps those which occur twice.
The second looks every row up in it: only rows that may be repeated are shuffled and grouped by
the digest of their text, the others pass straight through.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpanel.llm.columns import SPACES, checkpointed, joined_to_groups, packed, unpacked
from wellpanel.llm.hash_filters import MAX_BITS, hash_filter
from wellpanel.sources.tables import stored


def without_spaces(text: Column) -> Column:
    """text without its ASCII white space; NULL counts as empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SPACES, F.coalesce(text, F.lit("")))


def with_exact_groups(df: DataFrame, text: str = "text", key: str = "doc_id", keep: list[str] | None = None, max_filter_bits: int = MAX_BITS) -> DataFrame:
    """df with keep_id, group_size, kept and text_sha256.

    Texts are equal if they are so without ASCII white space; text_sha256 is the digest of what is
    left. Of equal texts, the one with the most characters stays, then the one with the smallest
    key: keep_id is its key and kept is true for it alone. NULL and empty texts are equal. NULL
    keys come after all others; of rows with equal length and key, any one stays. Columns of df
    named as a result are replaced; an empty table gives an empty table. keep names the columns of
    df to return (all by default).
    """
    rows = packed(df, keep, key=df[key], text=df[text])
    n_chars = F.coalesce(F.length("text"), F.lit(0))
    rank = F.struct((-n_chars).alias("fewer"), F.col("key").isNull().alias("no_key"), "key", F.monotonically_increasing_id().alias("id"))
    digest = F.sha2(without_spaces(F.col("text")).cast("binary"), 256)
    # Written out, so that the numbers of the rows can't change between the passes.
    marked = stored(rows.select("row", rank.alias("rank"), digest.alias("text_sha256")))

    n_rows, hashed = marked.count(), F.xxhash64("text_sha256")
    repeated = marked.sparkSession.sparkContext.broadcast(hash_filter(marked.select(hashed), n_rows, times=2, max_bits=max_filter_bits))

    @F.pandas_udf("boolean")
    def maybe_repeated(hashes: pd.Series) -> pd.Series:
        return pd.Series(repeated.value.holds(hashes.to_numpy(np.int64)))

    again = marked.where(maybe_repeated(hashed))
    groups = again.groupBy("text_sha256").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("group_size"))
    grouped = joined_to_groups(again, checkpointed(groups), "text_sha256", "group_size", n_rows)
    alone = marked.where(~maybe_repeated(hashed)).withColumns({"first": F.col("rank"), "group_size": F.lit(1).cast("long")})
    both = grouped.unionByName(alone)
    found = both.select("row", F.col("first.key").alias("keep_id"), "group_size", (F.col("rank.id") == F.col("first.id")).alias("kept"), "text_sha256")
    return unpacked(found, "keep_id", "group_size", "kept", "text_sha256")


#: The same for the documents of a folder, to check against.
EXACT_GROUPS_SQL = r"""
WITH marked AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
    sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents
),
ranked AS (
  SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size
  FROM marked
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM ranked
"""

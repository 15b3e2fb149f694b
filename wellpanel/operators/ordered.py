"""Previous-row lookup within a group, safe against hot groups.

``F.lag(...).over(Window.partitionBy(key).orderBy(order))`` sorts every row of a group in a single
task. When one country holds a large share of the panel, that task holds it too. This operator
computes the same lag in bounded steps, with one scan and no join:

1. collapse exact copies (a partial aggregation, so copies shrink map-side);
2. split each ``(key, order)`` tie group into ``buckets`` hash sub-buckets and take the lag
   inside each sub-bucket (one window, partitioned by key, order and sub-bucket). An
   ordinary group has one row and uses one sub-bucket, so a large count costs nothing for
   it, while a hot group of distinct rows spreads over up to ``buckets`` tasks;
3. only the first and last entry of every sub-bucket go through a second window partitioned
   by key, which gives each sub-bucket's first entry the last entry of the sub-bucket before;
   per key that is at most two rows per sub-bucket;
4. expand the copies again (in chunks for very frequent rows): the first copy of an entry
   sees the previous entry, the others see their identical predecessor.

Rows tied on ``(key, order)`` come in an unspecified but deterministic order.

Only hot groups need these steps. Where ``frequent_groups`` has counted the rows, all others take a
plain window and are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpanel.operators.copies import COPIES, collapse_copies, expand_copies

# Keys are counted in so many groups.
KEY_GROUPS = 65536
# More rows than this in a group are too many for one task.
FREQUENT_ROWS = 100_000


def _group(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))


def frequent_groups(df: DataFrame, key: str, most: int = FREQUENT_ROWS) -> list[int]:
    """The groups of keys, by hash, with more than ``most`` rows, for ``previous_values``. Tasks send
    on no more than one count for each group."""
    counts = df.groupBy(_group(key).alias("g")).agg(F.count(F.lit(1)).alias("n"))
    return sorted(r.g for r in counts.where(F.col("n") > most).collect())


def previous_values(
    df: DataFrame,
    key: str,
    order: str,
    values: list[str],
    buckets: int = 65536,
    prefix: str = "prev_",
    frequent: list[int] | None = None,
) -> DataFrame:
    """One row per input row: ``key``, ``order``, ``values``, then ``prefix + v`` for each value
    (the previous row's value, NULL when there is none) and ``has_previous``.

    The previous row is the one just before it in ``order`` ascending with NULLs first, within
    the same ``key`` (NULL is a key of its own); gaps in ``order`` are ignored. ``frequent`` is what
    ``frequent_groups`` found in the same rows; without it, every group may be a hot one.
    """
    if frequent is not None:
        is_frequent = _group(key).isin(frequent) if frequent else F.lit(False)
        # Ties come in the same order as below.
        ties = [F.pmod(F.xxhash64(*values), F.lit(buckets)), *(F.col(v).asc_nulls_first() for v in values)]
        before = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_first(), *ties)
        plain = df.where(~is_frequent).select(
            key,
            order,
            *values,
            *[F.lag(v).over(before).alias(prefix + v) for v in values],
            F.lag(F.lit(True), 1, False).over(before).alias("has_previous"),
        )
        return plain.unionByName(previous_values(df.where(is_frequent), key, order, values, buckets, prefix)) if frequent else plain

    sub = "_sub"
    blocks = collapse_copies(df, [key, order, *values])
    blocks = blocks.withColumn(sub, F.pmod(F.xxhash64(*values), F.lit(buckets)))

    inner = Window.partitionBy(key, order, sub).orderBy(*[F.col(v).asc_nulls_first() for v in values])
    blocks = blocks.select(
        key,
        order,
        *values,
        COPIES,
        sub,
        *[F.lag(v).over(inner).alias("_p_" + v) for v in values],
        F.row_number().over(inner).alias("_rn"),
        F.lead(F.lit(1)).over(inner).isNull().alias("_is_last"),
    )

    # Entries inside a sub-bucket already know their predecessor.
    inside = blocks.where((F.col("_rn") > 1) & ~F.col("_is_last")).select(
        key, order, *values, COPIES, *["_p_" + v for v in values], F.lit(True).alias("_p_has")
    )
    # Boundary entries: the first one takes the previous boundary entry, which is the last entry
    # of the previous sub-bucket of the same key.
    outer = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_first(), F.col(sub), F.col("_rn"))
    edges = blocks.where((F.col("_rn") == 1) | F.col("_is_last")).select(
        key,
        order,
        *values,
        COPIES,
        "_rn",
        *["_p_" + v for v in values],
        *[F.lag(v).over(outer).alias("_o_" + v) for v in values],
        F.lag(F.lit(1)).over(outer).isNotNull().alias("_o_has"),
    )
    first = F.col("_rn") == 1
    edges = edges.select(
        key,
        order,
        *values,
        COPIES,
        *[F.when(first, F.col("_o_" + v)).otherwise(F.col("_p_" + v)).alias("_p_" + v) for v in values],
        F.when(first, F.col("_o_has")).otherwise(F.lit(True)).alias("_p_has"),
    )
    entries = inside.unionByName(edges)

    # Copy 1 of an entry sees the entry before it; copies 2..n see an identical row.
    expanded = expand_copies(entries, COPIES, index_col="_copy")
    first_copy = F.col("_copy") == 1
    return expanded.select(
        key,
        order,
        *values,
        *[F.when(first_copy, F.col("_p_" + v)).otherwise(F.col(v)).alias(prefix + v) for v in values],
        F.when(first_copy, F.col("_p_has")).otherwise(F.lit(True)).alias("has_previous"),
    )

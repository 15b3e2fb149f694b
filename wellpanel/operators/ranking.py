"""Competition ranking (1 + number of strictly larger values) within groups, safe against hot
groups.

Exact copies are collapsed map-side and ranks are computed on one row per distinct value of a
group, then joined back. A group with very many distinct values is additionally cut into
value ranges at approximate quantiles (a sketch aggregated map-side): values are ranked inside
their range, and the ranges above contribute their row counts from a small per-range table.
No task ever sorts all values of a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellpanel.operators.copies import COPIES, collapse_copies, expand_copies
from wellpanel.operators.core import join_null_safe
from wellpanel.operators.sizing import broadcast_if_small

# Groups with more distinct values than this are ranked in value ranges.
HOT_DISTINCT_VALUES = 100_000
# Number of value ranges a hot group is cut into.
RANGES = 1_000


def rank_descending(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    carry_cols: list[str],
    rank_col: str = "rank",
    size_col: str = "n_in_group",
    hot_distinct: int = HOT_DISTINCT_VALUES,
    ranges: int = RANGES,
) -> DataFrame:
    """Rank rows by ``value_col`` descending within ``group_cols`` (NULL parts form groups).

    ``rank_col`` is 1 plus the number of rows of the group with a strictly larger value: ties
    share a rank and the next rank is skipped. NaN ranks above every number. ``size_col`` counts
    the group's rows. Output: ``carry_cols`` (which include the group and value columns), rank
    and size, one row per input row.
    """
    v = F.col(value_col)
    blocks = collapse_copies(df, carry_cols)
    values = blocks.groupBy(*group_cols, value_col).agg(F.sum(COPIES).alias("_n"))

    # Range boundaries, only for groups with very many distinct values.
    sizes = values.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_distinct"))
    hot = sizes.where(F.col("_distinct") > hot_distinct).select(*group_cols)
    finite = v.isNotNull() & ~F.isnan(v)
    cuts = [i / ranges for i in range(1, ranges)]
    bounds = join_null_safe(values.where(finite), hot, group_cols, "left_semi").groupBy(*group_cols).agg(
        F.percentile_approx(v, cuts, 10 * ranges).alias("_bounds")
    )
    values = join_null_safe(values, broadcast_if_small(bounds), group_cols, "left")
    # Range index: how many boundaries lie above the value, so larger values get smaller
    # indexes; NaN sits above every range; groups without boundaries are one range.
    above = F.size(F.filter(F.col("_bounds"), lambda b: b > v))
    values = values.withColumn(
        "_range", F.when(F.isnan(v), F.lit(-1)).otherwise(F.coalesce(F.when(F.col("_bounds").isNotNull(), above), F.lit(0)))
    ).drop("_bounds")

    # Rows in higher ranges of the same group (one row per range: small).
    per_range = values.groupBy(*group_cols, "_range").agg(F.sum("_n").alias("_rn"))
    higher = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = per_range.select(
        *group_cols,
        "_range",
        F.coalesce(F.sum("_rn").over(higher), F.lit(0)).alias("_above_ranges"),
        F.sum("_rn").over(Window.partitionBy(*group_cols)).alias("_size"),
    )
    # Rows with larger values inside the same range.
    inside = Window.partitionBy(*group_cols, "_range").orderBy(v.desc())
    values = values.select(
        *group_cols,
        value_col,
        "_range",
        F.coalesce(F.sum("_n").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_above_inside"),
    )
    ranks = join_null_safe(values, per_range, [*group_cols, "_range"]).select(
        *group_cols,
        value_col,
        (F.col("_above_ranges") + F.col("_above_inside") + 1).cast("long").alias(rank_col),
        F.col("_size").cast("long").alias(size_col),
    )
    keys = [*group_cols, value_col]
    joined = join_null_safe(blocks, ranks, keys).select(*carry_cols, rank_col, size_col, COPIES)
    return expand_copies(joined)

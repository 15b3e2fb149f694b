"""Projection and NULL filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, mapping: dict[str, str] | list[tuple[str, str]]) -> DataFrame:
    """Select, reorder and rename columns: ``{old: new}`` in output order."""
    pairs = mapping.items() if isinstance(mapping, dict) else mapping
    return df.select(*[F.col(old).alias(new) for old, new in pairs])


def require_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows where every listed column is non-NULL. NaN counts as present, so this is not
    ``dropna`` (which also drops NaN)."""
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping the left side's key columns.

    The right side's keys are renamed first, so the two sides may derive from the same
    DataFrame without ambiguous columns. Non-key column names must not collide.
    """
    renamed = right.select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    joined = left.join(renamed, cond, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*[f"_key_{k}" for k in keys])

"""Pure ``Column -> Column`` helpers. All are built-in Spark expressions, so they stay inside
whole-stage code generation and never call Python per row.

Spark runs in ANSI mode by default, where ``x / 0`` raises. Every division here is therefore
either guarded or a ``try_divide``, so results do not depend on the session's ANSI setting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellpanel.schema import KEY_SEPARATOR, NULL_KEY_TOKEN


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column) -> Column:
    """Deterministic row key: lower-case hex MD5 of the parts joined by ``-``.

    Each part is cast to text and a NULL part becomes a fixed placeholder, so NULL keys still
    get a key and equal parts always give equal keys. ``concat_ws`` alone would skip NULLs.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TOKEN)) for c in cols]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def zero_filled_sum(*cols: str | Column) -> Column:
    """Sum of the columns with NULL counted as 0, added left to right; 0 when all are NULL."""
    terms = [F.coalesce(_col(c), F.lit(0.0)) for c in cols]
    return reduce(lambda a, b: a + b, terms)


def non_null_count(*cols: str | Column) -> Column:
    """How many of the columns are non-NULL (a NaN counts as present)."""
    terms = [_col(c).isNotNull().cast("long") for c in cols]
    return reduce(lambda a, b: a + b, terms)


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """``a / b`` that gives NULL instead of failing on a zero divisor."""
    return F.try_divide(_col(a), _col(b))


def row_mean(*cols: str | Column) -> Column:
    """Mean of whichever columns are present in the row; NULL when none is."""
    return safe_divide(zero_filled_sum(*cols), non_null_count(*cols).cast("double"))


def deflate(value: str | Column, pct: str | Column, strict: bool = True) -> Column:
    """``value / (1 + pct / 100)``: a nominal value deflated by a percentage growth rate.

    NULL when either input is NULL. A rate of exactly -100 makes the divisor zero: with
    ``strict`` (the default) such a row with a non-NULL value fails the job, as a plain
    division would; otherwise it gives NULL.
    """
    v, p = _col(value), _col(pct)
    divisor = F.lit(1.0) + p / F.lit(100.0)
    quotient = F.try_divide(v, divisor)
    if not strict:
        return quotient
    return F.when(
        v.isNotNull() & (divisor == F.lit(0.0)),
        F.raise_error(F.lit("deflator of -100 makes real GDP a division by zero")),
    ).otherwise(quotient)


def deflation_guard(value: str | Column, pct: str | Column) -> Column:
    """A predicate that is true for every row, and fails the job on a row whose value is
    present and whose rate is exactly -100 (a zero divisor when deflating).

    As a filter it is evaluated even when no later step uses the deflated value, which a
    projected column would not be once the optimizer prunes it.
    """
    v, p = _col(value), _col(pct)
    bad = v.isNotNull() & (F.lit(1.0) + p / F.lit(100.0) == F.lit(0.0))
    return F.when(bad, F.raise_error(F.lit("deflator of -100 makes real GDP a division by zero"))).otherwise(
        F.lit(True)
    )


def ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b`` with a zero divisor giving NULL; negative divisors are used as they are."""
    return safe_divide(a, b)


def is_finite(c: str | Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    x = _col(c)
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf")))
    )


def band(c: str | Column, bands: list[tuple[float, str]], default: str) -> Column:
    """Label by the first strict lower bound the value exceeds; NULL and NaN take the default.

    Spark orders NaN above every number, so NaN is excluded explicitly.
    """
    x = _col(c)
    usable = x.isNotNull() & ~F.isnan(x)
    out = None
    for threshold, label in bands:
        cond = usable & (x > F.lit(float(threshold)))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))

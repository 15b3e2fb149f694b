"""Column expressions used by the panel models."""

from wellpanel.functions.expressions import (
    band,
    deflate,
    deflation_guard,
    is_finite,
    non_null_count,
    ratio,
    row_mean,
    safe_divide,
    surrogate_key,
    zero_filled_sum,
)

__all__ = [
    "band",
    "deflate",
    "deflation_guard",
    "is_finite",
    "non_null_count",
    "ratio",
    "row_mean",
    "safe_divide",
    "surrogate_key",
    "zero_filled_sum",
]

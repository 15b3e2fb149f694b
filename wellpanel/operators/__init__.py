"""Reusable DataFrame operators: projection, NULL filters, skew-safe ordered lookups and ranks,
and size-checked broadcasts."""

from wellpanel.operators.core import join_null_safe, project, require_not_null
from wellpanel.operators.copies import collapse_copies, expand_copies
from wellpanel.operators.hash_filters import without_keys
from wellpanel.operators.ordered import frequent_groups, previous_values
from wellpanel.operators.ranking import rank_descending

__all__ = [
    "collapse_copies",
    "expand_copies",
    "frequent_groups",
    "previous_values",
    "join_null_safe",
    "project",
    "rank_descending",
    "require_not_null",
    "without_keys",
]

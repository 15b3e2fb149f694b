"""Bloom filters over hashes, for the text operators."""

from wellpanel.operators.hash_filters import MAX_BITS, HashFilter, hash_filter

__all__ = ["MAX_BITS", "HashFilter", "hash_filter"]

"""Operators that prepare text for language-model training: deduplication, cleaning,
archives, search, scoring and packing."""

"""Operators that prepare language-model training data: filtering,
near-duplicate grouping, tokenising, packing, scoring and search."""

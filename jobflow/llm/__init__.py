"""Operators for preparing text corpora: deduplication, filtering, scoring,
search and packing."""

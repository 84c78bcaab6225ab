"""Operators that prepare a text corpus for training: deduplication, filters, mixing, tokens."""

"""NFT id lists: the space-separated text form and its array form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_ids(text: Column) -> Column:
    """Distinct non-empty ids of a space-separated list; NULL or '' gives an empty array.

    Ids are exact text: '01' and '1' differ.
    """
    pieces = F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), "")
    return F.array_distinct(pieces)


def join_ids(ids: Column) -> Column:
    """Sorted by code point and joined by one space; an empty array gives ''."""
    return F.array_join(F.array_sort(F.coalesce(ids, F.array().cast("array<string>"))), " ")


def count_ids(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), " "), ""))

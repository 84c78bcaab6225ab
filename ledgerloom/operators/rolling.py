"""Roll a stored snapshot forward by the sums of new transfers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_changes(state: DataFrame, changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``keys`` with the sum of each of ``values`` in ``state`` and ``changes``; a key is once in each at most.

    The two are joined by equal keys, which a snapshot stored in buckets by these keys
    doesn't have to be shuffled for. Keys with a null equal nothing in a join, so they are
    grouped instead; the scan skips all row groups without nulls for it.
    """
    full = " AND ".join(f"`{k}` IS NOT NULL" for k in keys)
    old, new = state.where(full).alias("old"), changes.where(full).alias("new")
    zero = F.lit(0)
    joined = old.join(new, list(keys), "full").select(
        *keys, *[(F.coalesce(F.col(f"old.{v}"), zero) + F.coalesce(F.col(f"new.{v}"), zero)).alias(v) for v in values])
    rest = state.where(f"NOT ({full})").unionByName(changes.where(f"NOT ({full})"))
    return joined.unionByName(rest.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values]))

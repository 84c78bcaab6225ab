"""Connected components of a link table, by joins whose work shrinks to a few stars."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import settle


def components(links: DataFrame) -> DataFrame:
    """Columns node and component (the smallest node reachable) for every node of ``links``.

    ``links`` has two long columns, a and b. Each round hangs the larger neighbours of a
    node, then the smaller ones, on the smallest of them, until every component is a star
    around its smallest node. Links are pairs of a node and a partial minimum, never all
    pairs of a group, and the joins may be split where one node has many links.
    """
    stars = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()) != state:
        if not now[0]:
            break
        state = now
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = _hang(both, both.groupBy("a").agg(F.min("b").alias("least"))).where("b > a")
        large = hung.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = _hang(large, least).where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = settle(small.union(least.withColumnRenamed("least", "b")).distinct())
    ends = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.union(stars.select("b", "b").distinct())


def _hang(links: DataFrame, least: DataFrame) -> DataFrame:
    return links.join(least, "a")


def smallest_linked(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id reachable from each row and column of a block of links.

    ``linked`` is a matrix of truth values; ``rows`` and ``columns`` are the ids.
    """
    last = np.iinfo(np.int64).max
    while True:
        below = np.minimum(columns, np.where(linked, rows[:, None], last).min(axis=0, initial=last))
        beside = np.minimum(rows, np.where(linked, below, last).min(axis=1, initial=last))
        if (below == columns).all() and (beside == rows).all():
            return rows, columns
        rows, columns = beside, below

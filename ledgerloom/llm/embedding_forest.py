"""Near-duplicate embeddings, found in the leaves of a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction. Vectors near a split
go to both sides, so near-duplicates are rarely parted, and hardly ever in all trees.
Vectors are compared within leaves only, and every link is checked by its cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import components, smallest_linked
from ledgerloom.llm.corpus import plain_id, read, settle, sortable_id

TREES = 8
LEAST_COSINE = 0.98
#: The trees are fitted on so many vectors at most, the first in the order of a hash.
SAMPLE = 20_000
#: A leaf is split while it is expected to hold more vectors than this.
LEAF_ROWS = 2000
#: Larger leaves are compared in tiles of about this many vectors a side.
TILE_ROWS = 1000
#: Width of the overlap on each side of a split, in standard deviations of how far the
#: projections of two vectors at the least cosine lie apart.
OVERLAP = 0.6


@dataclass
class Tree:
    """Splits by node number; the children of node n are 2n and 2n + 1."""

    splits: dict[int, tuple[np.ndarray, float]] = field(default_factory=dict)

    def grow(self, vectors: np.ndarray, stands_for: float, random: np.random.Generator, node: int = 1) -> None:
        if len(vectors) * stands_for <= LEAF_ROWS or len(vectors) < 32:
            return
        direction = random.standard_normal(vectors.shape[1])
        direction /= np.linalg.norm(direction)
        along = vectors @ direction
        middle = float(np.median(along))
        if not 0 < (along > middle).sum() < len(along):
            return
        self.splits[node] = direction, middle
        self.grow(vectors[along <= middle], stands_for, random, 2 * node)
        self.grow(vectors[along > middle], stands_for, random, 2 * node + 1)

    def leaves(self, vectors: np.ndarray, overlap: float) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the numbers of the vectors that belong to it."""
        open_nodes = [(1, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if node not in self.splits:
                yield node, rows
                continue
            direction, middle = self.splits[node]
            along = vectors[rows] @ direction
            open_nodes += [(2 * node, rows[along <= middle + overlap]), (2 * node + 1, rows[along > middle - overlap])]


def _units(lists: pa.Array, width: int | None = None) -> np.ndarray:
    """The vectors at length 1, in double precision, filled up with zeros to a common width."""
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width or int(sizes.max(initial=1))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)  # no overflow in the squares
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """True for a vector without null or non-finite components that isn't zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_forest(classes: DataFrame, trees: int = TREES, sample: int = SAMPLE, seed: int = 11) -> tuple[list[Tree], int]:
    """Trees fitted on a sample of the vectors, and the greatest length of a vector."""
    whole = classes.agg(F.count("*"), F.max(F.size("vector"))).head()
    rows = classes.select("vector").orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()["vector"].combine_chunks()
    forest = [Tree() for _ in range(trees)]
    if len(rows):
        units, random = _units(rows, whole[1]), np.random.default_rng(seed)
        for tree in forest:
            tree.grow(units, whole[0] / len(rows), random)
    return forest, whole[1] or 1


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 least_cosine: float = LEAST_COSINE, trees: int = TREES) -> DataFrame:
    """One row for each row of ``vectors``: id, links (how many others are linked directly) and component.

    Only vectors of the same label and length are compared; a null label equals nothing.
    A pair is linked if its cosine, in double precision, is at least ``least_cosine``.
    Vectors that are null, zero, or hold null or non-finite components have no links. A
    component is named by the smallest id that links reach. A null id stands for one more
    vector after all others. Equal vectors are compared once, and pairs are counted in the
    first leaf that they share, so no list of pairs arises. Rows that share an id are in one
    component.
    """
    rows = vectors.select(sortable_id(vec_id).alias("id"), F.col(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    able = usable(F.col("vector")) & F.col("label").isNotNull()
    classes = settle(rows.where(able).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                     .withColumn("class", F.xxhash64("label", "vector", "id")))
    forest, width = fit_forest(classes, trees)
    overlap = OVERLAP * float(np.sqrt((2 - 2 * least_cosine) / width))

    @F.arrow_udf("array<long>")
    def leaves_of(batch: pa.Array) -> pa.Array:
        units = _units(batch, width)
        found = [(rows, np.full(len(rows), number << 40 | leaf))
                 for number, tree in enumerate(forest) for leaf, rows in tree.leaves(units, overlap)]
        owner, leaf = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((leaf, owner))
        ends = np.searchsorted(owner[order], np.arange(len(batch) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaf[order], pa.int64()))

    placed = settle(classes.withColumn("leaves", leaves_of("vector")).withColumn("dims", F.size("vector")))
    members = placed.withColumn("leaf", F.explode("leaves"))
    key = ["label", "dims", "leaf"]
    sizes = members.groupBy(key).count().select(*key, F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("parts"))
    part = F.pmod("class", "parts").cast("int")
    tiles = (members.join(sizes, key).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies, parts = (table[name].to_numpy() for name in ("id", "copies", "part"))
        units = _units(table["vector"].combine_chunks())
        first, second = parts == table["low"][0].as_py(), parts == table["high"][0].as_py()
        linked = units[first] @ units[second].T >= least_cosine
        one_part = bool((first == second).all())
        if one_part:
            np.fill_diagonal(linked, False)
        counted = linked & ~_met_before(table, first, second, linked)
        links = np.zeros(len(ids), dtype=np.int64)
        links[first] += counted @ copies[second]
        if not one_part:
            links[second] += copies[first] @ counted
        reached = ids.copy()
        rows, columns = smallest_linked(linked, ids[first], ids[second])
        reached[first], reached[second] = rows, np.minimum(columns, reached[second]) if one_part else columns
        some = (links > 0) | (reached != ids)
        return pa.table({"class": table["class"].filter(some), "id": ids[some], "links": links[some], "reached": reached[some]})

    found = settle(tiles.select(*key, "low", "high", "part", "class", "id", "copies", "vector", "leaves")
                   .groupBy(*key, "low", "high").applyInArrow(compare, "class long, id long, links long, reached long"))
    joined = components(found.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    known = (classes.join(found.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
             .join(joined, F.col("id") == F.col("node"), "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    return rows.join(known, ["label", "vector"], "left").select(
        "id", F.coalesce("links", F.lit(0)).cast("long").alias("links"), F.coalesce("component", "id").alias("component"))


def _met_before(table: pa.Table, first: np.ndarray, second: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """True for the linked pairs that share an earlier leaf, where they are counted."""
    here = table["leaf"][0].as_py()
    lists = table["leaves"].combine_chunks()
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    leaves = lists.flatten().to_numpy()
    busy = np.zeros(len(lists), dtype=bool)
    busy[np.flatnonzero(first)[linked.any(axis=1)]] = True
    busy[np.flatnonzero(second)[linked.any(axis=0)]] = True
    earlier = (leaves < here) & busy[owner]
    names, column = np.unique(leaves[earlier], return_inverse=True)
    belongs = np.zeros((len(lists), len(names)), dtype=np.float32)
    belongs[owner[earlier], column] = 1
    return belongs[first] @ belongs[second].T > 0


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct links and group of near-duplicates for every embedding; the first of a group is kept."""
    return link_vectors(read(spark, data_dir, "embeddings")).select(
        plain_id("id").alias("vec_id"), F.col("links").alias("n_links"), plain_id("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))

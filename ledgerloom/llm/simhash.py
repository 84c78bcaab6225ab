"""SimHash near-duplicates, found around the words of covering codes.

A 64-bit fingerprint is cut into three blocks. If two fingerprints differ in at most
``MOST_BITS`` bits, they differ in at most one bit of some block. Each block has a
covering code as anchors: every value lies within the code's radius of an anchor. A
fingerprint goes to its nearest anchor, and also to every anchor within the radius plus
one bit, so that one of the pair meets the other at its own nearest anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import components, smallest_linked
from ledgerloom.llm.corpus import fresh, plain_id, read, settle, sortable_id

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
#: An anchor with more fingerprints is compared in tiles of about this many a side.
TILE_ROWS = 2000
HASHES_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of the word shingles of a text; zero for a text without words."""
    import xxhash

    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    n = max(1, len(words) - shingle + 1) if words else 0
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[starts[i]:starts[min(i + shingle, len(words))] - 1], SEED)
                           for i in range(at, min(n, at + HASHES_AT_ONCE))], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


@dataclass
class CoveringCode:
    """A linear code over ``bits`` bits from position ``shift`` on, given by the syndrome of each bit."""

    shift: int
    bits: int
    syndromes: np.ndarray
    radius: int

    def __post_init__(self) -> None:
        """For every syndrome, the changes of up to radius + 1 bits that lead to an anchor."""
        changes: list[list[int]] = [[] for _ in range(1 << int(self.syndromes.max()).bit_length())]
        for weight in range(self.radius + 2):
            for places in combinations(range(self.bits), weight):
                changes[int(np.bitwise_xor.reduce(self.syndromes[list(places)], initial=0))].append(sum(1 << p for p in places))
        self.counts = np.array([len(c) for c in changes])
        self.changes = np.zeros((len(changes), self.counts.max()), dtype=np.int64)
        for row, found in zip(self.changes, changes, strict=True):
            row[:len(found)] = found

    def anchors(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row number, anchor, and whether it is the row's nearest, for all anchors in reach."""
        values = (prints.view(np.uint64) >> np.uint64(self.shift)).astype(np.int64) & ((1 << self.bits) - 1)
        syndrome = np.zeros(len(values), dtype=np.int64)
        for place, of in enumerate(self.syndromes):
            syndrome ^= np.where(values >> place & 1, of, 0)
        rows, which = np.nonzero(np.arange(self.changes.shape[1]) < self.counts[syndrome][:, None])
        return rows, values[rows] ^ self.changes[syndrome[rows], which], which == 0


def covering_codes() -> list[CoveringCode]:
    """Two binary Golay codes of 23 bits, and for the last 18 bits Hamming codes of 15 and 3 bits."""
    golay, value = [], 1
    for _ in range(23):
        golay.append(value)
        value <<= 1
        if value >> 11:
            value ^= 0b101011100011
    hamming = [*range(1, 16), *(i << 4 for i in range(1, 4))]
    return [CoveringCode(0, 23, np.array(golay), 3), CoveringCode(23, 23, np.array(golay), 3),
            CoveringCode(46, 18, np.array(hamming), 2)]


def link_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links a, b that join all fingerprints that differ in at most ``most_bits`` bits.

    ``prints`` has distinct long fingerprints (print) with an id each (id). Within an anchor,
    every fingerprint is linked to the smallest id it reaches there, not to all others.
    """
    if most_bits > MOST_BITS:
        raise ValueError(f"the codes find pairs of up to {MOST_BITS} different bits")
    codes = covering_codes()

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, ids = (batch[name].to_numpy(zero_copy_only=False) for name in ("print", "id"))
            for number, code in enumerate(codes):
                rows, anchors, nearest = code.anchors(values)
                yield pa.record_batch({"anchor": (anchors * len(codes) + number).astype(np.int32), "near": nearest,
                                       "print": values[rows], "id": ids[rows]})

    placed = prints.select("print", "id").mapInArrow(reach, "anchor int, near boolean, print long, id long")
    # The codes have 3 * 4096 words in all, however many documents there are.
    sizes = placed.groupBy("anchor").count().select("anchor", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    split = placed.join(F.broadcast(sizes), "anchor")
    tiles = (split.where("near").select("anchor", "near", "print", "id", part.alias("row"), others.alias("column"))
             .union(split.select("anchor", F.lit(False), "print", "id", others.alias("row"), part.alias("column"))))

    def compare(rows: pa.Table) -> pa.Table:
        values, ids, near = (rows[name].to_numpy() for name in ("print", "id", "near"))
        values = values.view(np.uint64)  # of a negative number, bitwise_count takes the absolute value
        linked = np.bitwise_count(values[near][:, None] ^ values[~near]) <= most_bits
        return pa.table({"a": np.concatenate([ids[near], ids[~near]]),
                         "b": np.concatenate(smallest_linked(linked, ids[near], ids[~near]))})

    return tiles.groupBy("anchor", "row", "column").applyInArrow(compare, "a long, b long").where("a <> b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                    most_bits: int = MOST_BITS) -> DataFrame:
    """One row for each row of ``docs``: id, print (the fingerprint) and component.

    Documents are linked if their fingerprints differ in at most ``most_bits`` bits; a
    component is named by the smallest id that links reach. Texts that are null or have no
    words have fingerprint zero and are linked like any other. A null id stands for one
    more document after all others.
    """
    @F.arrow_udf("long")
    def print_of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py(), shingle) for x in texts], pa.int64())

    rows = settle(docs.select(sortable_id(doc_id).alias("id"), print_of(F.col(text)).alias("print")))
    prints = settle(rows.groupBy("print").agg(F.min("id").alias("id")))
    found = components(link_fingerprints(prints, most_bits))
    named = (prints.join(found, F.col("id") == F.col("node"), "left")
             .select("print", F.coalesce("component", "id").alias("component")))
    return rows.join(named, "print").select("id", "print", "component")


def keep_first(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the document of the smallest id from each group of near-duplicates.

    Of rows that share that id, one stays. All columns are kept as they are.
    """
    order = fresh(docs, "order")
    first = near_duplicates(docs, doc_id, text).where("id = component").select(F.col("id").alias(order)).distinct()
    return (docs.withColumn(order, sortable_id(doc_id)).join(first, order, "left_semi")
            .dropDuplicates([order]).drop(order))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates for every document."""
    return near_duplicates(read(spark, data_dir, "documents")).select(
        plain_id("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        plain_id("component").alias("component_id"))

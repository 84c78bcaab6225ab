"""Remove long passages of words that an earlier text already holds.

The corpus is a de Bruijn graph: every window of ``WINDOW`` words is an edge. An edge's
least 6-word hash names the bucket it is counted in, so the edges of one path mostly
share a bucket and travel as one run: a bucket gets runs, not single edges. There, an
edge that also starts at an earlier source coordinate is repeated, and repeated edges
that follow one another are compacted into paths. Joined back by document, the paths say
which words to drop.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import windows
from ledgerloom.llm.corpus import fresh, read, sortable_id

WINDOW = 20
KMER = 6
#: Buckets for each shuffle partition; a bucket is one group in memory.
BUCKETS_PER_PARTITION = 2
#: So much text is searched for repeats before anything is sent to the buckets.
PORTION_BYTES = 8_000_000


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    import xxhash

    number = lru_cache(maxsize=1_000_000)(xxhash.xxh64_intdigest)
    return [np.fromiter(map(number, text.split()), dtype=np.uint64) for text in texts]


def least_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """For every window, the least hash of ``KMER`` words within it."""
    if len(words) < window:
        return np.zeros(0, dtype=np.uint64)
    return windows.sliding_least(windows.window_hashes(words, KMER), window - KMER + 1)


def edges_of(ids: np.ndarray, texts: list[bytes], buckets: int, window: int, hot: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The edges of some documents by bucket; of equal edges here, only the first.

    The others are known to be repeated. They come as runs without hashes.
    """
    words = word_hashes(texts)
    lengths = np.array([len(w) for w in words])
    edges = windows.window_hashes(np.concatenate(words), window)
    if not len(edges):
        return
    least = windows.spread(least_hashes(np.concatenate(words), window), hot, lambda: edges)
    counts = np.maximum(lengths - window + 1, 0)
    inside = windows.expand(np.cumsum(lengths) - lengths, counts)
    owner = np.repeat(np.arange(len(ids)), counts)
    offsets = np.array([windows.part_of_id(text) for text in texts])
    at = windows.expand(offsets, counts)
    edges, bucket, doc = edges[inside], (least[inside] % np.uint64(buckets)).astype(np.int32), ids[owner]

    order = np.argsort(edges, kind="stable")
    new = np.ones(len(order), dtype=bool)
    new[1:] = edges[order[1:]] != edges[order[:-1]]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    repeated = np.zeros(len(order), dtype=bool)
    repeated[order] = (doc[first] != doc[order]) | (at[first] != at[order])
    yield from _rows(np.zeros(repeated.sum(), dtype=np.int32), doc[repeated], at[repeated], None, int(ids[0]) % buckets)
    sent = np.zeros(len(order), dtype=bool)
    sent[order[new]] = True
    chosen = np.flatnonzero(sent)[np.argsort(bucket[sent], kind="stable")]
    yield from _rows(bucket[chosen], doc[chosen], at[chosen], edges[chosen], 0)


SENT = pa.schema([("bucket", pa.int32()), ("edges", pa.list_(pa.int64())), ("ids", pa.list_(pa.int64())),
                  ("starts", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32()))])
SENT_SQL = "bucket int, edges array<long>, ids array<long>, starts array<long>, lengths array<int>"


def _rows(bucket: np.ndarray, doc: np.ndarray, at: np.ndarray, edges: np.ndarray | None, add: int) -> Iterator[pa.RecordBatch]:
    """One row for each bucket, with its runs."""
    if not len(bucket):
        return
    first, lengths = windows.runs_of(doc, at, bucket)
    names, starts = np.unique(bucket, return_index=True)
    run_ends = pa.array(np.append(np.searchsorted(first, starts), len(first)), pa.int32())
    edge_ends = pa.array(np.append(starts, len(bucket)) if edges is not None else np.zeros(len(names) + 1), pa.int32())
    values = edges.view(np.int64) if edges is not None else np.zeros(0, dtype=np.int64)
    lists = [pa.ListArray.from_arrays(edge_ends, pa.array(values))] + [
        pa.ListArray.from_arrays(run_ends, pa.array(x)) for x in (doc[first], at[first], lengths.astype(np.int32))]
    yield pa.RecordBatch.from_arrays([pa.array(names + add, pa.int32()), *lists], schema=SENT)


def repeated_edges(table: pa.Table) -> pa.Table:
    """The runs of a bucket's edges that also start at an earlier coordinate."""
    table = table.combine_chunks()
    flat = lambda rows, name: rows[name].combine_chunks().flatten().to_numpy()
    counted = pa.array(table["edges"].combine_chunks().value_lengths().to_numpy() > 0)
    known, asked = table.filter(pc.invert(counted)), table.filter(counted)
    ids, starts, lengths = (flat(asked, name) for name in ("ids", "starts", "lengths"))
    begins = np.cumsum(lengths) - lengths
    order = np.lexsort((starts, ids))
    edges = flat(asked, "edges")[windows.expand(begins[order], lengths[order])]
    doc, at = np.repeat(ids[order], lengths[order]), windows.expand(starts[order], lengths[order])
    by_edge = np.argsort(edges, kind="stable")
    new = np.ones(len(edges), dtype=bool)
    new[1:] = edges[by_edge[1:]] != edges[by_edge[:-1]]
    first = by_edge[np.maximum.accumulate(np.where(new, np.arange(len(edges)), 0))] if len(edges) else by_edge
    repeated = np.zeros(len(edges), dtype=bool)
    repeated[by_edge] = (doc[first] != doc[by_edge]) | (at[first] != at[by_edge])
    doc, at = doc[repeated], at[repeated]
    run, size = windows.runs_of(doc, at) if len(doc) else (np.zeros(0, dtype=np.int64),) * 2
    return pa.table({"id": np.concatenate([flat(known, "ids"), doc[run]]),
                     "start": np.concatenate([flat(known, "starts"), at[run]]),
                     "n": np.concatenate([flat(known, "lengths"), size]).astype(np.int32)})


def drop_repeated_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", into: str = "words",
                        window: int = WINDOW) -> DataFrame:
    """``docs`` with ``text`` less the words of repeated windows, joined by single spaces.

    A window is ``window`` consecutive words of one document. Its words go if the same
    words also start earlier: in a document with a smaller id, or earlier in the same one.
    Struct column ``into`` has n_words and n_removed. A null text counts as empty. Rows
    with a null id count as one more document after all others. Different texts that share
    an id are parts of one document, in an order set by a hash; equal rows are one text.
    Other columns stay; a column named ``into`` is replaced.
    """
    order, whole, runs = (fresh(docs, name) for name in ("order", "whole", "runs"))
    buckets = BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.withColumn(order, sortable_id(doc_id)).withColumn(whole, F.coalesce(F.col(text), F.lit("")))

    hot = windows.hot_hashes(rows, order, whole, lambda texts: least_hashes(word_hashes(texts)[0], window))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in windows.parts(batch.column(0), batch.column(1), PORTION_BYTES):
                yield from edges_of(ids, texts, buckets, window, hot)

    found = (rows.select(order, whole).mapInArrow(send, SENT_SQL)
             .groupBy("bucket").applyInArrow(repeated_edges, windows.RUNS))

    @F.arrow_udf("struct<text: string, n_words: long, n_removed: long>")
    def without(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for value, runs in zip(texts, lists, strict=True):
            raw = value.as_py().encode()
            words = raw.split()
            drop = windows.covered(windows.run_array(runs), windows.part_of_id(raw), window, len(words))
            out.append((b" ".join([w for w, gone in zip(words, drop.tolist(), strict=True) if not gone]).decode(),
                        len(words), int(drop.sum())))
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.int64())], names=["text", "n_words", "n_removed"])

    return (windows.with_runs(rows, order, found, runs).withColumn(runs, without(whole, runs))
            .withColumn(text, F.col(runs)["text"])
            .withColumn(into, F.struct(F.col(runs)["n_words"].alias("n_words"), F.col(runs)["n_removed"].alias("n_removed")))
            .select(*[f"`{c}`" for c in docs.columns if c != into], into))


def unrepeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of words that start earlier in the corpus."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_words(docs).select("doc_id", "words.n_words", "words.n_removed",
                                            F.sha2(F.col("text"), 256).alias("kept_sha256"))

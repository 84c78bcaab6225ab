"""Hashes of all windows of a sequence, and the spans that windows cover."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ODD = 0x9E3779B97F4A7C15

#: Documents looked at for hot hashes, and the fewest of them that make a hash hot.
SAMPLE, HOT_DOCS = 1000, 8

#: Runs of windows: document, first window, number of windows.
RUNS = "id long, start long, n int"


def window_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive items, from hashes of fewer."""
    if len(items) < size:
        return np.zeros(0, dtype=np.uint64)
    # Hashes of doubling widths; those that make up ``size`` are joined from the right.
    power, width, done = items.astype(np.uint64), 1, 0
    hashes = np.zeros(len(items) - size + 1, dtype=np.uint64)
    while True:
        if size & width:
            part = power[size - done - width:][:len(hashes)]  # the last items not yet in
            hashes += part * np.uint64(pow(ODD, done, 1 << 64))
            done += width
        if done == size:
            hashes *= np.uint64(0xD6E8FEB86659FD93)
            return hashes ^ hashes >> np.uint64(32)
        power = power[:-width] * np.uint64(pow(ODD, width, 1 << 64)) + power[width:]
        width *= 2


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def runs_of(ids: np.ndarray, starts: np.ndarray, *more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive starts with equal ids (and equal ``more``)."""
    breaks = np.ones(len(ids), dtype=bool)
    breaks[1:] = (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + 1)
    for values in more:
        breaks[1:] |= values[1:] != values[:-1]
    first = np.flatnonzero(breaks)
    return first, np.diff(first, append=len(ids))


def expand(starts: np.ndarray, lengths: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """All numbers of the given runs."""
    ends = np.cumsum(lengths)
    numbers = np.arange(ends[-1] if len(ends) else 0, dtype=dtype)
    numbers += np.repeat((starts - ends + lengths).astype(dtype), lengths)
    return numbers


def parts(ids: pa.Array, texts: pa.Array, most_bytes: int, *more: pa.Array) -> Iterator[tuple]:
    """Ids, texts (and ``more``) in ascending order of ids, in portions of about ``most_bytes``."""
    order = np.argsort(ids.to_numpy(zero_copy_only=False), kind="stable")
    ids, texts, *more = (x.take(pa.array(order)) for x in (ids, texts.cast(pa.large_binary()), *more))
    portion = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // most_bytes
    edges = [0, *np.flatnonzero(np.diff(portion)) + 1, len(ids)] if len(ids) else [0]
    for low, high in pairwise(edges):
        yield ids[low:high].to_numpy(zero_copy_only=False), texts[low:high].to_pylist(), *(x[low:high] for x in more)


def hot_hashes(docs: DataFrame, order: str, text: str, least_of: Callable[[list[bytes]], np.ndarray]) -> np.ndarray:
    """Least hashes that at least a hundredth of the documents have, by a sample of ``SAMPLE`` documents.

    Windows with such a hash are dealt out by their own hashes instead, as a passage that
    very many documents share would otherwise gather all its surroundings in one bucket.
    Results don't depend on the sample. At most a hundred hashes for each hash of an average
    document reach the driver.
    """
    chosen = [row[0] for row in docs.select(order).orderBy(F.xxhash64(order), order).limit(SAMPLE).collect()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                yield pa.record_batch({"least": np.unique(least_of([value.as_py().encode()])).view(np.int64)})

    rows = (docs.where(F.col(order).isin(chosen)).select(text).mapInArrow(count, "least long")
            .groupBy("least").count().where(F.col("count") >= max(HOT_DOCS, len(chosen) // 100)).collect())
    return np.array([row[0] for row in rows], dtype=np.int64).view(np.uint64)


def spread(least: np.ndarray, hot: np.ndarray, own: Callable[[], np.ndarray]) -> np.ndarray:
    """``least``, but each window's own hash where the least one is hot."""
    change = np.flatnonzero(np.diff(least, prepend=~least[:1]))
    busy = np.repeat(np.isin(least[change], hot), np.diff(change, append=len(least)))
    return np.where(busy, own(), least) if busy.any() else least


#: Bits of a position within a text; a Spark string is shorter than 2 ** 31 bytes.
PLACE_BITS = 31


def part_of_id(text: bytes) -> int:
    """Tells apart the texts of rows that share an id: 32 bits of a hash that go above the positions."""
    import xxhash

    return (xxhash.xxh64_intdigest(text) & 0xFFFFFFFF) << PLACE_BITS


def covered(runs: np.ndarray, part: int, size: int, length: int) -> np.ndarray:
    """Which of ``length`` items lie in a window of ``size``, given rows of (start, n) of windows."""
    own = runs[runs[:, 0] >> PLACE_BITS == part >> PLACE_BITS] if len(runs) else runs.reshape(0, 2)
    marks = np.zeros(length + 1, dtype=np.int64)
    starts = own[:, 0] & (1 << PLACE_BITS) - 1
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + own[:, 1] + size - 1, -1)
    return np.cumsum(marks)[:-1] > 0


def with_runs(docs: DataFrame, order: str, runs: DataFrame, into: str) -> DataFrame:
    """``docs`` with the runs of their id as an array of (start, n), null where there are none."""
    lists = runs.groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias(into)).withColumnRenamed("id", order)
    return docs.join(lists, order, "left")


def run_array(runs: pa.Scalar) -> np.ndarray:
    """An array of (start, n) structs as a matrix."""
    if not runs.is_valid:
        return np.zeros((0, 2), dtype=np.int64)
    values = runs.values
    return np.stack([values.field(0).to_numpy(), values.field(1).to_numpy()], axis=1).astype(np.int64)

"""Remove byte strings that an earlier document already holds, with suffix arrays.

Two equal strings of ``WINDOW`` bytes have the same least ``GRAM``-byte hash. A document
is therefore cut into blocks, the runs of windows with one such hash. A first exchange
finds the hashes that several documents have; only their blocks travel on, and meet in
a bucket. Each bucket builds a suffix array by two-stage sorting: it sorts the suffixes
that are smaller than their successors, induces the order of all others by scanning the
buckets of first bytes, and reads the repeats off the common prefixes of neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm import windows
from ledgerloom.llm.corpus import fresh, read, sortable_id

WINDOW = 50
GRAM = 24
#: Buckets for each shuffle partition; a bucket is one group in memory.
BUCKETS_PER_PARTITION = 2
PORTION_BYTES = 3_000_000
#: Windows of a bucket that are sorted together.
WINDOWS_AT_ONCE = 1_000_000
#: Bytes of a text that are looked at together.
BYTES_AT_ONCE = 1 << 20
#: How texts, blocks and lists of hashes are compressed on their way through a shuffle.
CODEC = "zstd"


def rising_suffixes(text: np.ndarray, most: int = BYTES_AT_ONCE) -> np.ndarray:
    """Which suffixes are smaller than their successors: the next byte that differs from their first is larger.

    Slices of ``most`` bytes are taken from the end, as a run of equal bytes goes by what follows it.
    """
    rising = np.zeros(len(text) + 1, dtype=bool)  # the end counts as a smaller byte
    for low in reversed(range(0, len(text), most)):
        high = min(low + most, len(text))
        part = text[low:high + 1]
        changes = np.flatnonzero(part[1:] != part[:-1])
        up = np.append(part[changes + 1] > part[changes], rising[high])
        rising[low:high] = np.repeat(up, np.diff(changes, prepend=-1, append=high - low - 1))
    return rising[:-1]


def order_of_rows(columns: np.ndarray) -> np.ndarray:
    """Order by the first column, then the next: a column only sorts groups of rows that are equal so far and differ in it."""
    order = np.argsort(columns[0])
    values = columns[0][order]
    new = np.ones(len(order), dtype=bool)  # the first row of each group of equal ones
    new[1:] = values[1:] != values[:-1]
    for column in columns[1:]:
        values = column[order]
        differs = ~new
        differs[1:] &= values[1:] != values[:-1]
        if not differs.any():
            continue
        group = np.cumsum(new, dtype=np.int32) - 1
        mixed = np.zeros(group[-1] + 1, dtype=bool)
        mixed[group[differs]] = True
        at = np.flatnonzero(mixed[group])
        sub = at[np.lexsort((values[at], group[at]))]
        order[at], values[at] = order[sub], values[sub]
        new[1:] |= values[1:] != values[:-1]
    return order


def suffix_order(text: np.ndarray, needed: np.ndarray, depth: int, rising: np.ndarray | None = None) -> np.ndarray:
    """The ``needed`` positions of ``text`` in the order of the first ``depth`` bytes from there.

    Rising suffixes are sorted directly. A falling one begins with a byte no smaller than its successor's, so a scan over the first bytes in
    ascending order meets the successor first and appends the suffix to its own bucket.
    """
    size = len(text)
    rising = rising_suffixes(text) if rising is None else rising

    # A falling suffix needs the chain of its successors up to the first rising one.
    wanted = np.zeros(size + 1, dtype=bool)
    wanted[needed] = True
    reach = needed[~rising[needed]]
    while len(reach):
        reach = reach[reach + 1 < size] + 1
        reach = reach[~wanted[reach]]
        wanted[reach] = True
        reach = reach[~rising[reach]]
    direct = np.flatnonzero(wanted[:-1] & rising)
    wide = -(-depth // 8) * 8
    padded = np.concatenate([text, np.zeros(wide, dtype=np.uint8)])
    keys = np.lib.stride_tricks.sliding_window_view(padded, wide)[direct]
    keys[:, depth:] = 0
    direct = direct[order_of_rows(keys.view(">u8").T.astype(np.uint64, order="C"))]

    first = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if wanted[size - 1] and not rising[size - 1]:
        induced[text[size - 1]].append(np.array([size - 1]))
    placed = []
    for byte in range(256):
        sources = induced[byte]
        at = 0
        while at <= len(sources):  # the list grows where a run of this byte goes on
            chunk = sources[at] if at < len(sources) else direct[first[byte]:first[byte + 1]]
            at += 1
            placed.append(chunk)
            before = chunk[chunk > 0] - 1
            before = before[wanted[before] & ~rising[before]]
            bytes_before = text[before]
            order = np.argsort(bytes_before, kind="stable")
            names, starts = np.unique(bytes_before[order], return_index=True)
            for name, group in zip(names, np.split(before[order], starts[1:]), strict=False):
                induced[name].append(group)
    order = np.concatenate(placed)
    chosen = np.zeros(size, dtype=bool)
    chosen[needed] = True
    return order[chosen[order]]


def repeated_windows(text: np.ndarray, starts: np.ndarray, doc: np.ndarray, size: int, most: int = WINDOWS_AT_ONCE) -> np.ndarray:
    """Which of the windows at ``starts`` also occur in a document with a smaller number.

    Equal windows begin with equal bytes, so many windows are sorted in shares by their
    first bytes, of about ``most`` windows each.
    """
    shares = -(-len(starts) // most)
    if shares > 1:
        repeated, rising = np.zeros(len(starts), dtype=bool), rising_suffixes(text)
        share = np.zeros(len(starts), dtype=np.uint32)
        for step in range(0, min(size, 12), 2):
            share *= np.uint32(0x01000193)
            share += text[starts + step]
        share >>= np.uint32(7)
        share %= np.uint32(shares)
        for i in range(shares):
            own = np.flatnonzero(share == i)
            repeated[own] = _repeated(text, starts[own], doc[own], size, rising)
        return repeated
    return _repeated(text, starts, doc, size)


def _repeated(text: np.ndarray, starts: np.ndarray, doc: np.ndarray, size: int, rising: np.ndarray | None = None) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, dtype=bool)
    rank = np.empty(len(text), dtype=np.int32)
    rank[starts] = np.arange(len(starts), dtype=np.int32)
    order = suffix_order(text, starts, size, rising)
    view = np.lib.stride_tricks.sliding_window_view(text, size)
    new = np.ones(len(order), dtype=bool)
    for low in range(1, len(order), 1 << 18):  # common prefixes of neighbours, a slice at a time
        here = order[low - 1:low + (1 << 18)]
        strings = view[here]
        new[low:low + len(here) - 1] = (strings[1:] != strings[:-1]).any(axis=1)
    order = rank[order]
    first = np.flatnonzero(new)
    least = np.minimum.reduceat(doc[order], first) if len(first) else doc[:0]
    repeated = np.zeros(len(starts), dtype=bool)
    repeated[order] = doc[order] > np.repeat(least, np.diff(first, append=len(order)))
    return repeated


def least_hashes(text: np.ndarray, window: int) -> np.ndarray:
    """For every window, the least hash of ``GRAM`` bytes within it."""
    if len(text) < window:
        return np.zeros(0, dtype=np.uint64)
    return windows.sliding_least(windows.window_hashes(text, GRAM), window - GRAM + 1)


class Blocks:
    """The blocks of some documents: document, first window, number of windows, and least hash."""

    def __init__(self, ids: np.ndarray, texts: list[bytes], window: int, hot: np.ndarray):
        self.text = np.frombuffer(b"".join(texts), dtype=np.uint8)
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        counts = np.maximum(lengths - window + 1, 0)
        begins = np.cumsum(lengths) - lengths
        self.place = windows.expand(begins, counts)
        owner = np.repeat(np.arange(len(ids)), counts)
        least = windows.spread(least_hashes(self.text, window), hot, lambda: windows.window_hashes(self.text, window))[self.place]
        first, self.n = windows.runs_of(owner, self.place, least) if len(least) else (self.place, self.place)
        self.least, self.owner, self.place = least[first], owner[first], self.place[first]
        self.doc, self.offset = ids[self.owner], self.place - begins[self.owner]

    @property
    def key(self) -> np.ndarray:
        """Half of the least hash: enough within a bucket, where a chance match only costs time."""
        return (self.least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def shared(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have a key that several documents have, and the first entry of each key."""
    order = np.lexsort((docs, keys))
    new = np.ones(len(order), dtype=bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(order)) - 1
    several = np.zeros(len(order), dtype=bool)
    several[order] = np.repeat(docs[order[first]] != docs[order[last]], last - first + 1)
    return several, order[first]


def _lists(bucket: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket, with its entries of the columns as arrays."""
    order = np.argsort(bucket, kind="stable")
    ends = pa.array(np.searchsorted(bucket[order], np.arange(buckets + 1)), pa.int32())
    return pa.record_batch({"bucket": pa.array(np.arange(buckets), pa.int32())} | {
        name: pa.ListArray.from_arrays(ends, pa.array(values[order])) for name, values in columns.items()})


class Sent:
    """Digests of the blocks that a task has sent with their bytes, each with its least hash and smallest document."""

    def __init__(self) -> None:
        self.digests, self.least, self.doc = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def earlier(self, digests: np.ndarray, least: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Which blocks equal a sent one of a document with a smaller id."""
        if not len(self.digests):
            return np.zeros(len(digests), dtype=bool)
        at = np.minimum(np.searchsorted(self.digests, digests), len(self.digests) - 1)
        return (self.digests[at] == digests) & (self.least[at] == least) & (self.doc[at] < doc)

    def add(self, digests: np.ndarray, least: np.ndarray, doc: np.ndarray) -> None:
        digests, least, doc = (np.concatenate(both) for both in ((self.digests, digests), (self.least, least), (self.doc, doc)))
        order = np.lexsort((doc, digests))
        order = order[np.diff(digests[order], prepend=~digests[order[:1]]) != 0]
        self.digests, self.least, self.doc = digests[order], least[order], doc[order]


def copied(found: Blocks, chosen: np.ndarray, window: int, sent: Sent) -> np.ndarray:
    """Which of the chosen blocks equal one of a document with a smaller id, here or among those sent before."""
    import xxhash

    text = found.text.tobytes()
    ends = found.place + found.n + window - 1
    digests = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(found.place[chosen].tolist(), ends[chosen].tolist(), strict=True)],
                       dtype=np.uint64)
    doc, least = found.doc[chosen], found.least[chosen]
    order = np.lexsort((doc, least, digests))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (digests[order[1:]] != digests[order[:-1]]) | (least[order[1:]] != least[order[:-1]])
    first = np.flatnonzero(new)
    known = np.zeros(len(order), dtype=bool)
    known[order] = doc[order] > np.repeat(doc[order[first]], np.diff(first, append=len(order)))
    known |= sent.earlier(digests, least, doc)
    sent.add(digests[~known], least[~known], doc[~known])
    return known


def _known(found: Blocks, chosen: np.ndarray, start: np.ndarray, buckets: int) -> pa.RecordBatch:
    """The chosen blocks without their bytes; those that follow each other in a document are one."""
    doc, start, n = found.doc[chosen], start[chosen], found.n[chosen]
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + n[:-1]))[:len(doc)])
    n = np.add.reduceat(n, first) if len(first) else n
    rows = _lists((doc[first] % buckets).astype(np.int32), buckets, ids=doc[first], starts=start[first], lengths=n.astype(np.int32))
    return rows.append_column("bytes", pa.nulls(buckets, pa.binary()))


def _blocks(found: Blocks, chosen: np.ndarray, start: np.ndarray, bucket: np.ndarray, buckets: int, window: int) -> pa.RecordBatch:
    """The chosen blocks by bucket, with their bytes."""
    rows = _lists(bucket, buckets, ids=found.doc[chosen], starts=start[chosen], lengths=found.n[chosen].astype(np.int32))
    order = np.argsort(bucket, kind="stable")
    sizes = found.n[chosen[order]] + window - 1
    whole = found.text[windows.expand(found.place[chosen[order]], sizes)].tobytes()
    edges = np.append(0, np.cumsum(sizes))[np.searchsorted(bucket[order], np.arange(buckets + 1))].tolist()
    return rows.append_column("bytes", pa.array([pa.compress(whole[a:b], CODEC, asbytes=True) for a, b in pairwise(edges)], pa.binary()))


def _packed(bucket: np.ndarray, buckets: int, keys: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket, with its entries as compressed bytes; an id as its distance from the one before."""
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
    keys, ids = keys[order], ids[order]
    return pa.record_batch({
        "bucket": pa.array(np.arange(buckets), pa.int32()), "n": pa.array(np.diff(edges), pa.int32()),
        "entries": pa.array([pa.compress(keys[a:b].tobytes() + np.diff(ids[a:b], prepend=0).tobytes(), CODEC, asbytes=True)
                             for a, b in pairwise(edges)], pa.binary())})


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys and ids of the rows that ``_packed`` made."""
    keys, ids = [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int64)]
    for n, entries in zip(table["n"].to_pylist(), table["entries"].to_pylist(), strict=True):
        raw = pa.decompress(entries, 12 * n, CODEC, asbytes=True)
        keys.append(np.frombuffer(raw, dtype=np.int32, count=n))
        ids.append(np.cumsum(np.frombuffer(raw[4 * n:], dtype=np.int64)))
    return np.concatenate(keys), np.concatenate(ids)


@F.arrow_udf(T.BinaryType())
def _shrunk(texts: pa.Array) -> pa.Array:
    """Each text's UTF-8 bytes, compressed, after their number."""
    raws = texts.cast(pa.large_binary()).to_pylist()
    return pa.array([len(raw).to_bytes(4, "little") + pa.compress(raw, CODEC, asbytes=True) for raw in raws], pa.binary())


def _restored(shrunk: bytes) -> bytes:
    return pa.decompress(shrunk[4:], int.from_bytes(shrunk[:4], "little"), CODEC, asbytes=True)


@F.arrow_udf(T.StringType())
def _text(shrunk: pa.Array) -> pa.Array:
    return pa.array([_restored(value) for value in shrunk.to_pylist()], pa.binary()).cast(pa.string())


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def drop_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", into: str = "kept",
                        window: int = WINDOW) -> DataFrame:
    """``docs`` with binary column ``kept`` in struct ``into``: the text's UTF-8 bytes less the repeated ones.

    A byte goes if a string of ``window`` bytes around it also starts in a document with a
    smaller id. Repeats within a document stay. The struct also has n_bytes, n_removed and
    n_spans (the runs removed). A null text counts as empty. Rows with a null id count as
    one more document after all others, and rows that share an id as one document. Other
    columns stay; a column named ``into`` is replaced.
    """
    order, runs, keys = (fresh(docs, name) for name in ("order", "runs", "keys"))
    buckets = BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.withColumn(text, F.coalesce(F.col(text), F.lit(""))).withColumn(order, sortable_id(doc_id))

    small = rows.withColumn(text, _shrunk(text))

    hot = windows.hot_hashes(rows, order, text, lambda texts: least_hashes(np.frombuffer(texts[0], dtype=np.uint8), window))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One entry for each least hash, by bucket; and those that several documents have here."""
        for batch in batches:
            for ids, texts in windows.parts(batch.column(0), batch.column(1), PORTION_BYTES):
                found = Blocks(ids, texts, window, hot)
                if not len(found.key):
                    continue
                several, first = shared(found.least, found.doc)
                first.sort()  # by document, so that ids lie close together
                asked = _packed((found.least[first] % np.uint64(buckets)).astype(np.int32), buckets, found.key[first], found.doc[first])
                known = _lists((found.doc[several] % buckets).astype(np.int32), buckets,
                               known_keys=found.key[several], known_ids=found.doc[several])
                yield pa.RecordBatch.from_arrays([*asked.columns, *known.columns[1:]], [*asked.schema.names, *known.schema.names[1:]])

    def answer(table: pa.Table) -> pa.Table:
        values, ids = _unpacked(table)
        several, _ = shared(values, ids)
        return pa.table({"id": np.concatenate([ids[several], _flat(table, "known_ids")]),
                         "key": np.concatenate([values[several], _flat(table, "known_keys")])})

    common = (rows.select(order, text).mapInArrow(ask, "bucket int, n int, entries binary, known_keys array<int>, known_ids array<long>")
              .groupBy("bucket").applyInArrow(answer, "id long, key int")
              .groupBy(F.col("id").alias(order)).agg(F.collect_set("key").alias(keys)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The blocks whose hash several documents have, with their bytes."""
        sent = Sent()
        for batch in batches:
            whole = pa.array([_restored(value) for value in batch.column(text).to_pylist()], pa.large_binary())
            for ids, texts, wanted in windows.parts(batch.column(order), whole, PORTION_BYTES, batch.column(keys)):
                found = Blocks(ids, texts, window, hot)
                if not len(found.key):
                    continue
                own = np.repeat(np.arange(len(ids)), wanted.value_lengths().to_numpy(zero_copy_only=False))
                pairs = own << 32 | wanted.flatten().to_numpy(zero_copy_only=False).view(np.uint32)
                chosen = np.flatnonzero(np.isin(found.owner << 32 | found.key.view(np.uint32), pairs))
                start = found.offset + np.array([windows.part_of_id(t) for t in texts])[found.owner]
                known = copied(found, chosen, window, sent)
                yield _known(found, chosen[known], start, buckets)
                chosen = chosen[~known]
                yield _blocks(found, chosen, start, (found.least[chosen] % np.uint64(buckets)).astype(np.int32), buckets, window)

    def compare(table: pa.Table) -> pa.Table:
        known = table.filter(pc.is_null(table["bytes"]))
        table = table.filter(pc.is_valid(table["bytes"]))
        ids, starts, lengths = (_flat(table, name) for name in ("ids", "starts", "lengths"))
        whole = np.frombuffer(b"".join(
            pa.decompress(row["bytes"], sum(row["lengths"]) + len(row["lengths"]) * (window - 1), CODEC, asbytes=True)
            for row in table.select(["lengths", "bytes"]).to_pylist()), dtype=np.uint8)
        # A bucket has nearly as many windows as bytes, so they and their documents are kept as numbers of 32 bits.
        begins = np.cumsum(lengths + window - 1) - (lengths + window - 1)
        number = np.unique(ids, return_inverse=True)[1].astype(np.int32)
        repeated = np.flatnonzero(repeated_windows(whole, windows.expand(begins, lengths, np.int32), np.repeat(number, lengths), window))
        ends = np.cumsum(lengths)
        block = np.searchsorted(ends, repeated, side="right")
        doc, at = ids[block], starts[block] + repeated - (ends - lengths)[block]
        first, n = windows.runs_of(doc, at) if len(doc) else (doc, doc)
        return pa.table({"id": np.concatenate([doc[first], _flat(known, "ids")]),
                         "start": np.concatenate([at[first], _flat(known, "starts")]),
                         "n": np.concatenate([n, _flat(known, "lengths")]).astype(np.int32)})

    found = (small.join(common, order)
             .mapInArrow(send, "bucket int, ids array<long>, starts array<long>, lengths array<int>, bytes binary")
             .where(F.size("ids") > 0).groupBy("bucket").applyInArrow(compare, windows.RUNS))

    @F.arrow_udf("struct<bytes: binary, n_bytes: long, n_removed: long, n_spans: long>")
    def without(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for value, found in zip(texts, lists, strict=True):
            raw = _restored(value.as_py())
            gone = windows.covered(windows.run_array(found), windows.part_of_id(raw), window, len(raw))
            out.append({"bytes": np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes(), "n_bytes": len(raw),
                        "n_removed": int(gone.sum()), "n_spans": int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())})
        return pa.array(out, pa.struct([("bytes", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                        ("n_spans", pa.int64())]))

    return (windows.with_runs(small, order, found, runs).withColumn(into, without(text, runs)).withColumn(text, _text(text))
            .select(*[f"`{c}`" for c in docs.columns if c != into], into))


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's bytes without the strings that start in an earlier document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_bytes(docs).select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans",
                                            F.sha2(F.col("kept.bytes"), 256).alias("kept_sha256"))

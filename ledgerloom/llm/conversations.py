"""Repair conversations into an optional system turn and pairs of user and assistant turns.

A row can be kept, given another role or deleted, and an empty row can be inserted. Each has
a price, and the cheapest edits win. Rows that are alike to the repair (the same initial and
fault) form runs. A run advances the prices of all states by binary powers of the step that
one of its rows makes, a matrix whose product takes sums for products and minima for sums.
The edits are then read off run by run, halving it down to single rows.

Conversations stream through their tasks in order. A task holds one byte for each row of the
conversation at hand, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
DELETE_PRICE, INSERT_PRICE, REROLE_PRICE, TRUNCATED_PRICE = 4, 3, 3, 3
INITIALS = "sua"
#: States: nothing written yet, or the initial of the last row written.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state after an inserted row, or one with a new role.
TURN = (USER, USER, ASSISTANT, USER)
#: The state after a kept row, by the row's initial and the state before it.
KEPT = {0: {EMPTY: SYSTEM}, 1: {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, 2: {USER: ASSISTANT}}
NEVER = 1 << 40
Prices = tuple[int, ...]

#: What it costs to end in each state, by adding the missing rows.
END: Prices = (0, 2 * INSERT_PRICE, INSERT_PRICE, 0)


def _edits(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, price and next state of the edits that use up a row, in the order of their letters."""
    fault, initial = divmod(symbol, 4)
    yield "D", DELETE_PRICE, state
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_PRICE if fault == TRUNCATED else 0
        if state in KEPT.get(initial, {}):
            yield "K", extra, KEPT[initial][state]
        yield "R", REROLE_PRICE + extra, TURN[state]


def _times(a: tuple[Prices, ...], b: tuple[Prices, ...]) -> tuple[Prices, ...]:
    return tuple(tuple(min(x + y for x, y in zip(row, column)) for column in zip(*b)) for row in a)


@lru_cache(maxsize=None)  # at most 16 symbols, and one power for each binary digit of a length
def power(symbol: int, k: int) -> tuple[Prices, ...]:
    """Prices from state to state of 2 ** k rows with this symbol, rows inserted before them included."""
    if k:
        half = power(symbol, k - 1)
        return _times(half, half)
    rows = []
    for start in range(4):
        prices, state = [NEVER] * 4, start
        for inserted in range(3):
            for _, price, after in _edits(symbol, state):
                prices[after] = min(prices[after], inserted * INSERT_PRICE + price)
            state = TURN[state]
        rows.append(tuple(prices))
    return tuple(rows)


def advance(symbol: int, count: int, ahead: Prices) -> Prices:
    """The least price to the end before ``count`` equal rows, given that after them."""
    for k in range(count.bit_length()):
        if count >> k & 1:
            ahead = tuple(min(x + y for x, y in zip(row, ahead)) for row in power(symbol, k))
    return ahead


@lru_cache(maxsize=50_000)
def unroll(symbol: int, count: int, state: int, ahead: Prices) -> tuple[str, int]:
    """The least letters of cheapest edits for ``count`` equal rows, and the state after them."""
    if count > 1:
        later = 1 << (count - 1).bit_length() - 1
        middle = advance(symbol, later, ahead)
        first, state = unroll(symbol, count - later, state, tuple(x - min(middle) for x in middle))
        second, state = unroll(symbol, later, state, ahead)
        return first + second, state
    here, letters = advance(symbol, 1, ahead), ""
    while True:
        options = [(letter, after, price + ahead[after]) for letter, price, after in _edits(symbol, state)]
        options.append(("I", TURN[state], INSERT_PRICE + here[TURN[state]]))
        letter, after, _ = min(option for option in options if option[2] == here[state])
        letters, state = letters + letter, after
        if letter != "I":
            return letters, state


def cheapest_edits(symbols: np.ndarray) -> tuple[int, str]:
    """Price and letters of the cheapest edits of one conversation, the least letters among equals."""
    first = np.flatnonzero(np.diff(symbols, prepend=-1))
    runs = list(zip(symbols[first].tolist(), np.diff(first, append=len(symbols)).tolist()))
    ahead = [END]
    for symbol, count in reversed(runs):
        ahead.append(advance(symbol, count, ahead[-1]))
    price, letters, state = ahead.pop()[EMPTY], [], EMPTY
    for symbol, count in runs:
        after = ahead.pop()
        text, state = unroll(symbol, count, state, tuple(x - min(after) for x in after))
        letters.append(text)
    return price, "".join(letters) + "I" * (END[state] // INSERT_PRICE)


@lru_cache(maxsize=50_000)
def _known_edits(symbols: bytes) -> tuple[int, str]:
    return cheapest_edits(np.frombuffer(symbols, dtype=np.int8).astype(np.int64))


def _illegal(initials: np.ndarray) -> int:
    """Neighbours that are not system and user, user and assistant, or assistant and user."""
    pairs = initials[:-1] * 4 + initials[1:]
    return int((~np.isin(pairs, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])).sum())


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, bool, pa.RecordBatch]]:
    """The rows of each conversation: its id, whether it starts here, and rows of one batch."""
    last = object()
    for batch in batches:
        if not batch.num_rows:
            continue
        runs = pc.run_end_encode(batch.column("conv_id"))
        low = 0
        for i, high in enumerate(runs.run_ends.to_pylist()):
            own = runs.values[i:i + 1]
            value = own[0].as_py()
            yield own, value != last, batch.slice(low, high - low)
            last, low = value, high


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from its sorted rows' turns and symbols."""
    ids: list[pa.Array] = []
    found: list[dict] = []
    symbols: list[np.ndarray] = []
    first = last = None
    turns = 0

    def close() -> None:
        codes = np.concatenate(symbols)
        faults = np.bincount(codes // 4, minlength=4).tolist()
        price, edits = _known_edits(codes.tobytes()) if len(codes) < 100 else cheapest_edits(codes.astype(np.int64))
        found.append({"gaps": 0 if first is None else last - first + 1 - turns, "blank": faults[BLANK],
                      "duplicate": faults[DUPLICATE], "truncated": faults[TRUNCATED], "illegal": _illegal(codes % 4),
                      "cost": price, "audit": edits})

    def rows() -> pa.RecordBatch:
        return pa.record_batch({"conv_id": pa.concat_arrays(ids[:len(found)])} | {
            name: pa.array([row[name] for row in found]) for name in found[0]})

    for own, starts, part in _by_conversation(batches):
        if starts:
            if ids:
                close()
            if len(found) >= 10_000:
                yield rows()
                ids, found = ids[len(found):], []
            ids.append(own)
            symbols, first, last, turns = [], None, None, 0
        symbols.append(part.column("symbol").to_numpy())
        here = pc.drop_null(part.column("turn")).to_numpy()
        if len(here):
            turns += int((here[1:] != here[:-1]).sum()) + (here[0] != last)
            first, last = int(here[0]) if first is None else first, int(here[-1])
    if ids:
        close()
        yield rows()


def with_faults(conversations: DataFrame) -> DataFrame:
    """Columns conv_id, turn, role and text in order within their tasks, each with a ``symbol``.

    The symbol is 4 times the row's first fault, if any, plus the place of its role's initial
    in ``INITIALS``. Rows go by turn, null first, then by role and text. A null role or text
    reads as one space.
    """
    said = r"[^\x20\x09-\x0D]"
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *[
        F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(order[0]))
    fault = (F.when(~F.col("text").rlike(said), BLANK).when(F.col("again") > 1, DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(0))
    place = F.position(F.substring("role", 1, 1), F.lit(INITIALS))
    initial = F.when((F.col("role") != "") & (place > 0), place - 1).otherwise(3)
    return (rows.withColumn("again", again).sortWithinPartitions("conv_id", *order, "again")
            .select("conv_id", "turn", "role", "text", (fault * 4 + initial).cast("byte").alias("symbol")))


def audit(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the price and letters of its repair.

    ``gaps`` counts turn numbers missing between the least and the greatest. Each row has one
    fault at most: ``blank`` without a visible character, ``duplicate`` with role and text
    seen earlier, ``truncated`` if its last visible character ends no sentence. ``illegal``
    counts neighbours whose roles don't follow each other. ``audit`` has a letter for each
    edit in order: Keep, Rerole, Delete, Insert. An empty table gives no row; a null id is a
    conversation of its own; further columns are ignored.
    """
    rows = with_faults(conversations)
    key = rows.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "turn", "symbol").mapInArrow(
        _judged, f"conv_id {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, bool, list[tuple[str, str, str]]]]:
    """The rows that the edits leave of each conversation: its id, whether it ends here, and edit, role and text."""
    edits, at, last = "", 0, ""
    open_id: pa.Array | None = None

    def write(letter: str, role: str, text: str) -> tuple[str, str, str]:
        nonlocal last
        if letter != "K":
            role = "assistant" if last == "u" else "user"
        last = role[0]
        return letter, role, text

    for own, starts, part in _by_conversation(batches):
        out = []
        if starts:
            if open_id is not None:
                yield open_id, True, [write("I", "", "") for _ in edits[at:]]
            edits, at, last, open_id = part.column("edits")[0].as_py(), 0, "", own
            part = part.slice(1)
        for role, text in zip(part.column("role").to_pylist(), part.column("text").to_pylist()):
            while edits[at] == "I":
                out.append(write("I", "", ""))
                at += 1
            if edits[at] != "D":
                out.append(write(edits[at], role, text))
            at += 1
        yield own, False, out
    if open_id is not None:
        yield open_id, True, [write("I", "", "") for _ in edits[at:]]


def _with_edits(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The rows of each conversation in order, behind one row that holds its edits."""
    rows = with_faults(conversations).select("conv_id", F.lit(None).cast("string").alias("edits"), "turn", "role", "text")
    heads = audits.select("conv_id", F.col("audit").alias("edits"), F.lit(None).cast("long").alias("turn"),
                          F.lit("").alias("role"), F.lit("").alias("text"))
    return (heads.union(rows).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("edits").isNull(), F.col("turn").asc_nulls_first(), "role", "text")
            .select("conv_id", "edits", "role", "text"))


def _map(conversations: DataFrame, audits: DataFrame, task: Callable, columns: str) -> DataFrame:
    key = conversations.schema["conv_id"].dataType.simpleString()
    return _with_edits(conversations, audits).mapInArrow(task, f"conv_id {key}, {columns}")


def repair(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The rows after the edits of ``audits``: conv_id, place (from 1), edit, role and text."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for own, ends, rows in _edited(batches):
            if rows:
                letters, roles, texts = zip(*rows)
                yield pa.record_batch({"conv_id": own.take(pa.array([0] * len(rows))), "place": pa.array(range(place + 1, place + len(rows) + 1)),
                                       "edit": pa.array(letters), "role": pa.array(roles), "text": pa.array(texts)})
            place = 0 if ends else place + len(rows)

    return _map(conversations, audits, task, "place long, edit string, role string, text string")


def repaired_digests(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation, written as lines of ``role:text``."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests = [], []
        digest, between = hashlib.sha256(), ""
        for own, ends, rows in _edited(batches):
            for _, role, text in rows:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            if ends:
                ids.append(own)
                digests.append(digest.hexdigest())
                digest, between = hashlib.sha256(), ""
        if ids:
            yield pa.record_batch({"conv_id": pa.concat_arrays(ids), "repaired_sha256": pa.array(digests)})

    return _map(conversations, audits, task, "repaired_sha256 string")

"""Keep a ledger snapshot current from a stream of arriving transfer files.

The transfer table is read with ``readStream`` from a folder that new Parquet
files land in. Each micro-batch writes what it changes: one row per key that its
transfers touch. The snapshot after a batch is the last full version plus the
changes since, which add up in any order. Every ``FULL_EVERY`` batches the changes are
merged into a new full version, so a small batch costs little and a reader never
merges many. The query checkpoints its progress, and a replayed batch writes the
same version again (see :mod:`.versions`), so nothing is lost or counted twice.
``trigger(availableNow=True)`` processes what has arrived and stops, replacing a
scheduled fetch-and-merge.

Balances never expire, so there is no watermark: a late row still counts.
Selection is by token contract only, since the legacy selection
depends on rereading the whole log on every run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.functions.amounts import Limbs
from ledgerloom.operators.legs import balance_legs, native_legs, nft_legs, nft_state_legs, token_legs
from ledgerloom.operators.netting import id_lists, net_ids
from ledgerloom.operators.select import select_transfers
from ledgerloom.plans import native, nfts, tokens
from ledgerloom.streaming.versions import BatchVersions

LEDGERS = ("native", "token", "nft")
SOURCE_SCHEMA = {"native": schemas.NATIVE_TXS, "token": schemas.TOKEN_TRANSFERS, "nft": schemas.TOKEN_TRANSFERS}
STATE_SCHEMA = {"native": schemas.NATIVE_SNAPSHOT, "token": schemas.TOKEN_SNAPSHOT, "nft": schemas.NFT_STATE}
#: A new full version takes the place of this many batches of changes.
FULL_EVERY = 24


def changes(ledger: str, batch: DataFrame, contracts: DataFrame | None) -> DataFrame:
    """What the arriving rows add to each key that they touch, in the form of a snapshot."""
    if ledger == "native":
        return Limbs.holding((batch, "value")).total(native_legs(batch), native.KEY)
    if ledger == "token":
        return tokens.amount_limbs(batch).total(token_legs(select_transfers(batch, contracts, tokens.STANDARD)), tokens.KEY)
    return net_ids(nft_legs(select_transfers(batch, contracts, nfts.STANDARD)))


def merged(ledger: str, parts: list[DataFrame]) -> DataFrame:
    """The sum of a snapshot and later changes; balances come out in canonical form."""
    if ledger == "nft":
        return net_ids(nft_state_legs(reduce(DataFrame.unionByName, parts)))
    key = native.KEY if ledger == "native" else tokens.KEY
    rows = reduce(DataFrame.unionByName, parts)
    return Limbs.holding((rows, "balance")).total(balance_legs(rows, key), key)


def opening_state(ledger: str, opening: DataFrame) -> DataFrame:
    """Stored state from a published opening snapshot."""
    if ledger == "nft":
        return nfts.opening_state(opening)
    return opening


class StreamedLedger:
    """The versions of one streamed ledger: ``<root>/full`` and, for the batches since, ``<root>/changes``."""

    def __init__(self, spark: SparkSession, ledger: str, opening: DataFrame, root: str):
        self.ledger = ledger
        self.schema = STATE_SCHEMA[ledger]
        self.opening = opening_state(ledger, opening)
        self.full = BatchVersions(spark, f"{root.rstrip('/')}/full")
        self.later = BatchVersions(spark, f"{root.rstrip('/')}/changes")

    def parts(self, before: int | None = None) -> list[DataFrame]:
        """The last full version before a batch (by default, of all), and the changes after it."""
        known = [b for b in self.full.committed() if before is None or b < before]
        since = known[-1] if known else -1
        start = self.full.read(since, self.schema) if known else self.opening
        return [start, *(self.later.read(b, self.schema) for b in self.later.committed() if since < b and (before is None or b < before))]

    def add(self, batch: int, rows: DataFrame) -> None:
        parts = self.parts(batch)
        if len(parts) >= FULL_EVERY:
            self.full.write(batch, merged(self.ledger, [*parts, rows]))
        else:
            self.later.write(batch, rows)

    def snapshot(self) -> DataFrame:
        """The snapshot after the last finished batch."""
        return merged(self.ledger, self.parts())


def maintain(spark: SparkSession, ledger: str, source: str, opening: DataFrame, state_root: str,
             checkpoint: str, contracts: DataFrame | None = None,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file that has arrived in ``source`` and return the current snapshot.

    ``opening`` is the published snapshot the stream starts from. State versions
    live under ``state_root``; progress under ``checkpoint``. Run it again later
    (or after a failure) with the same folders to continue where it stopped.
    """
    if ledger not in LEDGERS:
        raise ValueError(f"ledger must be one of {LEDGERS}")
    stored = StreamedLedger(spark, ledger, opening, state_root)
    reader = spark.readStream.schema(SOURCE_SCHEMA[ledger])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.parquet(source).writeStream
             .foreachBatch(lambda batch, number: stored.add(number, changes(ledger, batch, contracts)))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return id_lists(stored.snapshot()) if ledger == "nft" else stored.snapshot()

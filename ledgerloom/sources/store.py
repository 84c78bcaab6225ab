"""Snapshot store: one Parquet folder per ledger and as-of date.

Layout: ``<root>/<ledger>/as_of=YYYY-MM-DD/part-*.parquet``. A snapshot as of
date ``d`` holds the state from every transfer before ``d`` 00:00 UTC.

Snapshots are written with dynamic partition overwrite, so a partition folder
appears only when its job commits and a rerun replaces exactly the dates it
writes. A job reads ``as_of=start`` and writes ``as_of=end``; it never
overwrites the folder it reads.

A snapshot written with its key columns is divided into buckets by their hash, so
that an update joins it where it lies and shuffles only the new transfers. Once such a
snapshot is committed, an empty folder in it tells the number of buckets and the key;
without it, the same files are read as a plain table.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.dates import as_date
from ledgerloom.sources import fs

AS_OF = "as_of"
#: Files that a task may write side by side; Spark sorts the rows first if this is 0.
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
DATES_AT_ONCE = 32


class MissingSnapshot(RuntimeError):
    pass


def _layout(buckets: int | str, key: Sequence[str]) -> str:
    """Name of the folder that tells how a snapshot is divided; Spark skips names that start with '_'."""
    return f"_{buckets}_buckets_by_{'_'.join(key)}"


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        """``buckets`` is the number for new snapshots, by default ``spark.sql.shuffle.partitions``.

        Spark shuffles a snapshot with fewer buckets than that setting after all, for the sake
        of more tasks; the next snapshot then has the new number.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self._buckets = buckets

    def ledger_path(self, ledger: str) -> str:
        return f"{self.root}/{ledger}"

    def path(self, ledger: str, as_of) -> str:
        return f"{self.ledger_path(ledger)}/{AS_OF}={as_date(as_of).isoformat()}"

    def exists(self, ledger: str, as_of) -> bool:
        """Whether a committed snapshot exists: a folder that no unfinished write occupies."""
        names = fs.list_names(self.spark, self.path(ledger, as_of))
        return "_SUCCESS" in names or (bool(names) and "_temporary" not in names)

    def dates(self, ledger: str) -> list[dt.date]:
        """Committed as-of dates of a ledger, oldest first."""
        found = []
        for name in fs.list_names(self.spark, self.ledger_path(ledger)):
            if name.startswith(AS_OF + "="):
                found.append(dt.date.fromisoformat(name.split("=", 1)[1]))
        return sorted(d for d in found if self.exists(ledger, d))

    def buckets(self, ledger: str, as_of, key: Sequence[str]) -> int | None:
        """Into how many buckets by ``key`` a snapshot is divided; None if it isn't."""
        layout = re.compile(_layout("([0-9]+)", key))
        found = filter(None, map(layout.fullmatch, fs.list_names(self.spark, self.path(ledger, as_of))))
        return next((int(name[1]) for name in found), None)

    def read(self, ledger: str, as_of, schema: T.StructType, key: Sequence[str] = ()) -> DataFrame:
        """The snapshot of one date, with its buckets if it was written with the same ``key``."""
        if not self.exists(ledger, as_of):
            raise MissingSnapshot(f"no {ledger} snapshot as of {as_date(as_of)} in {self.root}")
        buckets = self.buckets(ledger, as_of, key) if key else None
        if buckets is None:
            return self.spark.read.schema(schema).parquet(self.path(ledger, as_of))
        with self._table(self.path(ledger, as_of), schema, key, buckets) as table:
            return self.spark.table(table)

    def write(self, ledger: str, as_of, df: DataFrame, key: Sequence[str] = ()) -> None:
        """Write (or replace) the snapshot of one date, in buckets by ``key`` if given.

        The previous snapshot of that date stays until the new one commits. An empty
        snapshot still exists.
        """
        path = self.path(ledger, as_of)
        before = fs.list_names(self.spark, path)
        dated = df.withColumn(AS_OF, F.lit(as_date(as_of)))
        buckets = self._buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if key:
            with self._table(self.ledger_path(ledger), dated.schema, key, buckets, partition=AS_OF) as table:
                dated.write.insertInto(table, overwrite=True)
        else:
            self._replace_dates(ledger, dated)
        if fs.list_names(self.spark, path) == before:  # no row, so no file
            df.limit(0).write.mode("overwrite").parquet(path)
        elif key:
            fs.make_folder(self.spark, f"{path}/{_layout(buckets, key)}")

    @contextmanager
    def _table(self, path: str, schema: T.StructType, key: Sequence[str], buckets: int, partition: str | None = None) -> Iterator[str]:
        """A name in the catalog for the files under ``path``, for as long as it takes to plan or write.

        Spark reads and writes buckets through the catalog only. Dropping the name leaves the
        files. An overwrite replaces the dates that it writes; Spark takes that from the table's
        options here, not from the writer's.
        """
        name = f"snapshot_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        by_date = f"PARTITIONED BY (`{partition}`) " if partition else ""
        location = fs.absolute(self.spark, path).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') {by_date}"
                       f"CLUSTERED BY ({', '.join(f'`{k}`' for k in key)}) INTO {buckets} BUCKETS LOCATION '{location}'")
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def _replace_dates(self, ledger: str, df: DataFrame) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
           .partitionBy(AS_OF).parquet(self.ledger_path(ledger)))

    def write_dates(self, ledger: str, df: DataFrame, expected=()) -> None:
        """Write several dates at once from a frame with an ``as_of`` date column.

        Each task writes its share of every date as the rows come, with a file open
        for each date: the rows of all dates are many times the ledger, and neither a
        shuffle nor a sort holds them on disk once more. Dates in ``expected`` that
        received no row are written as empty snapshots.
        """
        before = self.spark.conf.get(OPEN_FILES_CONF)
        self.spark.conf.set(OPEN_FILES_CONF, str(max(int(before), len(expected), DATES_AT_ONCE)))
        try:
            self._replace_dates(ledger, df)
        finally:
            self.spark.conf.set(OPEN_FILES_CONF, before)
        for as_of in expected:
            if not self.exists(ledger, as_of):
                self.write(ledger, as_of, df.drop(AS_OF).limit(0))

"""Which transfers a ledger reads: time bounds and the contract dimension.

``scope`` chooses how transfers are tied to flagged contracts C:

- ``'token'`` (default): the transfer's ``token_address`` is in C. This is what a
  token ledger means.
- ``'endpoint'``: ``from_address`` or ``to_address`` is in C, both within the time bound.
- ``'as_written'``: ``(time AND from_address IN C) OR to_address IN C`` -- the time
  bound covers only the sender branch. This reproduces the legacy job's
  selection, including rows to flagged contracts from any date.

Membership tests are semi or outer joins against the distinct flagged
addresses, so repeated contract rows never multiply transfers. No broadcast is
forced: adaptive execution broadcasts C when its runtime size is small and
falls back to a shuffled join when it is not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_instant, instant

SCOPES = ("token", "endpoint", "as_written")
STANDARD_FLAGS = {"erc20": "is_erc20", "erc721": "is_erc721"}
ZERO_ADDRESS = "0x" + "0" * 40
#: Partition column of a log kept by block day: the UTC date of ``block_timestamp``.
BLOCK_DAY = "block_day"


def time_bound(start=None, end=None, column: str = "block_timestamp") -> Column:
    """``start <= ts < end``; either side may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= instant(start))
    if end is not None:
        cond = cond & (F.col(column) < instant(end))
    return cond


def within(log: DataFrame, start=None, end=None) -> DataFrame:
    """Rows of a transfer log with ``start <= block_timestamp < end``.

    A log kept by block day is also filtered by its partition column, so that Spark
    lists and opens only the files of those days.
    """
    rows = log.where(time_bound(start, end))
    if BLOCK_DAY not in log.columns:
        return rows
    if start is not None:
        rows = rows.where(F.col(BLOCK_DAY) >= F.lit(as_instant(start).astimezone(dt.timezone.utc).date()))
    if end is not None:
        last = as_instant(end).astimezone(dt.timezone.utc) - dt.timedelta(microseconds=1)
        rows = rows.where(F.col(BLOCK_DAY) <= F.lit(last.date()))
    return rows


def flagged(contracts: DataFrame, standard: str) -> DataFrame:
    """Distinct addresses with the standard's flag true (NULL counts as false)."""
    flag = STANDARD_FLAGS[standard]
    return contracts.where(F.col(flag) == F.lit(True)).select("address").distinct()


def standards(contracts: DataFrame) -> DataFrame:
    """Distinct (address, standard) pairs; an address flagged both ways gives two."""
    pairs = contracts.select(
        "address",
        F.explode(F.array_compact(F.array(
            F.when(F.col("is_erc20") == F.lit(True), F.lit("erc20")),
            F.when(F.col("is_erc721") == F.lit(True), F.lit("erc721"))))).alias("standard"))
    return pairs.distinct()


def select_transfers(transfers: DataFrame, contracts: DataFrame, standard: str,
                     start=None, end=None, scope: str = "token") -> DataFrame:
    """Transfers a ledger of ``standard`` reads for the range [start, end)."""
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, not {scope!r}")
    c = flagged(contracts, standard)
    in_time = time_bound(start, end)
    if scope == "token":
        return within(transfers, start, end).join(
            c.withColumnRenamed("address", "token_address"), "token_address", "left_semi")
    rows = within(transfers, start, end) if scope == "endpoint" else transfers
    # Outer joins, as adaptive execution splits a hot address there but not in an existence join.
    marked = rows.join(c.select(F.col("address").alias("_from_flagged")), F.col("from_address") == F.col("_from_flagged"), "left") \
        .join(c.select(F.col("address").alias("_to_flagged")), F.col("to_address") == F.col("_to_flagged"), "left")
    return marked.where((in_time & F.col("_from_flagged").isNotNull()) | F.col("_to_flagged").isNotNull()) \
        .select(*transfers.columns)

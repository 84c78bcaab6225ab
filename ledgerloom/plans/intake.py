"""Land arriving transfers in logs kept by block day.

A log is a folder ``<log>.parquet/block_day=D/arrived=A``: the rows of one block day that
arrived on one date. A daily run reads only the folders of its own days, late rows
included, as :func:`~ledgerloom.operators.select.within` filters by ``block_day``. A batch
is one arrival date. It replaces exactly the folders that it writes, so a batch that runs
twice, or stops half way and runs again, leaves each row once. Finished batches are listed
beside the logs, and a later run goes on after them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.dates import utc_day
from ledgerloom.operators.select import BLOCK_DAY
from ledgerloom.plans.runs import Run
from ledgerloom.sources import fs
from ledgerloom.sources.tables import Tables, table_path

ARRIVED = "arrived"
LOGS = ("native_txs", "token_transfers")
#: Arrival dates that one job lands; each stays a batch of its own.
DATES_AT_ONCE = 31


class TransferLogs:
    """The logs under ``root``, which :class:`~ledgerloom.sources.tables.Tables` reads like any table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def finished(self, source: str) -> set[dt.date]:
        """Arrival dates that are in the log in full."""
        return {dt.date.fromisoformat(name) for name in fs.list_names(self.spark, f"{self.root}/finished/{source}")}

    def land(self, source: str, arriving: DataFrame, dates: Iterable[dt.date]) -> None:
        """Put the rows that arrived on ``dates`` under their block days."""
        chosen = sorted(dates)
        arrived = utc_day(F.col("loaded_at"))
        bounds = (F.col("loaded_at") >= _midnight(chosen[0])) & (F.col("loaded_at") < _midnight(chosen[-1] + dt.timedelta(days=1)))
        rows = arriving.where(bounds & arrived.isin(chosen)).withColumns({BLOCK_DAY: utc_day(F.col("block_timestamp")), ARRIVED: arrived})
        (rows.hint("rebalance", BLOCK_DAY, ARRIVED).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BLOCK_DAY, ARRIVED).parquet(table_path(self.root, source)))
        for date in chosen:
            fs.make_folder(self.spark, f"{self.root}/finished/{source}/{date.isoformat()}")

    def catch_up(self, source: str, arriving: DataFrame, dates_at_once: int = DATES_AT_ONCE) -> None:
        """Land all batches that aren't finished, in the order of their dates."""
        known = arriving.select(utc_day(F.col("loaded_at")).alias("date")).distinct()  # one row for each date
        waiting = sorted({row["date"] for row in known.collect()} - self.finished(source))
        for i in range(0, len(waiting), dates_at_once):
            self.land(source, arriving, waiting[i:i + dates_at_once])

    def read(self, source: str) -> DataFrame:
        return getattr(Tables(self.spark, self.root), source)

    def days(self, source: str) -> DataFrame:
        """What the log holds of each block day."""
        return self.read(source).groupBy(F.lit(source).alias("source"), F.col(BLOCK_DAY).alias("day")).agg(
            F.count("*").alias("rows"), F.countDistinct(ARRIVED).alias("batches"), F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"), F.max("loaded_at").alias("last_loaded_at"))


def _midnight(date: dt.date):
    return F.lit(dt.datetime.combine(date, dt.time(), dt.timezone.utc)).cast(T.TimestampType())


def transfer_log_intake(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Land both transfer tables by arrival date, and describe the resulting logs day by day."""
    run = Run(spark, data_dir, "transfer_log_intake", run_dir)
    logs = TransferLogs(spark, run.path("logs"))
    for source in LOGS:
        logs.catch_up(source, getattr(run.tables, source))
    return logs.days(LOGS[0]).union(logs.days(LOGS[1]))


# ---- reference SQL (DuckDB, tables as views under their names) -----------------

TRANSFER_LOG_INTAKE_SQL = " UNION ALL ".join(
    f"SELECT '{source}' AS source, CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows, "
    "count(DISTINCT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) AS batches, min(block_number) AS first_block, "
    f"max(block_number) AS last_block, max(loaded_at) AS last_loaded_at FROM {source} GROUP BY ALL" for source in LOGS)

"""Conventions that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import workspace

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows whose id is null stand for one more document (or vector) after all others.
LAST_ID = 2**63 - 1


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def sortable_id(column: str) -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(LAST_ID))


def plain_id(column: str) -> Column:
    """The inverse of ``sortable_id``."""
    return F.nullif(F.col(column), F.lit(LAST_ID))


def settle(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and cut its lineage, in the folder that all executors share."""
    workspace(frame.sparkSession)  # names a checkpoint folder where a local session has none
    return frame.checkpoint()


def fresh(frame: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``frame`` has a column of that name."""
    taken = {c.lower() for c in frame.columns}
    while name in taken:
        name = f"_{name}"
    return name

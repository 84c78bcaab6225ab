"""Scans of the raw ledger tables, each under its declared schema.

A table named ``t`` lives at ``<data_dir>/t.<format>``: a single file or a folder
of part files (for example partitioned by date). Parquet is the default; staged
tables exported as JSON lines (one record per line, amounts as strings) or CSV
are read under the same declared schema, so nothing is inferred and a missing
key reads as NULL. Filters and column selections applied later reach the scan
through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerloom import schemas

FORMATS = ("parquet", "json", "csv")
# Timestamps in JSON and CSV records: ISO 8601 with microseconds and an offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_records(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a file or folder of ``fmt`` records under ``schema``."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    reader = spark.read.schema(schema)
    if fmt != "parquet":
        reader = reader.option("timestampFormat", TIMESTAMP_FORMAT).option("mode", "FAILFAST")
    if fmt == "json":
        return reader.json(path)
    if fmt == "csv":
        return reader.option("header", "false").csv(path)
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema."""
    return read_records(spark, table_path(data_dir, name, fmt), schemas.TABLES[name], fmt)


class Tables:
    """The raw inputs of one ledger deployment, read lazily by name (each scan defined once)."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            df = read_table(self.spark, self.data_dir, name, self.fmt)
            setattr(self, name, df)
            return df
        raise AttributeError(name)

"""Sinks: staging tables, all-string published tables and headerless CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.tables import TIMESTAMP_FORMAT, read_records


# Spaces at the ends of a value are part of it.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return a scan of it.

    ``fmt`` is 'parquet' (default) or 'json' (one record per line, for staged
    tables other tools read). The frame must not read ``path`` itself; callers
    write to a table other than the one they read.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt != "parquet":
        writer = writer.option("timestampFormat", TIMESTAMP_FORMAT)
    writer.save(path)
    return read_records(df.sparkSession, path, df.schema, fmt)


def as_strings(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast("string").alias(f.name) for f in schema.fields])


def publish(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Publish a ledger as an all-string table, replacing the previous one."""
    return replace_table(as_strings(df, schema), path)


def export_csv(df: DataFrame, folder: str) -> None:
    """Headerless CSV part files; fails if ``folder`` already exists."""
    df.write.mode("errorifexists").options(header="false", **EXACT_TEXT).csv(folder)


def load_csv(spark: SparkSession, folder: str, schema: T.StructType,
             empty_as_text: tuple[str, ...] = ()) -> DataFrame:
    """Read exported CSV under an all-string schema.

    CSV cannot tell an empty string from a missing one, so the columns in
    ``empty_as_text`` read back NULL as ''.
    """
    df = spark.read.schema(schema).options(header="false", **EXACT_TEXT).csv(folder)
    return df.select(*[
        (F.coalesce(F.col(f.name), F.lit("")) if f.name in empty_as_text else F.col(f.name)).alias(f.name)
        for f in schema.fields])


def publish_via_csv(df: DataFrame, export_folder: str, table_path: str, schema: T.StructType,
                    empty_as_text: tuple[str, ...] = ()) -> DataFrame:
    """Export to CSV, load it under an all-string schema and replace the published table."""
    export_csv(as_strings(df, schema), export_folder)
    loaded = load_csv(df.sparkSession, export_folder, schema, empty_as_text)
    return replace_table(loaded, table_path)

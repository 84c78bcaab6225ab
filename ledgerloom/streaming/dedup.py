"""Deliver each transfer row downstream once, dropping the copies the feed repeats.

``dropDuplicates`` on the row identity keeps one row per identity in the state
store (use the RocksDB provider at scale, so the state lives on executor disk
and in the checkpoint rather than in memory). There is no watermark: a copy can
arrive days later and must still be dropped. The file sink and the checkpoint
together give exactly-once output across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerloom import schemas

IDENTITY = {"native_txs": ("hash",), "token_transfers": ("transaction_hash", "log_index")}


def deduplicate(spark: SparkSession, table: str, source: str, sink: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``source`` (a folder of arriving files of ``table``) into ``sink`` once per identity."""
    schema: T.StructType = schemas.TABLES[table]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source).dropDuplicates(list(IDENTITY[table]))
    query = (stream.writeStream.format("parquet")
             .option("path", sink)
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return spark.read.schema(schema).parquet(sink)

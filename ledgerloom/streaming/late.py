"""Flag rows that arrive behind the event-time watermark of a stream ordered by arrival.

For a row, the watermark is the latest block time among rows that arrived
strictly earlier (by ``loaded_at``), minus a delay; the row is late when its
block time is earlier than that. This is the per-row form of the watermark
Structured Streaming keeps per micro-batch.

Within a micro-batch the running maximum is computed without gathering the
batch into one task: the batch is reduced to the latest block time of each moment of
arrival, these moments are dealt out by fixed steps of time, each step computes its own
running maximum with a window, and the latest block time of all earlier steps (one row
per step) is carried in. Each row then meets the watermark of its moment in a join, which
Spark can split where a load stamped many rows with one moment. The latest block time of
all earlier batches, a single value, is the only state kept between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import schemas
from ledgerloom.streaming.versions import BatchVersions

DELAY = "1 hour"
#: Moments of arrival within one such step are ordered in one task.
STEP_SECONDS = 600
LATE_SCHEMA = T.StructType([
    T.StructField("hash", T.StringType()), T.StructField("block_timestamp", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()), T.StructField("watermark", T.TimestampType())])
STATE_SCHEMA = T.StructType([T.StructField("max_block_timestamp", T.TimestampType())])


def late_rows(batch: DataFrame, carried, delay: str = DELAY, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Late rows of one batch, given the latest block time of all earlier batches (or None)."""
    arrival = F.unix_micros(F.col("loaded_at"))
    moments = batch.groupBy("loaded_at").agg(F.max("block_timestamp").alias("_latest")) \
                   .withColumn("_step", F.floor(arrival / (step_seconds * 1_000_000)))
    per_step = moments.groupBy("_step").agg(F.max("_latest").alias("_step_max"))
    earlier = Window.orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    carry_in = per_step.select("_step", F.max("_step_max").over(earlier).alias("_before_step"))
    within = Window.partitionBy("_step").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    before = moments.withColumn("_local", F.max("_latest").over(within)).join(carry_in, "_step") \
                    .select("loaded_at", F.greatest("_local", "_before_step").alias("_before"))
    highest = F.greatest(F.col("_before"), F.lit(carried).cast("timestamp"))
    watermark = highest - F.expr(f"INTERVAL {delay}")
    return batch.select("hash", "block_timestamp", "loaded_at").join(before, "loaded_at", "left") \
        .withColumn("watermark", watermark) \
        .where(F.col("block_timestamp") < F.col("watermark")) \
        .select("hash", "block_timestamp", "loaded_at", "watermark")


def detect_late(spark: SparkSession, source: str, sink: str, state_root: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``source`` (native transaction files, in arrival order) and collect the late rows."""
    state = BatchVersions(spark, state_root)
    output = BatchVersions(spark, sink)

    def apply(batch: DataFrame, batch_id: int) -> None:
        previous = state.latest_before(batch_id)
        carried = state.read(previous, STATE_SCHEMA).first()[0] if previous is not None else None
        output.write(batch_id, late_rows(batch, carried))
        batch_max = batch.agg(F.max("block_timestamp")).first()[0]
        known = [t for t in (carried, batch_max) if t is not None]
        state.write(batch_id, spark.createDataFrame([(max(known) if known else None,)], STATE_SCHEMA))

    reader = spark.readStream.schema(schemas.NATIVE_TXS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.parquet(source).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if not output.committed():
        return spark.createDataFrame([], LATE_SCHEMA)
    return spark.read.schema(LATE_SCHEMA).parquet(f"{output.root}/{'batch=*'}")

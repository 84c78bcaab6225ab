"""Running daily transfer count, volume and distinct senders per fungible token, from a stream.

Two streaming queries share the transfer stream:

- a streaming aggregation keyed by (day, token_address) keeps the row count and
  the exact limb sums in the state store (a further row for digits beyond the ninetieth); in complete mode each batch rewrites
  the small per-day-and-token table;
- a streaming ``dropDuplicates`` of (day, token_address, from_address) appends
  each sender once per day and token to a file sink.

The report joins the totals with the sender counts. Nothing is dropped for
lateness, so the result after the whole stream equals the batch aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.amounts import LIMB_DIGITS, Limbs, require_digits
from ledgerloom.functions.dates import utc_day
from ledgerloom.operators.select import flagged


#: Limbs of an amount that the state holds in one row.
PART = Limbs(5)


def _selected(spark: SparkSession, source: str, contracts: DataFrame, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schemas.TOKEN_TRANSFERS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    fungible = flagged(contracts, "erc20").withColumnRenamed("address", "token_address")
    rows = reader.parquet(source).join(fungible, "token_address", "left_semi")
    return rows.select(utc_day(F.col("block_timestamp")).alias("day"), "token_address", "from_address",
                       require_digits(F.col("value")).alias("value"))


def daily_token_volume(spark: SparkSession, source: str, contracts: DataFrame, state_root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    totals_path = f"{state_root}/totals"
    senders_path = f"{state_root}/senders"

    # Part 0 is an amount's last PART.count limbs, part 1 the ones before; only long amounts have several.
    digits = PART.count * LIMB_DIGITS
    amounts = _selected(spark, source, contracts, max_files_per_trigger)
    parts = amounts.withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce(F.floor((F.length("value") - 1) / digits).cast("int"), F.lit(0)))))
    end = F.length("value") - F.col("part") * digits
    start = F.greatest(end - digits, F.lit(0))
    parts = parts.withColumn("value", F.substring("value", start + 1, end - start))
    totals = PART.split(parts, ("day", "token_address", "part"), "value") \
        .groupBy("day", "token_address", "part").agg(F.count(F.lit(1)).alias("transfers"), *PART.sums())

    def replace_totals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(totals_path)

    q1 = (totals.writeStream.outputMode("complete").foreachBatch(replace_totals)
          .option("checkpointLocation", f"{state_root}/checkpoints/totals")
          .trigger(availableNow=True).start())
    q1.awaitTermination()

    senders = _selected(spark, source, contracts, max_files_per_trigger) \
        .select("day", "token_address", "from_address").dropDuplicates()
    q2 = (senders.writeStream.format("parquet").option("path", senders_path)
          .option("checkpointLocation", f"{state_root}/checkpoints/senders")
          .outputMode("append").trigger(availableNow=True).start())
    q2.awaitTermination()

    stored = spark.read.parquet(totals_path)
    most = stored.agg(F.max("part")).first()[0] or 0
    limbs = Limbs(PART.count * (most + 1))
    sums = stored.groupBy("day", "token_address").agg(F.max(F.when(F.col("part") == 0, F.col("transfers"))).alias("transfers"), *[
        F.max(F.when(F.col("part") == i // PART.count, F.col(f"_l{i % PART.count}"))).alias(name) for i, name in enumerate(limbs.names("_l"))])
    counts = spark.read.parquet(senders_path).groupBy("day", "token_address") \
        .agg(F.count(F.lit(1)).alias("senders"))
    report = limbs.render(sums, out="total_value")
    return report.join(counts, ["day", "token_address"], "left").select(
        "day", "token_address", "transfers", "total_value",
        F.coalesce(F.col("senders"), F.lit(0)).alias("senders"))

"""Approximate reports that stay cheap at any scale.

- Distinct counts use HyperLogLog++ (``approx_count_distinct``) at 1% relative
  standard deviation: fixed-size sketches per group, merged after the shuffle.
- Balance percentiles use ``percentile_approx`` over a monotone double key of the
  exact balance; the sketch returns one of its inputs, which is mapped back to an
  exact balance through a broadcast of the (three) chosen keys.
- Heavy hitters use Misra-Gries summaries: every partition keeps at most
  ``counters`` candidates while it scans (pandas inside the task, Arrow batches),
  and the per-partition summaries are added up by a grouped sum. An address's
  estimate undercounts by at most (items scanned) / (counters + 1), so with 4000
  counters the estimate is within 0.05% of the row count of the true count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import utc_day
from ledgerloom.operators.select import flagged
from ledgerloom.plans import native
from ledgerloom.plans.analytics import _endpoints
from ledgerloom.plans.runs import REBUILD_CUTOFF, Run
from ledgerloom.sources.export import replace_table
from ledgerloom.sources.tables import Tables

RSD = 0.01
#: Sketches of 2^12 registers; small groups keep their few values as they are.
SKETCH_BITS = 12
PERCENTILES = (0.5, 0.9, 0.99)
PERCENTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01
COUNTERS = 4000


def approx_active_addresses(txs: DataFrame, transfers: DataFrame) -> DataFrame:
    both = _endpoints(txs).unionByName(_endpoints(transfers))
    return both.groupBy("day").agg(F.approx_count_distinct("address", RSD).cast("double").alias("estimate"))


def approx_token_senders(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    fungible = flagged(contracts, "erc20").withColumnRenamed("address", "token_address")
    rows = transfers.join(fungible, "token_address", "left_semi")
    return rows.groupBy(utc_day(F.col("block_timestamp")).alias("day"), "token_address").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("from_address", SKETCH_BITS)).cast("double").alias("estimate"))


def approx_percentiles(balances: DataFrame, percentiles=PERCENTILES) -> DataFrame:
    """One exact balance per percentile, chosen by an approximate rank."""
    keyed = balances.select("balance", F.col("balance").cast("double").alias("_key"))
    chosen = keyed.agg(F.percentile_approx("_key", list(percentiles), PERCENTILE_ACCURACY).alias("_q")) \
        .select(F.posexplode("_q").alias("_i", "_key"))
    labels = F.array(*[F.lit(float(p)) for p in percentiles])
    picked = keyed.join(F.broadcast(chosen), "_key").groupBy("_i").agg(F.min("balance").alias("balance"))
    return picked.select(labels[F.col("_i")].alias("percentile"), "balance")


def _misra_gries(counters: int):
    """Per partition: at most ``counters`` (address, count) candidates, plus one row
    with a NULL address carrying the number of rows the partition scanned."""
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        scanned = 0
        for batch in batches:
            scanned += len(batch)
            same = batch["from_address"] == batch["to_address"]
            items = pd.concat([batch["from_address"], batch["to_address"][~same]]).dropna()
            counts = counts.add(items.value_counts(), fill_value=0)
            if len(counts) > counters:
                cut = counts.nlargest(counters + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({"address": pd.Series(counts.index.astype(str), dtype="object"),
                            "count": counts.values.astype("int64")})
        yield pd.DataFrame({"address": pd.Series([None], dtype="object"), "count": [scanned]})
    return summarise


def heavy_hitters(transfers: DataFrame, summary_path: str, share: float = HEAVY_SHARE,
                  counters: int = COUNTERS) -> DataFrame:
    """Addresses in at least ``share`` of the rows (as sender or recipient, once per row).

    The log is scanned once; the per-partition summaries (bounded by partitions x
    counters rows) are written to ``summary_path`` and read back for the total row
    count and the estimates.
    """
    transfers.select("from_address", "to_address") \
        .mapInPandas(_misra_gries(counters), "address string, count long") \
        .write.mode("overwrite").parquet(summary_path)
    summaries = transfers.sparkSession.read.parquet(summary_path)
    rows = summaries.where(F.col("address").isNull()).agg(F.sum("count")).first()[0] or 0
    estimates = summaries.where(F.col("address").isNotNull()) \
        .groupBy("address").agg(F.sum("count").alias("est_rows"))
    slack = 2 * rows / (counters + 1)
    return estimates.where(F.col("est_rows") >= F.lit(share * rows - slack)) \
                    .select("address", F.col("est_rows").cast("long"))


# ---- job entry points -----------------------------------------------------------

def approx_daily_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active addresses per day."""
    t = Tables(spark, data_dir)
    return approx_active_addresses(t.native_txs, t.token_transfers)


def approx_token_daily_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct senders per fungible token per day."""
    t = Tables(spark, data_dir)
    return approx_token_senders(t.token_transfers, t.contracts)


def approx_balance_percentiles(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF,
                               run_dir: str | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of native balances at ``cutoff``.

    The balances are written once; the sketch pass and the lookup of the chosen
    balances both read that table.
    """
    run = Run(spark, data_dir, "approx_balance_percentiles", run_dir)
    balances = replace_table(native.native_balances(run.tables.native_txs, cutoff), run.path("balances"))
    return approx_percentiles(balances)


def approx_heavy_hitters(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Addresses involved in at least one percent of token transfer rows, in one pass over the log."""
    run = Run(spark, data_dir, "approx_heavy_hitters", run_dir)
    return heavy_hitters(run.tables.token_transfers, run.path("heavy_hitter_summaries"))

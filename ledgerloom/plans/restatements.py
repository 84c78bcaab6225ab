"""Daily runs that take rows by the time they arrive, and restate earlier days.

Each row belongs to the first run after it was loaded. A run gives the closing balance of
its day, and late rows change the balances that earlier runs gave for earlier days. Only
these changes are computed and kept, each with the day it covers and the run that knew
it: the latest one of a day equals a rebuild. Moves are summed by account, day and run
first, so all windows hold rows of dates, never of transfers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import Limbs
from ledgerloom.functions.dates import as_date, utc_day
from ledgerloom.operators.legs import balance_legs, native_legs, token_legs
from ledgerloom.operators.select import select_transfers, within
from ledgerloom.plans import native, tokens
from ledgerloom.plans.quality import FETCH_MINUTES
from ledgerloom.plans.runs import OPENING_AS_OF, Run
from ledgerloom.session import settled
from ledgerloom.sources.export import replace_table
from ledgerloom.sources.tables import Tables

LAST_DAY = "2019-04-30"
TIMES = ("block_timestamp", "loaded_at")


def run_of(loaded_at, minutes: int, first_run: dt.date):
    """Date of the first run at or after ``loaded_at``; runs start ``minutes`` after midnight UTC."""
    before = F.timestamp_micros(F.unix_micros(loaded_at) - F.lit(minutes * 60_000_000 + 1))
    return F.greatest(F.date_add(utc_day(before), 1), F.lit(first_run))


def restated(opening: DataFrame, legs: DataFrame, limbs: Limbs, keys: tuple[str, ...], minutes: int,
             start=OPENING_AS_OF, last_day=LAST_DAY) -> DataFrame:
    """(run_date, day, keys..., previous_balance, balance) for each balance that a run changes.

    ``legs`` carries ``TIMES``. Run R gives the days up to R - 1, so it can restate those up to R - 2.
    """
    dated = legs.select(*keys, "value", "sign", utc_day(F.col("block_timestamp")).alias("day"),
                        run_of(F.col("loaded_at"), minutes, as_date(start) + dt.timedelta(days=1)).alias("run_date"))
    moves = settled(limbs.split(dated, (*keys, "day", "run_date"), "value", "sign").groupBy(*keys, "day", "run_date").agg(*limbs.sums()))
    until = F.least(F.date_sub("run_date", 2), F.lit(as_date(last_day)))
    late = moves.where(F.col("day") <= until).select(*keys, "run_date", F.explode(F.sequence("day", until)).alias("day"), *limbs.names("_l"))
    changes = late.groupBy(*keys, "day", "run_date").agg(*limbs.sums())
    # What this run and later ones add to a day isn't in the balance that the run before gave.
    order = Window.partitionBy(*keys, "day").orderBy(F.desc("run_date"))
    unknown = {"_u": order.rowsBetween(Window.unboundedPreceding, Window.currentRow), "_v": order.rowsBetween(Window.unboundedPreceding, -1)}
    changes = changes.select("*", *[F.sum(n).over(w).alias(c) for p, w in unknown.items() for n, c in zip(limbs.names("_l"), limbs.names(p))])

    first = limbs.split(balance_legs(opening, keys), keys, "value").withColumn("day", F.lit(as_date(start)))
    asked = changes.select(*keys, "day").distinct()
    days = moves.drop("run_date").unionByName(first).join(changes.select(*keys).distinct(), list(keys), "left_semi")
    running = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = days.unionByName(asked, allowMissingColumns=True).groupBy(*keys, "day").agg(*limbs.sums()).select(
        *keys, "day", *[F.sum(n).over(running).alias(t) for n, t in zip(limbs.names("_l"), limbs.names("_t"))])
    found = limbs.add_sign(changes.join(closing, [*keys, "day"]), "_l", "changed").where("changed <> 0")
    found = limbs.subtract(limbs.subtract(found, "_t", "_u", "_p"), "_t", "_v", "_b")
    return limbs.render(limbs.render(found, "_p", "previous_balance"), "_b", "balance").select(
        "run_date", "day", *keys, "previous_balance", "balance")


def restatements(t: Tables, start=OPENING_AS_OF) -> DataFrame:
    """Restated balances of the native coin (``token_address`` NULL) and of all fungible tokens."""
    txs = within(t.native_txs, start)
    coin = restated(t.native_opening, native_legs(txs, TIMES), Limbs.holding((txs, "value"), (t.native_opening, "balance")),
                    native.KEY, FETCH_MINUTES["native"], start)
    transfers = select_transfers(t.token_transfers, t.contracts, tokens.STANDARD, start)
    fungible = restated(t.token_opening, token_legs(transfers, extra=TIMES),
                        tokens.amount_limbs(t.token_transfers, start, None, "token", (t.token_opening, "balance")),
                        tokens.KEY, FETCH_MINUTES["erc20"], start)
    return fungible.unionByName(coin.withColumn("token_address", F.lit(None).cast("string")))


def ledger_restatements(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Write and return every closing balance that a later daily run restates."""
    run = Run(spark, data_dir, "ledger_restatements", run_dir)
    return replace_table(restatements(run.tables), run.path("restatements"))

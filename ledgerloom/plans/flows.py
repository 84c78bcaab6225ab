"""Where holdings come from: how long they have been held, and who first funded an address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import require_digits
from ledgerloom.functions.dates import utc_day
from ledgerloom.plans.accounts import KEY, account_legs, account_limbs
from ledgerloom.plans.runs import REBUILD_CUTOFF
from ledgerloom.session import settled
from ledgerloom.sources.tables import Tables


def age_of_supply(t: Tables, cutoff=REBUILD_CUTOFF) -> DataFrame:
    """Each asset's supply at ``cutoff`` by the day on which its holders received it.

    A positive balance consists of the account's latest receipts. Receipts are summed by
    day first, so a window holds one row per day of an account, however busy it is. From
    the last day back, a day counts in full while the later ones leave enough of the
    balance, and in part where the balance is reached.
    """
    limbs = account_limbs(t, end=cutoff)
    legs = account_legs(t, end=cutoff).withColumn("day", utc_day(F.col("block_timestamp")))
    days = limbs.split(legs, (*KEY, "day", "sign"), "value", "sign").groupBy(*KEY, "day").agg(
        *limbs.sums(out="_n"), *limbs.sums(when=F.col("sign") > 0, out="_r"))
    account = Window.partitionBy(*KEY)
    later = account.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    sums = days.select(*KEY, "day", *limbs.names("_r"),
                       *[F.sum(n).over(account).alias(b) for n, b in zip(limbs.names("_n"), limbs.names("_b"))],
                       *[F.sum(r).over(later).alias(c) for r, c in zip(limbs.names("_r"), limbs.names("_c"))])
    left = limbs.add_sign(limbs.subtract(sums, "_b", "_c", "_left"), "_left", "open").where("open > 0")
    beyond = limbs.add_sign(limbs.subtract(left, "_r", "_left", "_x"), "_x", "beyond")
    held = beyond.select(*KEY, "day", *[F.when(F.col("beyond") > 0, F.col(rest)).otherwise(F.col(r)).alias(n) for rest, r, n in zip(
        limbs.names("_left"), limbs.names("_r"), limbs.names("_l"))])
    amounts = limbs.add_sign(held, "_l", "any").where("any > 0").groupBy("token_address", "day").agg(
        *limbs.sums(), F.count("*").alias("holders"))
    return limbs.render(amounts, out="amount").select("token_address", "day", "amount", "holders")


def first_fundings(txs: DataFrame) -> DataFrame:
    """Funder and time of the first transfer of value to each address from another one."""
    value = require_digits(F.col("value"))
    sent = txs.select("from_address", "to_address", "block_timestamp", "hash", value.alias("value")) \
        .where(F.col("value").rlike("[1-9]") & (F.col("from_address") != F.col("to_address")))
    first = F.min(F.struct("block_timestamp", "hash", "from_address"))
    return sent.groupBy(F.col("to_address").alias("address")).agg(first.alias("first")).select(
        "address", F.col("first.from_address").alias("funder"), F.col("first.block_timestamp").alias("funded_at"))


def funding_chains(txs: DataFrame) -> DataFrame:
    """First funding of each address, with the start of the chain of fundings behind it.

    The chain goes on while a funder was itself funded strictly earlier, so it has no
    loops. Every address points to its funder at first. Each round replaces the pointer
    of an unfinished chain by the pointer found there, which doubles its reach: a chain of
    10,000 steps takes 14 rounds. Finished chains stay as they are.
    """
    fundings = settled(first_fundings(txs))
    earlier = fundings.select(F.col("address").alias("funder"), F.col("funded_at").alias("before"))
    chains = settled(fundings.join(earlier, "funder", "left").select(
        "address", "funder", "funded_at", F.col("funder").alias("origin"), F.lit(1).cast("long").alias("hops"),
        F.coalesce(F.col("before") < F.col("funded_at"), F.lit(False)).alias("open")))
    while not chains.where("open").isEmpty():
        reach = chains.select(F.col("address").alias("origin"), F.col("origin").alias("beyond"), F.col("hops").alias("more"), F.col("open").alias("still"))
        further = chains.where("open").join(reach, "origin").select(
            "address", "funder", "funded_at", F.col("beyond").alias("origin"), (F.col("hops") + F.col("more")).alias("hops"), F.col("still").alias("open"))
        chains = settled(chains.where("NOT open").union(further))
    return chains.drop("open")


def supply_by_age(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF) -> DataFrame:
    """How long today's holders have held."""
    return age_of_supply(Tables(spark, data_dir), cutoff)


def funding_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who first funded each address, and where the chain behind it begins."""
    return funding_chains(Tables(spark, data_dir).native_txs).select("address", "funder", "funded_at", "origin", "hops")


# ---- reference SQL (DuckDB, tables as views under their names) -----------------

SUPPLY_BY_AGE_SQL = """
WITH legs AS (
  SELECT from_address AS address, NULL::VARCHAR AS token_address, -(value::BIGNUM) AS amount, '0'::BIGNUM AS received, block_timestamp AS ts
  FROM native_txs WHERE value IS NOT NULL
  UNION ALL SELECT to_address, NULL, value::BIGNUM, value::BIGNUM, block_timestamp
  FROM native_txs WHERE value IS NOT NULL AND to_address IS NOT NULL
  UNION ALL SELECT from_address, token_address, -(value::BIGNUM), '0'::BIGNUM, block_timestamp
  FROM token_transfers WHERE token_address IN (SELECT address FROM contracts WHERE is_erc20)
  UNION ALL SELECT to_address, token_address, value::BIGNUM, value::BIGNUM, block_timestamp
  FROM token_transfers WHERE token_address IN (SELECT address FROM contracts WHERE is_erc20)),
days AS (
  SELECT address, token_address, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, sum(amount) AS amount, sum(received) AS received
  FROM legs WHERE ts < TIMESTAMPTZ '2019-04-14 00:00:00+00' GROUP BY ALL),
balances AS (SELECT address, token_address, sum(amount) AS balance FROM days GROUP BY ALL),
rest AS (
  SELECT d.address, d.token_address, d.day, any_value(d.received) AS received,
         any_value(b.balance) + -coalesce(sum(l.received), '0'::BIGNUM) AS rest
  FROM days d JOIN balances b ON b.address = d.address AND b.token_address IS NOT DISTINCT FROM d.token_address
  LEFT JOIN days l ON l.address = d.address AND l.token_address IS NOT DISTINCT FROM d.token_address AND l.day > d.day
  GROUP BY d.address, d.token_address, d.day)
SELECT token_address, day, CAST(sum(CASE WHEN rest < received THEN rest ELSE received END) AS VARCHAR) AS amount, count(*) AS holders
FROM rest WHERE rest > '0'::BIGNUM AND received > '0'::BIGNUM GROUP BY token_address, day
"""

FUNDING_ORIGIN_SQL = """
WITH RECURSIVE fundings AS (
  SELECT to_address AS address, from_address AS funder, block_timestamp AS funded_at FROM native_txs
  WHERE value::BIGNUM > '0'::BIGNUM AND to_address IS NOT NULL AND from_address <> to_address
  QUALIFY row_number() OVER (PARTITION BY to_address ORDER BY block_timestamp, hash) = 1),
chains AS (
  SELECT address, funder AS origin, funded_at AS at, 1 AS hops FROM fundings
  UNION ALL SELECT c.address, f.funder, f.funded_at, c.hops + 1 FROM chains c JOIN fundings f ON f.address = c.origin AND f.funded_at < c.at)
SELECT f.address, f.funder, f.funded_at, arg_max(c.origin, c.hops) AS origin, CAST(max(c.hops) AS BIGINT) AS hops
FROM fundings f JOIN chains c USING (address) GROUP BY f.address, f.funder, f.funded_at
"""

"""Reports over the ledgers and the raw logs: rankings, distributions, daily activity.

Rankings order balances as exact integers by sign, length and digits; per-group
top-k uses ``row_number`` filters, which Spark evaluates with a partial window
group limit before the shuffle, so a hot token sends at most k rows per map task.
Distinct counts are grouped aggregations with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import Limbs, order_of, require_digits, sign_of
from ledgerloom.functions.dates import utc_day
from ledgerloom.operators.select import ZERO_ADDRESS, flagged, standards
from ledgerloom.plans import native, tokens
from ledgerloom.plans.runs import REBUILD_CUTOFF
from ledgerloom.sources.tables import Tables


def _ranked(balances: DataFrame, partition: tuple[str, ...], limit: int) -> DataFrame:
    """Rows ranked 1..limit by balance (largest first, ties by address) within ``partition``."""
    ordering = [key.desc() for key in order_of(F.col("balance"))] + [F.col("address").asc()]
    if not partition:
        balances = balances.orderBy(*ordering).limit(limit)
        window = Window.orderBy(*ordering)
    else:
        window = Window.partitionBy(*partition).orderBy(*ordering)
    ranked = balances.withColumn("rank", F.row_number().over(window))
    return ranked.where(F.col("rank") <= limit).withColumn("rank", F.col("rank").cast("int"))


def rich_list(native_balances: DataFrame, size: int = 100) -> DataFrame:
    return _ranked(native_balances, (), size).select("rank", "address", "balance")


def top_holders(token_balances: DataFrame, size: int = 10) -> DataFrame:
    return _ranked(token_balances, ("token_address",), size).select(
        "token_address", "rank", "address", "balance")


def holder_concentration(token_balances: DataFrame, limbs: Limbs, top: int = 10) -> DataFrame:
    """Per token: positive holders, exact positive supply, exact supply of the ``top``
    largest holders and its share of the positive supply. ``limbs`` holds the balances."""
    signed = token_balances.withColumn("_positive", sign_of(F.col("balance")) > 0)
    # Positive balances rank first, so the top positive holders are the positive
    # rows among the top ranks of all holders.
    ranked = _ranked(signed, ("token_address",), top).select("token_address", "balance", "_positive")
    top_sums = limbs.render(limbs.split(ranked, ("token_address", "_positive"), "balance")
                            .groupBy("token_address").agg(*limbs.sums(when=F.col("_positive"))), out="top_supply")
    all_sums = limbs.split(signed, ("token_address", "_positive"), "balance").groupBy("token_address") \
        .agg(F.count(F.when(F.col("_positive"), 1)).alias("holders"), *limbs.sums(when=F.col("_positive")))
    all_sums = limbs.render(all_sums.where(F.col("holders") > 0), out="positive_supply")
    joined = all_sums.join(top_sums, "token_address")
    share = F.col("top_supply").cast("double") / F.col("positive_supply").cast("double")
    return joined.select("token_address", "holders", "positive_supply", "top_supply", share.alias("top_share"))


def holder_counts(token_balances: DataFrame) -> DataFrame:
    s = sign_of(F.col("balance"))
    return token_balances.groupBy("token_address").agg(
        F.count(F.when(s > 0, 1)).alias("holders"),
        F.count(F.when(s == 0, 1)).alias("zero_holders"),
        F.count(F.when(s < 0, 1)).alias("negative_holders"))


def balance_summary(native_balances: DataFrame, limbs: Limbs) -> DataFrame:
    """One row: address counts by sign and the exact totals of positive and negative balances.

    ``limbs`` holds the balances.
    """
    s = sign_of(F.col("balance"))
    summary = limbs.split(native_balances.withColumn("_s", s), ("_s",), "balance").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.count(F.when(F.col("_s") > 0, 1)).alias("positive"),
        F.count(F.when(F.col("_s") == 0, 1)).alias("zero"),
        F.count(F.when(F.col("_s") < 0, 1)).alias("negative"),
        *limbs.sums(when=F.col("_s") > 0, out="_p"),
        *limbs.sums(when=F.col("_s") < 0, out="_n"))
    summary = limbs.render(limbs.render(summary, "_p", "total_positive"), "_n", "total_negative")
    return summary.select("addresses", "positive", "zero", "negative", "total_positive", "total_negative")


def token_supply(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Minted (sent by the zero address), burned (sent to it) and net supply per fungible token."""
    selected = transfers.join(flagged(contracts, "erc20").withColumnRenamed("address", "token_address"),
                              "token_address", "left_semi")
    rows = selected.select("token_address", "from_address", "to_address",
                           require_digits(F.col("value")).alias("value"))
    limbs = tokens.amount_limbs(transfers)
    sums = limbs.split(rows, ("token_address", "from_address", "to_address"), "value").groupBy("token_address").agg(
        *limbs.sums(when=F.col("from_address") == ZERO_ADDRESS, out="_m"),
        *limbs.sums(when=F.col("to_address") == ZERO_ADDRESS, out="_b"))
    sums = limbs.subtract(sums, "_m", "_b", "_d")
    sums = limbs.render(limbs.render(limbs.render(sums, "_m", "minted"), "_b", "burned"), "_d", "net_supply")
    return sums.select("token_address", "minted", "burned", "net_supply")


def unreceived_value(txs: DataFrame) -> DataFrame:
    """Per day, value debited from senders with no recipient (contract creations)."""
    rows = txs.where(F.col("to_address").isNull() & F.col("value").isNotNull()).select(
        utc_day(F.col("block_timestamp")).alias("day"), require_digits(F.col("value")).alias("value"))
    limbs = Limbs.holding((txs, "value"))
    sums = limbs.split(rows, ("day",), "value").groupBy("day").agg(F.count(F.lit(1)).alias("rows"), *limbs.sums())
    return limbs.render(sums, out="total_value").select("day", "rows", "total_value")


def daily_volume(txs: DataFrame) -> DataFrame:
    rows = txs.select(utc_day(F.col("block_timestamp")).alias("day"), "from_address", "to_address",
                      require_digits(F.col("value")).alias("value"))
    limbs = Limbs.holding((txs, "value"))
    sums = limbs.split(rows, ("day", "from_address", "to_address"), "value").groupBy("day").agg(
        F.count(F.lit(1)).alias("transactions"), *limbs.sums(),
        F.countDistinct("from_address").alias("senders"),
        F.countDistinct("to_address").alias("receivers"))
    return limbs.render(sums, out="total_value").select(
        "day", "transactions", "total_value", "senders", "receivers")


def token_daily_activity(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per day and token standard: transfers, distinct tokens, senders and receivers."""
    kinds = standards(contracts).withColumnRenamed("address", "token_address")
    rows = transfers.join(kinds, "token_address").select(
        utc_day(F.col("block_timestamp")).alias("day"), "standard", "token_address",
        "from_address", "to_address")
    return rows.groupBy("day", "standard").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.countDistinct("token_address").alias("tokens"),
        F.countDistinct("from_address").alias("senders"),
        F.countDistinct("to_address").alias("receivers"))


def _endpoints(df: DataFrame) -> DataFrame:
    """(day, address) for both ends of every row; NULL addresses dropped."""
    return df.select(utc_day(F.col("block_timestamp")).alias("day"),
                     F.explode(F.array("from_address", "to_address")).alias("address")) \
             .where(F.col("address").isNotNull())


def active_addresses(txs: DataFrame, transfers: DataFrame) -> DataFrame:
    both = _endpoints(txs).unionByName(_endpoints(transfers))
    return both.groupBy("day").agg(F.countDistinct("address").alias("active"))


def activity_summary(txs: DataFrame) -> DataFrame:
    """Per address: first and last activity, rows sent and received, distinct counterparties."""
    sides = F.array(
        F.struct(F.col("from_address").alias("address"), F.col("to_address").alias("other"),
                 F.lit(1).alias("sent"), F.lit(0).alias("received")),
        F.struct(F.col("to_address").alias("address"), F.col("from_address").alias("other"),
                 F.lit(0).alias("sent"), F.lit(1).alias("received")))
    rows = txs.select("block_timestamp", F.inline(sides)).where(F.col("address").isNotNull())
    other = F.when(F.col("other") != F.col("address"), F.col("other"))
    return rows.groupBy("address").agg(
        F.min("block_timestamp").alias("first_seen"), F.max("block_timestamp").alias("last_seen"),
        F.sum("sent").cast("long").alias("sent"), F.sum("received").cast("long").alias("received"),
        F.countDistinct(other).alias("counterparties"))


def counterparty_edges(txs: DataFrame) -> DataFrame:
    rows = txs.where(F.col("to_address").isNotNull()).select(
        "from_address", "to_address", "block_timestamp", require_digits(F.col("value")).alias("value"))
    limbs = Limbs.holding((txs, "value"))
    sums = limbs.split(rows, ("from_address", "to_address", "block_timestamp"), "value").groupBy("from_address", "to_address").agg(
        F.count(F.lit(1)).alias("transfers"), *limbs.sums(),
        F.min("block_timestamp").alias("first_at"), F.max("block_timestamp").alias("last_at"))
    return limbs.render(sums, out="total_value").select(
        "from_address", "to_address", "transfers", "total_value", "first_at", "last_at")


# ---- job entry points -----------------------------------------------------------

def native_rich_list(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF) -> DataFrame:
    """The hundred largest native balances at ``cutoff``."""
    return rich_list(native.native_balances(Tables(spark, data_dir).native_txs, cutoff))


def token_top_holders(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF) -> DataFrame:
    """The ten largest holders of each fungible token at ``cutoff``."""
    t = Tables(spark, data_dir)
    return top_holders(tokens.token_balances(t.token_transfers, t.contracts, cutoff))


def token_holder_counts(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF) -> DataFrame:
    """Holders with positive, zero and negative balance per fungible token."""
    t = Tables(spark, data_dir)
    return holder_counts(tokens.token_balances(t.token_transfers, t.contracts, cutoff))


def token_holder_concentration(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF) -> DataFrame:
    """Share of each fungible token's positive supply held by its ten largest holders."""
    t = Tables(spark, data_dir)
    limbs = tokens.amount_limbs(t.token_transfers, None, cutoff)
    return holder_concentration(tokens.token_balances(t.token_transfers, t.contracts, cutoff), limbs.wider())


def token_supply_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minted, burned and net supply per fungible token over the whole log."""
    t = Tables(spark, data_dir)
    return token_supply(t.token_transfers, t.contracts)


def native_balance_summary(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF) -> DataFrame:
    """Counts and exact totals of positive, zero and negative native balances."""
    txs = Tables(spark, data_dir).native_txs
    return balance_summary(native.native_balances(txs, cutoff), Limbs.holding((txs, "value")).wider())


def native_unreceived_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value sent to no recipient per day."""
    return unreceived_value(Tables(spark, data_dir).native_txs)


def native_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily native transactions, value moved, senders and receivers."""
    return daily_volume(Tables(spark, data_dir).native_txs)


def token_daily_activity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily token transfers, tokens, senders and receivers per standard."""
    t = Tables(spark, data_dir)
    return token_daily_activity(t.token_transfers, t.contracts)


def daily_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct addresses active per day across native and token transfers."""
    t = Tables(spark, data_dir)
    return active_addresses(t.native_txs, t.token_transfers)


def address_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address activity in native transfers."""
    return activity_summary(Tables(spark, data_dir).native_txs)


def counterparty_edges_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregated native transfer edges between sender and recipient."""
    return counterparty_edges(Tables(spark, data_dir).native_txs)


def flagged_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token contracts by standard from the contract dimension."""
    return standards(Tables(spark, data_dir).contracts)


# ---- reference SQL (DuckDB, tables as views under their names) -----------------

_DAY = "CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE)"
_C20 = "(SELECT DISTINCT address FROM contracts WHERE is_erc20 IS TRUE)"
_ZERO = "'0x" + "0" * 40 + "'"

NATIVE_RICH_LIST_SQL = (
    "SELECT CAST(rank AS INTEGER) AS rank, address, balance FROM ("
    "SELECT row_number() OVER (ORDER BY balance::BIGNUM DESC, address) AS rank, address, balance "
    f"FROM ({native.NATIVE_BALANCES_SQL}) b) r WHERE rank <= 100")

TOKEN_TOP_HOLDERS_SQL = (
    "SELECT token_address, CAST(rank AS INTEGER) AS rank, address, balance FROM ("
    "SELECT row_number() OVER (PARTITION BY token_address ORDER BY balance::BIGNUM DESC, address) AS rank, "
    f"token_address, address, balance FROM ({tokens.TOKEN_BALANCES_SQL}) b) r WHERE rank <= 10")

TOKEN_HOLDER_COUNTS_SQL = (
    "SELECT token_address, count(*) FILTER (WHERE balance::BIGNUM > 0) AS holders, "
    "count(*) FILTER (WHERE balance::BIGNUM = 0) AS zero_holders, "
    "count(*) FILTER (WHERE balance::BIGNUM < 0) AS negative_holders "
    f"FROM ({tokens.TOKEN_BALANCES_SQL}) b GROUP BY token_address")

NATIVE_BALANCE_SUMMARY_SQL = (
    "SELECT count(*) AS addresses, count(*) FILTER (WHERE balance::BIGNUM > 0) AS positive, "
    "count(*) FILTER (WHERE balance::BIGNUM = 0) AS zero, count(*) FILTER (WHERE balance::BIGNUM < 0) AS negative, "
    "coalesce(CAST(sum(balance::BIGNUM) FILTER (WHERE balance::BIGNUM > 0) AS VARCHAR), '0') AS total_positive, "
    "coalesce(CAST(sum(balance::BIGNUM) FILTER (WHERE balance::BIGNUM < 0) AS VARCHAR), '0') AS total_negative "
    f"FROM ({native.NATIVE_BALANCES_SQL}) b")

TOKEN_SUPPLY_SQL = (
    "SELECT token_address, "
    f"coalesce(CAST(sum(value::BIGNUM) FILTER (WHERE from_address = {_ZERO}) AS VARCHAR), '0') AS minted, "
    f"coalesce(CAST(sum(value::BIGNUM) FILTER (WHERE to_address = {_ZERO}) AS VARCHAR), '0') AS burned, "
    f"CAST(coalesce(sum(value::BIGNUM) FILTER (WHERE from_address = {_ZERO}), '0'::BIGNUM) "
    f"- coalesce(sum(value::BIGNUM) FILTER (WHERE to_address = {_ZERO}), '0'::BIGNUM) AS VARCHAR) AS net_supply "
    f"FROM token_transfers WHERE token_address IN {_C20} GROUP BY token_address")

NATIVE_UNRECEIVED_VALUE_SQL = (
    f"SELECT {_DAY} AS day, count(*) AS rows, CAST(sum(value::BIGNUM) AS VARCHAR) AS total_value "
    "FROM native_txs WHERE to_address IS NULL AND value IS NOT NULL GROUP BY 1")

NATIVE_DAILY_VOLUME_SQL = (
    f"SELECT {_DAY} AS day, count(*) AS transactions, "
    "coalesce(CAST(sum(value::BIGNUM) AS VARCHAR), '0') AS total_value, "
    "count(DISTINCT from_address) AS senders, count(DISTINCT to_address) AS receivers "
    "FROM native_txs GROUP BY 1")

TOKEN_DAILY_ACTIVITY_SQL = (
    f"SELECT {_DAY} AS day, standard, count(*) AS transfers, count(DISTINCT token_address) AS tokens, "
    "count(DISTINCT from_address) AS senders, count(DISTINCT to_address) AS receivers "
    "FROM token_transfers t JOIN ("
    "SELECT DISTINCT address, 'erc20' AS standard FROM contracts WHERE is_erc20 IS TRUE UNION "
    "SELECT DISTINCT address, 'erc721' FROM contracts WHERE is_erc721 IS TRUE) c ON t.token_address = c.address "
    "GROUP BY 1, 2")

DAILY_ACTIVE_ADDRESSES_SQL = (
    "SELECT day, count(DISTINCT address) AS active FROM ("
    f"SELECT {_DAY} AS day, from_address AS address FROM native_txs UNION ALL "
    f"SELECT {_DAY}, to_address FROM native_txs UNION ALL "
    f"SELECT {_DAY}, from_address FROM token_transfers UNION ALL "
    f"SELECT {_DAY}, to_address FROM token_transfers) a WHERE address IS NOT NULL GROUP BY day")

ADDRESS_ACTIVITY_SUMMARY_SQL = (
    "SELECT address, min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen, "
    "CAST(sum(sent) AS BIGINT) AS sent, CAST(sum(received) AS BIGINT) AS received, "
    "count(DISTINCT CASE WHEN other <> address THEN other END) AS counterparties FROM ("
    "SELECT from_address AS address, to_address AS other, 1 AS sent, 0 AS received, block_timestamp FROM native_txs "
    "UNION ALL SELECT to_address, from_address, 0, 1, block_timestamp FROM native_txs) s "
    "WHERE address IS NOT NULL GROUP BY address")

COUNTERPARTY_EDGES_SQL = (
    "SELECT from_address, to_address, count(*) AS transfers, "
    "coalesce(CAST(sum(value::BIGNUM) AS VARCHAR), '0') AS total_value, "
    "min(block_timestamp) AS first_at, max(block_timestamp) AS last_at "
    "FROM native_txs WHERE to_address IS NOT NULL GROUP BY from_address, to_address")

FLAGGED_CONTRACTS_SQL = (
    "SELECT DISTINCT address, 'erc20' AS standard FROM contracts WHERE is_erc20 IS TRUE UNION "
    "SELECT DISTINCT address, 'erc721' FROM contracts WHERE is_erc721 IS TRUE")

TOKEN_HOLDER_CONCENTRATION_SQL = (
    "WITH b AS (SELECT token_address, address, balance::BIGNUM AS v FROM (" + tokens.TOKEN_BALANCES_SQL + ") x "
    "WHERE balance::BIGNUM > 0), r AS (SELECT *, row_number() OVER (PARTITION BY token_address "
    "ORDER BY v DESC, address) AS rank FROM b) "
    "SELECT token_address, count(*) AS holders, CAST(sum(v) AS VARCHAR) AS positive_supply, "
    "CAST(sum(v) FILTER (WHERE rank <= 10) AS VARCHAR) AS top_supply, "
    "CAST(CAST(sum(v) FILTER (WHERE rank <= 10) AS VARCHAR) AS DOUBLE) / CAST(CAST(sum(v) AS VARCHAR) AS DOUBLE) "
    "AS top_share FROM r GROUP BY token_address")

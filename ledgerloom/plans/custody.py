"""NFT custody: follow each id through its transfers in custody order.

Custody order is (block_timestamp, log_index, transaction_hash); rows with equal
(transaction_hash, log_index) are copies and count once. Per-id work is grouped
by (token_address, token_id), so the unit of a shuffle partition is one id's
history, never a whole collection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_date, instant, utc_day

from ledgerloom.functions.ids import join_ids, split_ids
from ledgerloom.operators.select import ZERO_ADDRESS, select_transfers
from ledgerloom.plans import nfts
from ledgerloom.plans.runs import HISTORY_FIRST_DAY, HISTORY_LAST_DAY, REBUILD_CUTOFF
from ledgerloom.sources.tables import Tables

ORDER = ("block_timestamp", "log_index", "transaction_hash")


def id_moves(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per distinct NFT transfer row and id it carries, any time.

    Rows sharing (transaction_hash, log_index) are exact copies, so a ``distinct``
    over the columns used keeps each transfer once.
    """
    rows = select_transfers(transfers, contracts, nfts.STANDARD, scope="token") \
        .select(*ORDER, "token_address", "from_address", "to_address", "value").distinct()
    return rows.select(*ORDER, "token_address", "from_address", "to_address",
                       F.explode(split_ids(F.col("value"))).alias("token_id"))


def current_owner(moves: DataFrame) -> DataFrame:
    last = F.struct(*[F.col(c) for c in ORDER])
    return moves.groupBy("token_address", "token_id").agg(
        F.max_by("to_address", last).alias("owner"),
        F.count(F.lit(1)).alias("transfers"),
        F.max("block_timestamp").alias("last_transfer_at"))


def custody_violations(moves: DataFrame, opening: DataFrame) -> DataFrame:
    """Moves whose sender is not the holder the previous move (or the opening snapshot) implies."""
    opening_holder = nfts.opening_decode(opening).where(F.col("side") == "deposit") \
        .groupBy("token_address", "token_id").agg(F.min("address").alias("_opening"))
    w = Window.partitionBy("token_address", "token_id").orderBy(*ORDER)
    chained = moves.withColumn("_previous", F.lag("to_address").over(w)) \
                   .join(opening_holder, ["token_address", "token_id"], "left")
    expected = F.coalesce(F.col("_previous"), F.col("_opening"), F.lit(ZERO_ADDRESS))
    return chained.withColumn("expected_holder", expected) \
        .where(~F.col("from_address").eqNullSafe(F.col("expected_holder"))) \
        .select("transaction_hash", "log_index", "token_address", "token_id", "from_address", "expected_holder")


def provenance(moves: DataFrame) -> DataFrame:
    chain = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in ORDER], "to_address", "from_address")))
    by_id = moves.groupBy("token_address", "token_id").agg(chain.alias("_chain"))
    first_from = F.col("_chain")[0]["from_address"]
    return by_id.select(
        "token_address", "token_id",
        F.transform("_chain", lambda step: step["to_address"]).alias("holders"),
        F.size("_chain").alias("hops"),
        first_from.alias("first_from"),
        (first_from == F.lit(ZERO_ADDRESS)).alias("minted"))


def daily_owner(moves: DataFrame, first_day, last_day) -> DataFrame:
    """(day, token_address, token_id, owner) at the close of every day in [first_day, last_day].

    An id appears from the first day it has closed a move; moves before
    ``first_day`` count towards that day. The last move of each id and day is a
    grouped ``max_by``; quiet days repeat it through ``lead`` and ``sequence``.
    """
    first, last = as_date(first_day), as_date(last_day)
    end = last + dt.timedelta(days=1)
    dated = moves.where(F.col("block_timestamp") < instant(end)) \
        .withColumn("day", F.greatest(utc_day(F.col("block_timestamp")), F.lit(first)))
    order = F.struct(*[F.col(c) for c in ORDER])
    per_day = dated.groupBy("token_address", "token_id", "day").agg(F.max_by("to_address", order).alias("owner"))
    w = Window.partitionBy("token_address", "token_id").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(w), 1), F.lit(last))
    filled = per_day.withColumn("_until", until) \
        .withColumn("day", F.explode(F.sequence(F.col("day"), F.col("_until"))))
    return filled.select("day", "token_address", "token_id", "owner")


def collection_summary(state: DataFrame) -> DataFrame:
    per_key = state.groupBy("address", "token_address").agg(
        F.count(F.when(F.col("net") > 0, 1)).alias("_held"),
        F.max(F.col("net") < 0).alias("_owes"))
    return per_key.groupBy("token_address").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("_held") > 0, 1)).alias("holders"),
        F.sum("_held").cast("long").alias("ids_held"),
        F.count(F.when(F.col("_owes"), 1)).alias("keys_with_debit"))


def multi_holder_ids(state: DataFrame) -> DataFrame:
    held = state.where(F.col("net") > 0)
    return held.groupBy("token_address", "token_id").agg(
        F.count(F.lit(1)).alias("holders"),
        F.array_sort(F.collect_list("address")).alias("addresses")).where(F.col("holders") >= 2)


def original_reducer(transfers: DataFrame, contracts: DataFrame, cutoff=REBUILD_CUTOFF) -> DataFrame:
    """NFT holdings as the legacy pairwise set reducer produces them once debits fire.

    The reducer merges two partial results by uniting each side and cancelling
    ids found on both. Per id that is a count clamped to [-1, 1], so it is
    applied per (holder, collection, id) in custody order, the order a
    sequential reduce over time takes (a row's credit before its debit). A key
    with a single leg skips the reducer and keeps its value text unchanged.
    """
    selected = select_transfers(transfers, contracts, nfts.STANDARD, end=cutoff)
    sides = F.array(
        F.struct(F.col("to_address").alias("address"), F.lit(1).alias("sign"), F.lit(0).alias("side")),
        F.struct(F.col("from_address").alias("address"), F.lit(-1).alias("sign"), F.lit(1).alias("side")))
    legs = selected.select(*ORDER, "token_address", "value", F.inline(sides)).where(F.col("address").isNotNull())
    key = ("address", "token_address")
    per_key = legs.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_legs"), F.first("value").alias("_value"), F.first("sign").alias("_sign"))
    moves = legs.select(*key, *ORDER, "side", "sign", F.explode(split_ids(F.col("value"))).alias("token_id"))
    steps = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in ORDER], "side", "sign")))
    folded = moves.groupBy(*key, "token_id").agg(
        F.aggregate(steps, F.lit(0), lambda acc, s: F.greatest(F.lit(-1), F.least(F.lit(1), acc + s["sign"])))
         .alias("_state"))
    lists = folded.groupBy(*key).agg(
        join_ids(F.collect_list(F.when(F.col("_state") > 0, F.col("token_id")))).alias("_deposit"),
        join_ids(F.collect_list(F.when(F.col("_state") < 0, F.col("token_id")))).alias("_debit"))
    single = F.col("_legs") == 1
    joined = per_key.join(lists, list(key), "left")
    return joined.select(
        *key,
        F.when(single, F.when(F.col("_sign") > 0, F.col("_value")).otherwise(F.lit("")))
         .otherwise(F.coalesce(F.col("_deposit"), F.lit(""))).alias("deposit"),
        F.when(single, F.when(F.col("_sign") < 0, F.col("_value")).otherwise(F.lit("")))
         .otherwise(F.coalesce(F.col("_debit"), F.lit(""))).alias("debit"))


# ---- job entry points -----------------------------------------------------------

def nft_current_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current owner of every NFT id seen in the log."""
    t = Tables(spark, data_dir)
    return current_owner(id_moves(t.token_transfers, t.contracts))


def nft_custody_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NFT moves sent by an address that did not hold the id at that moment."""
    t = Tables(spark, data_dir)
    return custody_violations(id_moves(t.token_transfers, t.contracts), t.nft_opening)


def nft_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain of holders of every NFT id in custody order."""
    t = Tables(spark, data_dir)
    return provenance(id_moves(t.token_transfers, t.contracts))


def nft_collection_summary(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF) -> DataFrame:
    """Per collection at ``cutoff``: keys, holders, ids held and keys owing debits."""
    t = Tables(spark, data_dir)
    return collection_summary(nfts.nft_state(t.token_transfers, t.contracts, cutoff))


def nft_multi_holder_ids(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF) -> DataFrame:
    """Ids the netted ledger shows as held by two or more addresses."""
    t = Tables(spark, data_dir)
    return multi_holder_ids(nfts.nft_state(t.token_transfers, t.contracts, cutoff))


def nft_daily_owner(spark: SparkSession, data_dir: str, first_day=HISTORY_FIRST_DAY,
                    last_day=HISTORY_LAST_DAY) -> DataFrame:
    """Owner of every NFT id at the close of each day of a range, from its transfers."""
    t = Tables(spark, data_dir)
    return daily_owner(id_moves(t.token_transfers, t.contracts), first_day, last_day)


def nft_rebuild_original_reducer(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF) -> DataFrame:
    """NFT holdings before ``cutoff`` as the legacy pairwise reducer computes them."""
    t = Tables(spark, data_dir)
    return original_reducer(t.token_transfers, t.contracts, cutoff)


# ---- reference SQL (DuckDB, tables as views under their names) -----------------

_C721 = "(SELECT DISTINCT address FROM contracts WHERE is_erc721 IS TRUE)"
_IDS = "list_distinct(list_filter(string_split(value, ' '), lambda x: x <> ''))"
_MOVES_SQL = (
    "SELECT block_timestamp, log_index, transaction_hash, token_address, from_address, to_address, "
    f"unnest({_IDS}) AS token_id FROM (SELECT * FROM token_transfers WHERE token_address IN {_C721} "
    "QUALIFY row_number() OVER (PARTITION BY transaction_hash, log_index ORDER BY loaded_at) = 1) r")
_ZERO = "'0x" + "0" * 40 + "'"

NFT_CURRENT_OWNER_SQL = (
    "SELECT token_address, token_id, arg_max(to_address, (block_timestamp, log_index, transaction_hash)) AS owner, "
    f"count(*) AS transfers, max(block_timestamp) AS last_transfer_at FROM ({_MOVES_SQL}) m "
    "GROUP BY token_address, token_id")

NFT_CUSTODY_VIOLATIONS_SQL = (
    "SELECT transaction_hash, log_index, token_address, token_id, from_address, expected_holder FROM ("
    "SELECT m.*, coalesce(lag(to_address) OVER (PARTITION BY m.token_address, m.token_id "
    f"ORDER BY block_timestamp, log_index, transaction_hash), o.holder, {_ZERO}) AS expected_holder "
    f"FROM ({_MOVES_SQL}) m LEFT JOIN (SELECT token_address, token_id, min(address) AS holder FROM ("
    "SELECT address, token_address, unnest(list_distinct(list_filter(string_split(deposit, ' '), "
    "lambda x: x <> ''))) AS token_id FROM nft_opening) d GROUP BY token_address, token_id) o "
    "ON m.token_address = o.token_address AND m.token_id = o.token_id) v "
    "WHERE from_address IS DISTINCT FROM expected_holder")

NFT_PROVENANCE_SQL = (
    "SELECT token_address, token_id, list(to_address ORDER BY block_timestamp, log_index, transaction_hash) AS holders, "
    "CAST(count(*) AS INTEGER) AS hops, "
    "arg_min(from_address, (block_timestamp, log_index, transaction_hash)) AS first_from, "
    f"arg_min(from_address, (block_timestamp, log_index, transaction_hash)) = {_ZERO} AS minted "
    f"FROM ({_MOVES_SQL}) m GROUP BY token_address, token_id")

_STATE_SQL = ("SELECT address, token_address, token_id, sum(sign) AS net FROM ("
              + nfts.NFT_ID_LEGS_SQL + ") l GROUP BY address, token_address, token_id")

NFT_COLLECTION_SUMMARY_SQL = (
    "SELECT token_address, count(*) AS keys, count(*) FILTER (WHERE held > 0) AS holders, "
    "CAST(sum(held) AS BIGINT) AS ids_held, count(*) FILTER (WHERE owes) AS keys_with_debit FROM ("
    "SELECT address, token_address, count(*) FILTER (WHERE net > 0) AS held, bool_or(net < 0) AS owes "
    f"FROM ({_STATE_SQL}) s GROUP BY address, token_address) k GROUP BY token_address")

NFT_MULTI_HOLDER_IDS_SQL = (
    "SELECT token_address, token_id, count(*) AS holders, list(address ORDER BY address) AS addresses "
    f"FROM ({_STATE_SQL}) s WHERE net > 0 GROUP BY token_address, token_id HAVING count(*) >= 2")

NFT_DAILY_OWNER_SQL = (
    "SELECT d.day, m.token_address, m.token_id, "
    "arg_max(m.to_address, (m.block_timestamp, m.log_index, m.transaction_hash)) AS owner "
    "FROM (SELECT CAST(x AS DATE) AS day FROM range(DATE '2019-04-14', DATE '2019-04-21', INTERVAL 1 DAY) t(x)) d "
    f"JOIN ({_MOVES_SQL}) m ON m.block_timestamp < (CAST(d.day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC') "
    "GROUP BY d.day, m.token_address, m.token_id")

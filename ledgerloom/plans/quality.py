"""Data-quality reports: late rows, repeated rows, contract dimension issues, bad amounts.

The daily schedule fetches each UTC day on the following day (fungible tokens at
04:30, NFTs at 05:00, the native coin at 05:30 UTC); a row that lands after its
day was fetched is missed by the daily update until a rebuild. These reports
measure what that and the other feed defects do to the ledgers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import Limbs, is_digits
from ledgerloom.functions.dates import day_start, utc_day
from ledgerloom.operators.legs import balance_legs, native_legs
from ledgerloom.operators.select import flagged, standards
from ledgerloom.plans import tokens
from ledgerloom.plans.runs import REBUILD_CUTOFF, Run
from ledgerloom.sources.export import replace_table
from ledgerloom.sources.tables import Tables

# Minutes after midnight UTC at which each ledger's daily run fetches the previous day.
FETCH_MINUTES = {"erc20": 4 * 60 + 30, "erc721": 5 * 60, "native": 5 * 60 + 30}


def fetched_at(block_timestamp: Column, minutes: int) -> Column:
    """When the daily run that covers this block time fetches it."""
    next_day = F.date_add(utc_day(block_timestamp), 1)
    return F.timestamp_micros(F.unix_micros(day_start(next_day)) + F.lit(minutes * 60_000_000))


def late_arrivals(txs: DataFrame, transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Rows per ledger and day, and those that landed after that day's fetch."""
    coin = txs.select(F.lit("native").alias("ledger"), "block_timestamp", "loaded_at")
    kinds = standards(contracts).withColumnRenamed("address", "token_address")
    token_rows = transfers.join(kinds, "token_address").select(
        F.col("standard").alias("ledger"), "block_timestamp", "loaded_at")
    rows = coin.unionByName(token_rows)
    deadline = F.when(F.col("ledger") == "native", fetched_at(F.col("block_timestamp"), FETCH_MINUTES["native"])) \
        .when(F.col("ledger") == "erc20", fetched_at(F.col("block_timestamp"), FETCH_MINUTES["erc20"])) \
        .otherwise(fetched_at(F.col("block_timestamp"), FETCH_MINUTES["erc721"]))
    return rows.groupBy("ledger", utc_day(F.col("block_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("loaded_at") > deadline, 1)).alias("late_rows"))


def restatement(opening: DataFrame, txs: DataFrame) -> DataFrame:
    """Addresses whose balance from on-time rows differs from the balance over all rows.

    The two differ exactly when the late rows' legs do not sum to zero.
    """
    on_time = F.col("loaded_at") <= fetched_at(F.col("block_timestamp"), FETCH_MINUTES["native"])
    legs = native_legs(txs, extra=("block_timestamp", "loaded_at")) \
        .select("address", "value", "sign", on_time.alias("_on_time"))
    start = balance_legs(opening, ("address",)).withColumn("_on_time", F.lit(True))
    limbs = Limbs.holding((txs, "value"), (opening, "balance"))
    sums = limbs.split(legs.unionByName(start), ("address", "_on_time"), "value", "sign").groupBy("address").agg(
        *limbs.sums(when=F.col("_on_time"), out="_d"), *limbs.sums(when=~F.col("_on_time"), out="_x"))
    differs = limbs.add_sign(sums, "_x", "_late").where(F.col("_late") != 0)
    zero = F.lit(0).cast("decimal(38,0)")
    whole = differs.withColumns({f: F.coalesce(d, zero) + F.coalesce(x, zero) for f, d, x in zip(
        limbs.names("_f"), limbs.names("_d"), limbs.names("_x"))})
    out = limbs.render(limbs.render(limbs.render(whole, "_f", "restated_balance"), "_d", "daily_balance"), "_x", "difference")
    return out.select("address", "daily_balance", "restated_balance", "difference")


def repeated_rows(txs: DataFrame, transfers: DataFrame) -> DataFrame:
    """Row identities delivered two or more times, with their count."""
    coin = txs.groupBy(F.col("hash").alias("row_ref")).count() \
              .select(F.lit("native_txs").alias("source"), "row_ref", F.col("count").alias("copies"))
    token_ref = F.concat(F.col("transaction_hash"), F.lit(":"), F.col("log_index").cast("string"))
    token = transfers.groupBy(token_ref.alias("row_ref")).count() \
                     .select(F.lit("token_transfers").alias("source"), "row_ref", F.col("count").alias("copies"))
    return coin.unionByName(token).where(F.col("copies") >= 2)


def scope_difference(transfers: DataFrame, contracts: DataFrame, cutoff=REBUILD_CUTOFF) -> DataFrame:
    """Keys whose intended fungible balance differs from what the legacy job computes."""
    intended = tokens.token_balances(transfers, contracts, cutoff, "token", True) \
        .withColumnRenamed("balance", "intended_balance")
    written = tokens.token_balances(transfers, contracts, cutoff, "as_written", False) \
        .withColumnRenamed("balance", "as_written_balance")
    both = intended.join(written, ["address", "token_address"], "full_outer")
    return both.where(~F.col("intended_balance").eqNullSafe(F.col("as_written_balance"))) \
               .select("address", "token_address", "intended_balance", "as_written_balance")


def _contract_facts(contracts: DataFrame) -> DataFrame:
    flag = (F.col("is_erc20") == F.lit(True)) | (F.col("is_erc721") == F.lit(True))
    return contracts.groupBy("address").agg(F.max(F.coalesce(flag, F.lit(False))).alias("_flagged"))


def unknown_tokens(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Token contracts in the log that no contract row flags as a token standard."""
    per_token = transfers.groupBy("token_address").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.min("block_timestamp").alias("first_seen"), F.max("block_timestamp").alias("last_seen"))
    facts = _contract_facts(contracts).withColumnRenamed("address", "token_address")
    joined = per_token.join(facts, "token_address", "left")
    return joined.where(~F.coalesce(F.col("_flagged"), F.lit(False))).select(
        "token_address", "transfers", "first_seen", "last_seen",
        F.col("_flagged").isNotNull().alias("listed"))


def contract_audit(contracts: DataFrame, transfers: DataFrame) -> DataFrame:
    """(address, issue, rows) for repeated rows, NULL flags, double flags and unlisted tokens."""
    null_flag = F.col("is_erc20").isNull() | F.col("is_erc721").isNull()
    both = (F.col("is_erc20") == F.lit(True)) & (F.col("is_erc721") == F.lit(True))
    per_address = contracts.groupBy("address").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(null_flag, 1)).alias("_null"),
        F.count(F.when(both, 1)).alias("_both"))
    issues = per_address.select("address", F.inline(F.array(
        F.struct(F.lit("repeated").alias("issue"), F.col("_rows").alias("rows")),
        F.struct(F.lit("null_flag").alias("issue"), F.col("_null").alias("rows")),
        F.struct(F.lit("both_flags").alias("issue"), F.col("_both").alias("rows")))))
    issues = issues.where(F.when(F.col("issue") == "repeated", F.col("rows") > 1).otherwise(F.col("rows") > 0))
    listed = contracts.select(F.col("address").alias("token_address")).distinct()
    unlisted = transfers.groupBy("token_address").agg(F.count(F.lit(1)).alias("rows")) \
        .join(listed, "token_address", "left_anti") \
        .select(F.col("token_address").alias("address"), F.lit("unlisted").alias("issue"), "rows")
    return issues.unionByName(unlisted)


def bad_amounts(txs: DataFrame, transfers: DataFrame, native_opening: DataFrame,
                token_opening: DataFrame, contracts: DataFrame) -> DataFrame:
    """Rows whose amount is not a plain digit string (balances may carry '-'); NULL passes."""
    def failing(df, source, ref, value, signed=False):
        return df.where(F.col(value).isNotNull() & ~is_digits(F.col(value), signed)).select(
            F.lit(source).alias("source"), ref.alias("row_ref"), F.col(value).alias("bad_value"))

    fungible = transfers.join(flagged(contracts, "erc20").withColumnRenamed("address", "token_address"),
                              "token_address", "left_semi")
    return (failing(txs, "native_txs", F.col("hash"), "value")
            .unionByName(failing(fungible, "token_transfers",
                                 F.concat(F.col("transaction_hash"), F.lit(":"), F.col("log_index").cast("string")),
                                 "value"))
            .unionByName(failing(native_opening, "native_opening", F.col("address"), "balance", True))
            .unionByName(failing(token_opening, "token_opening",
                                 F.concat(F.col("address"), F.lit(" "), F.col("token_address")), "balance", True)))


# ---- job entry points -----------------------------------------------------------

def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per ledger and day that landed after the day's scheduled fetch."""
    t = Tables(spark, data_dir)
    return late_arrivals(t.native_txs, t.token_transfers, t.contracts)


def late_row_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Native balances the daily runs got wrong because of late rows, restated."""
    t = Tables(spark, data_dir)
    return restatement(t.native_opening, t.native_txs)


def repeated_transfer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer log rows the feed delivered more than once."""
    t = Tables(spark, data_dir)
    return repeated_rows(t.native_txs, t.token_transfers)


def scope_difference_report(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF) -> DataFrame:
    """Where the legacy fungible balances differ from the intended ones."""
    t = Tables(spark, data_dir)
    return scope_difference(t.token_transfers, t.contracts, cutoff)


def unknown_token_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity of token contracts that no ledger picks up."""
    t = Tables(spark, data_dir)
    return unknown_tokens(t.token_transfers, t.contracts)


def contract_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract dimension issues that change which transfers the token ledgers select."""
    t = Tables(spark, data_dir)
    return contract_audit(t.contracts, t.token_transfers)


def amount_validation(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Write rows with malformed amounts to a quarantine table and return it."""
    run = Run(spark, data_dir, "amount_validation", run_dir)
    t = run.tables
    failing = bad_amounts(t.native_txs, t.token_transfers, t.native_opening, t.token_opening, t.contracts)
    return replace_table(failing, run.path("quarantine/amounts"))


# ---- reference SQL (DuckDB, tables as views under their names) -----------------

_DAY = "CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE)"


def _deadline_sql(minutes: int) -> str:
    return (f"((CAST({_DAY} + 1 AS TIMESTAMP) + INTERVAL {minutes} MINUTE) AT TIME ZONE 'UTC')")


LATE_ARRIVAL_REPORT_SQL = (
    f"SELECT 'native' AS ledger, {_DAY} AS day, count(*) AS rows, "
    f"count(*) FILTER (WHERE loaded_at > {_deadline_sql(330)}) AS late_rows FROM native_txs GROUP BY 2 "
    f"UNION ALL SELECT c.standard, {_DAY}, count(*), "
    f"count(*) FILTER (WHERE loaded_at > CASE WHEN c.standard = 'erc20' THEN {_deadline_sql(270)} "
    f"ELSE {_deadline_sql(300)} END) FROM token_transfers t JOIN ("
    "SELECT DISTINCT address, 'erc20' AS standard FROM contracts WHERE is_erc20 IS TRUE UNION "
    "SELECT DISTINCT address, 'erc721' FROM contracts WHERE is_erc721 IS TRUE) c ON t.token_address = c.address "
    "GROUP BY 1, 2")

LATE_ROW_RESTATEMENT_SQL = (
    "SELECT address, CAST(coalesce(sum(amount) FILTER (WHERE on_time), '0'::BIGNUM) AS VARCHAR) AS daily_balance, "
    "CAST(sum(amount) AS VARCHAR) AS restated_balance, "
    "CAST(coalesce(sum(amount) FILTER (WHERE NOT on_time), '0'::BIGNUM) AS VARCHAR) AS difference FROM ("
    "SELECT address, coalesce(balance, '0')::BIGNUM AS amount, true AS on_time FROM native_opening "
    f"UNION ALL SELECT from_address, -(value::BIGNUM), loaded_at <= {_deadline_sql(330)} FROM native_txs "
    "WHERE value IS NOT NULL "
    f"UNION ALL SELECT to_address, value::BIGNUM, loaded_at <= {_deadline_sql(330)} FROM native_txs "
    "WHERE value IS NOT NULL AND to_address IS NOT NULL) l GROUP BY address "
    "HAVING coalesce(sum(amount) FILTER (WHERE on_time), '0'::BIGNUM) <> sum(amount)")

REPEATED_TRANSFER_ROWS_SQL = (
    "SELECT 'native_txs' AS source, hash AS row_ref, count(*) AS copies FROM native_txs GROUP BY hash "
    "HAVING count(*) >= 2 UNION ALL "
    "SELECT 'token_transfers', transaction_hash || ':' || CAST(log_index AS VARCHAR), count(*) "
    "FROM token_transfers GROUP BY transaction_hash, log_index HAVING count(*) >= 2")

SCOPE_DIFFERENCE_REPORT_SQL = (
    "SELECT coalesce(i.address, w.address) AS address, coalesce(i.token_address, w.token_address) AS token_address, "
    "i.balance AS intended_balance, w.balance AS as_written_balance FROM ("
    + tokens.TOKEN_BALANCES_SQL + ") i FULL OUTER JOIN (" + tokens.TOKEN_BALANCES_AS_WRITTEN_SQL + ") w "
    "ON i.address = w.address AND i.token_address = w.token_address "
    "WHERE i.balance IS DISTINCT FROM w.balance")

UNKNOWN_TOKEN_TRANSFERS_SQL = (
    "SELECT t.token_address, count(*) AS transfers, min(block_timestamp) AS first_seen, "
    "max(block_timestamp) AS last_seen, bool_or(c.address IS NOT NULL) AS listed "
    "FROM token_transfers t LEFT JOIN (SELECT address, bool_or(coalesce(is_erc20, false) OR coalesce(is_erc721, false)) "
    "AS flagged FROM contracts GROUP BY address) c ON t.token_address = c.address "
    "WHERE c.flagged IS NOT TRUE GROUP BY t.token_address")

CONTRACT_FLAG_AUDIT_SQL = (
    "SELECT address, 'repeated' AS issue, count(*) AS rows FROM contracts GROUP BY address HAVING count(*) > 1 "
    "UNION ALL SELECT address, 'null_flag', count(*) FROM contracts WHERE is_erc20 IS NULL OR is_erc721 IS NULL "
    "GROUP BY address UNION ALL SELECT address, 'both_flags', count(*) FROM contracts "
    "WHERE is_erc20 AND is_erc721 GROUP BY address UNION ALL "
    "SELECT token_address, 'unlisted', count(*) FROM token_transfers "
    "WHERE token_address NOT IN (SELECT address FROM contracts) GROUP BY token_address")

AMOUNT_VALIDATION_SQL = (
    "SELECT 'native_txs' AS source, hash AS row_ref, value AS bad_value FROM native_txs "
    "WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[0-9]+') UNION ALL "
    "SELECT 'token_transfers', transaction_hash || ':' || CAST(log_index AS VARCHAR), value FROM token_transfers "
    "WHERE token_address IN (SELECT address FROM contracts WHERE is_erc20 IS TRUE) "
    "AND value IS NOT NULL AND NOT regexp_full_match(value, '[0-9]+') UNION ALL "
    "SELECT 'native_opening', address, balance FROM native_opening "
    "WHERE balance IS NOT NULL AND NOT regexp_full_match(balance, '-?[0-9]+') UNION ALL "
    "SELECT 'token_opening', address || ' ' || token_address, balance FROM token_opening "
    "WHERE balance IS NOT NULL AND NOT regexp_full_match(balance, '-?[0-9]+')")

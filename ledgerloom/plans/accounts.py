"""Account statements, and audits of the log and of published snapshots.

An account is an address with one asset: the native coin (``token_address`` is
NULL) or a fungible token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import Limbs
from ledgerloom.operators.legs import balance_legs, native_legs, nft_legs, nft_opening_legs, token_legs
from ledgerloom.operators.select import select_transfers, within
from ledgerloom.plans import native, nfts, tokens
from ledgerloom.plans.runs import OPENING_AS_OF, REBUILD_CUTOFF
from ledgerloom.sources.tables import Tables

KEY = ("address", "token_address")
#: Date of the published snapshots.
PUBLISHED_AS_OF = "2019-04-22"
#: Nonces, and seconds of a statement, that are put in order in one group.
NONCES_AT_ONCE = 65_536
SECONDS_AT_ONCE = 3_600
#: Legs of accounts that are put in order in one group, and the shares of accounts that are counted together.
LEGS_AT_ONCE, SHARES = 200_000, 65_536


def account_legs(t: Tables, start=None, end=None) -> DataFrame:
    """Native and fungible legs in [start, end) with the time and transaction they belong to."""
    extra = ("block_timestamp", "transaction_hash")
    coin = within(t.native_txs, start, end).withColumnRenamed("hash", "transaction_hash")
    transfers = select_transfers(t.token_transfers, t.contracts, tokens.STANDARD, start, end)
    return native_legs(coin, extra).withColumn("token_address", F.lit(None).cast("string")).unionByName(token_legs(transfers, extra=extra))


def account_limbs(t: Tables, start=None, end=None, *more: tuple[DataFrame, str]) -> Limbs:
    return Limbs.holding((within(t.native_txs, start, end), "value"), (within(t.token_transfers, start, end), "value"), *more)


def busy_shares(legs: DataFrame) -> list[int]:
    """Shares of the accounts, by hash, that have more than ``LEGS_AT_ONCE`` legs together; most have none.

    Only counts are exchanged for it, one for each share and task.
    """
    counts = legs.groupBy(share_of_account().alias("share")).count().where(F.col("count") > LEGS_AT_ONCE)
    return [row["share"] for row in counts.collect()]


def share_of_account() -> Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(SHARES))


def statement(t: Tables, start=OPENING_AS_OF) -> DataFrame:
    """Each transaction's change to each account, with the balance after it.

    An account's legs meet once, in order after its opening balance. A busy account is not
    put in order in one task: each hour of it is a group, opened by the balance before.
    """
    limbs = account_limbs(t, start, None, (t.native_opening, "balance"), (t.token_opening, "balance"))
    legs = account_legs(t, start)
    busy = share_of_account().isin(busy_shares(legs))
    hour = F.floor(F.unix_seconds("block_timestamp") / SECONDS_AT_ONCE)
    none = F.lit(None).cast("string")
    opening = balance_legs(t.native_opening.withColumn("token_address", none), KEY).unionByName(balance_legs(t.token_opening, KEY))

    hours = limbs.split(legs.where(busy).withColumn("hour", hour), (*KEY, "hour"), "value", "sign").unionByName(
        limbs.split(opening.where(busy).withColumn("hour", F.lit(None).cast("long")), (*KEY, "hour"), "value"))  # NULL comes first
    earlier = Window.partitionBy(*KEY).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.groupBy(*KEY, "hour").agg(*limbs.sums()).select(*KEY, "hour", *[F.sum(n).over(earlier).alias(n) for n in limbs.names("_l")])
    before = limbs.render(before.where("hour IS NOT NULL"), out="value").withColumn("sign", F.lit(1))

    entry = (*KEY, "hour", "block_timestamp", "transaction_hash")
    group = F.when(busy, hour).otherwise(0)
    rows = legs.withColumn("hour", group).unionByName(before, allowMissingColumns=True).unionByName(
        opening.where(~busy).withColumn("hour", F.lit(0).cast("long")), allowMissingColumns=True)
    limbs = limbs.wider()
    changes = limbs.split(rows.repartition(*KEY, "hour"), entry, "value", "sign").groupBy(*entry).agg(*limbs.sums())
    until_now = Window.partitionBy(*KEY, "hour").orderBy("block_timestamp", "transaction_hash") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = [F.sum(n).over(until_now).cast("decimal(38,0)").alias(b) for n, b in zip(limbs.names("_l"), limbs.names("_b"))]
    stated = changes.select(*entry, *limbs.names("_l"), *after).where("block_timestamp IS NOT NULL")
    return limbs.render(limbs.render(stated, "_l", "change"), "_b", "balance").select(*KEY, *entry[3:], "change", "balance")


def split_wallets(t: Tables, cutoff=REBUILD_CUTOFF) -> DataFrame:
    """Accounts whose address the log spells in several letter cases, with each spelling's balance and their sum."""
    wallet = F.translate("address", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    limbs = account_limbs(t, end=cutoff)
    each = limbs.total(account_legs(t, end=cutoff), KEY).withColumn("wallet", wallet)
    limbs = limbs.wider()
    found = limbs.split(each, ("wallet", *KEY, "balance"), "balance").groupBy("wallet", "token_address").agg(
        F.array_sort(F.collect_list(F.struct("address", "balance"))).alias("each"), *limbs.sums()).where(F.size("each") > 1)
    return limbs.render(found, out="total").select(
        "wallet", "token_address", F.col("each.address").alias("spellings"), F.col("each.balance").alias("balances"), "total")


def missing_numbers(txs: DataFrame) -> DataFrame:
    """Gaps in the transaction numbers (nonces) of each sender.

    Neighbours are sought within blocks of numbers, then between the blocks that have any.
    """
    sent = txs.select("from_address", "nonce", F.floor(F.col("nonce") / NONCES_AT_ONCE).alias("block")).where("nonce IS NOT NULL").distinct()
    near = Window.partitionBy("from_address", "block").orderBy("nonce")
    blocks = sent.groupBy("from_address", "block").agg(F.min("nonce").alias("first"), F.max("nonce").alias("nonce"))
    far = Window.partitionBy("from_address").orderBy("block")
    pairs = sent.select("from_address", "nonce", F.lead("nonce").over(near).alias("next")).union(
        blocks.select("from_address", "nonce", F.lead("first").over(far)))
    return pairs.where("next > nonce + 1").select(
        "from_address", F.expr("nonce + 1").alias("first_missing"), F.expr("next - 1").alias("last_missing"),
        F.expr("next - nonce - 1").alias("missing"))


def _differences(ledger: str, limbs: Limbs, stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Accounts whose legs of the two sides have different sums."""
    both = stored.withColumn("new", F.lit(False)).unionByName(rebuilt.withColumn("new", F.lit(True)), allowMissingColumns=True)
    sums = limbs.split(both, (*KEY, "new"), "value", "sign").groupBy(*KEY).agg(
        *limbs.sums(when=~F.col("new"), out="_s"), *limbs.sums(when=F.col("new"), out="_r"))
    found = limbs.add_sign(limbs.subtract(sums, "_r", "_s", "_x"), "_x", "differs").where("differs <> 0")
    for prefix, name in (("_s", "stored"), ("_r", "rebuilt"), ("_x", "difference")):
        found = limbs.render(found, prefix, name)
    return found.select(F.lit(ledger).alias("ledger"), *KEY, F.lit(None).cast("string").alias("token_id"), "stored", "rebuilt", "difference")


def reconciliation(t: Tables, as_of=PUBLISHED_AS_OF) -> DataFrame:
    """Every holding where a published snapshot differs from a rebuild to its date."""
    none = F.lit(None).cast("string")
    limbs = account_limbs(t, None, as_of, (t.native_published, "balance"), (t.token_published, "balance"))
    coin = _differences("native", limbs, balance_legs(t.native_published.withColumn("token_address", none), KEY),
                        native_legs(within(t.native_txs, end=as_of)).withColumn("token_address", none))
    fungible = _differences("fungible", limbs, balance_legs(t.token_published, KEY),
                            token_legs(select_transfers(t.token_transfers, t.contracts, tokens.STANDARD, end=as_of)))

    of_side = lambda new: F.coalesce(F.sum(F.when(F.col("new") == new, F.col("sign"))), F.lit(0))
    ids = nft_opening_legs(t.nft_published).withColumn("new", F.lit(False)).unionByName(
        nft_legs(select_transfers(t.token_transfers, t.contracts, nfts.STANDARD, end=as_of)).withColumn("new", F.lit(True)))
    held = ids.where("token_id IS NOT NULL").groupBy(*KEY, "token_id").agg(
        of_side(False).alias("stored"), F.signum(of_side(True)).cast("long").alias("rebuilt")).where("stored <> rebuilt")
    text: list[Column] = [c.cast("string") for c in (F.col("stored"), F.col("rebuilt"), F.col("rebuilt") - F.col("stored"))]
    return coin.union(fungible).union(held.select(F.lit("nft"), *KEY, "token_id", *text))


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement of every account since the opening snapshots."""
    return statement(Tables(spark, data_dir))


def split_wallet_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances that are split over several spellings of one address."""
    return split_wallets(Tables(spark, data_dir))


def missing_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that the log lacks, by the gaps in their senders' numbering."""
    return missing_numbers(Tables(spark, data_dir).native_txs)


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the published ledgers and the log."""
    return reconciliation(Tables(spark, data_dir))


# ---- reference SQL (DuckDB, tables as views under their names) -----------------

def _legs_sql(where: str) -> str:
    c20 = "token_address IN (SELECT address FROM contracts WHERE is_erc20)"
    sides = (("from_address", "-(value::BIGNUM)"), ("to_address", "value::BIGNUM"))
    parts = [f"SELECT {side} AS address, {token} AS token_address, block_timestamp, {name} AS transaction_hash, {amount} AS amount "
             f"FROM {table} WHERE value IS NOT NULL AND {side} IS NOT NULL AND {where} AND {only}"
             for table, token, name, only in (("native_txs", "NULL::VARCHAR", "hash", "TRUE"),
                                              ("token_transfers", "token_address", "transaction_hash", c20))
             for side, amount in sides]
    return " UNION ALL ".join(parts)


ACCOUNT_STATEMENT_SQL = f"""
WITH changes AS (
  SELECT address, token_address, block_timestamp, transaction_hash, sum(amount) AS change
  FROM ({_legs_sql("block_timestamp >= TIMESTAMPTZ '2019-03-01 00:00:00+00'")}) l GROUP BY ALL),
opening AS (
  SELECT address, NULL::VARCHAR AS token_address, coalesce(balance, '0')::BIGNUM AS balance FROM native_opening
  UNION ALL SELECT address, token_address, coalesce(balance, '0')::BIGNUM FROM token_opening),
entries AS (
  SELECT c.address, c.token_address, c.block_timestamp, c.transaction_hash, c.change, sum(p.change) AS moved
  FROM changes c JOIN changes p ON p.address = c.address AND p.token_address IS NOT DISTINCT FROM c.token_address
    AND (p.block_timestamp, p.transaction_hash) <= (c.block_timestamp, c.transaction_hash) GROUP BY ALL)
SELECT e.address, e.token_address, block_timestamp, transaction_hash, CAST(change AS VARCHAR) AS change,
       CAST(moved + coalesce(o.balance, '0'::BIGNUM) AS VARCHAR) AS balance
FROM entries e LEFT JOIN opening o ON o.address = e.address AND o.token_address IS NOT DISTINCT FROM e.token_address
"""

SPLIT_WALLET_BALANCES_SQL = f"""
SELECT translate(address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS wallet, token_address,
       list(address ORDER BY address) AS spellings, list(CAST(amount AS VARCHAR) ORDER BY address) AS balances,
       CAST(sum(amount) AS VARCHAR) AS total
FROM (SELECT address, token_address, sum(amount) AS amount
      FROM ({_legs_sql("block_timestamp < TIMESTAMPTZ '2019-04-14 00:00:00+00'")}) l GROUP BY ALL) b
GROUP BY wallet, token_address HAVING count(*) > 1
"""

MISSING_TRANSACTIONS_SQL = """
SELECT from_address, nonce + 1 AS first_missing, next - 1 AS last_missing, next - nonce - 1 AS missing
FROM (SELECT from_address, nonce, lead(nonce) OVER (PARTITION BY from_address ORDER BY nonce) AS next
      FROM (SELECT DISTINCT from_address, nonce FROM native_txs)) n
WHERE next > nonce + 1
"""

_UNTIL_PUBLISHED = "block_timestamp < TIMESTAMPTZ '2019-04-22 00:00:00+00'"
_IDS = "unnest(list_distinct(list_filter(string_split({}, ' '), lambda x: x <> '')))"

LEDGER_RECONCILIATION_SQL = f"""
WITH rebuilt AS (SELECT address, token_address, sum(amount) AS amount FROM ({_legs_sql(_UNTIL_PUBLISHED)}) l GROUP BY ALL),
stored AS (SELECT address, NULL::VARCHAR AS token_address, coalesce(balance, '0')::BIGNUM AS amount FROM native_published
           UNION ALL SELECT address, token_address, coalesce(balance, '0')::BIGNUM FROM token_published),
sides AS (SELECT address, token_address, amount AS new, '0'::BIGNUM AS old FROM rebuilt
          UNION ALL SELECT address, token_address, '0'::BIGNUM, amount FROM stored),
moved AS (SELECT * FROM token_transfers WHERE {_UNTIL_PUBLISHED} AND token_address IN (SELECT address FROM contracts WHERE is_erc721)),
ids AS (SELECT to_address AS address, token_address, {_IDS.format("value")} AS token_id, 1 AS new, 0 AS old FROM moved
        UNION ALL SELECT from_address, token_address, {_IDS.format("value")}, -1, 0 FROM moved
        UNION ALL SELECT address, token_address, {_IDS.format("deposit")}, 0, 1 FROM nft_published
        UNION ALL SELECT address, token_address, {_IDS.format("debit")}, 0, -1 FROM nft_published)
SELECT CASE WHEN token_address IS NULL THEN 'native' ELSE 'fungible' END AS ledger, address, token_address, NULL::VARCHAR AS token_id,
       CAST(sum(old) AS VARCHAR) AS stored, CAST(sum(new) AS VARCHAR) AS rebuilt, CAST(sum(new) + -(sum(old)) AS VARCHAR) AS difference
FROM sides GROUP BY address, token_address HAVING sum(old) <> sum(new)
UNION ALL
SELECT 'nft', address, token_address, token_id, CAST(sum(old) AS VARCHAR), CAST(sign(sum(new))::INT AS VARCHAR),
       CAST(sign(sum(new))::INT - sum(old) AS VARCHAR)
FROM ids WHERE address IS NOT NULL GROUP BY address, token_address, token_id HAVING sum(old) <> sign(sum(new))
"""

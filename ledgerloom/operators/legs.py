"""Split transfers into signed per-holder legs.

A transfer of value v from A to B is two legs: (A, -v) and (B, +v). Legs with a
NULL address or value are dropped. Amounts are validated here, so a malformed
value in a selected row fails the job before anything is summed. One scan
produces both legs through ``inline`` over a two-element array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import canonical, require_digits
from ledgerloom.functions.ids import split_ids


def _sides(debits: bool = True) -> Column:
    credit = F.struct(F.col("to_address").alias("address"), F.lit(1).alias("sign"))
    debit = F.struct(F.col("from_address").alias("address"), F.lit(-1).alias("sign"))
    return F.array(credit, debit) if debits else F.array(credit)


def native_legs(txs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """(address, value, sign) per native transaction with a value; the sender is debited
    even when there is no recipient (contract creation)."""
    checked = txs.where(F.col("value").isNotNull()).select(
        *extra, "from_address", "to_address", require_digits(F.col("value")).alias("value"))
    return (checked.select(*extra, "value", F.inline(_sides()))
                   .where(F.col("address").isNotNull()))


def token_legs(transfers: DataFrame, debits: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """(address, token_address, value, sign); ``debits=False`` keeps credits only."""
    checked = transfers.where(F.col("value").isNotNull()).select(
        *extra, "token_address", "from_address", "to_address", require_digits(F.col("value")).alias("value"))
    return (checked.select(*extra, "token_address", "value", F.inline(_sides(debits)))
                   .where(F.col("address").isNotNull()))


def nft_legs(transfers: DataFrame, debits: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """(address, token_address, token_id, sign): one row per distinct id per side."""
    ids = transfers.select(*extra, "from_address", "to_address", "token_address",
                           F.explode(split_ids(F.col("value"))).alias("token_id"))
    return (ids.select(*extra, "token_address", "token_id", F.inline(_sides(debits)))
               .where(F.col("address").isNotNull())
               .select(*extra, "address", "token_address", "token_id", "sign"))


def signed_text(legs: DataFrame, keys: tuple[str, ...], out: str = "amount") -> DataFrame:
    """Legs as canonical signed text: '-' + value for debits, '0' for zero."""
    text = F.when(F.col("sign") < 0, F.concat(F.lit("-"), F.col("value"))).otherwise(F.col("value"))
    return legs.select(*keys, canonical(text).alias(out))


def balance_legs(snapshot: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Opening balances as legs: NULL is 0; a balance must be an optional '-' then digits."""
    value = require_digits(F.coalesce(F.col("balance"), F.lit("0")), "balance", signed=True)
    return snapshot.select(*keys, value.alias("value"), F.lit(1).alias("sign"))


def nft_opening_legs(snapshot: DataFrame) -> DataFrame:
    """A published NFT snapshot as signed id legs: deposit ids +1, debit ids -1.

    A key listing no id at all keeps one row with a NULL id and sign 0, so that it
    survives the netting.
    """
    sides = F.array(
        F.struct(split_ids(F.col("deposit")).alias("ids"), F.lit(1).alias("sign")),
        F.struct(split_ids(F.col("debit")).alias("ids"), F.lit(-1).alias("sign")))
    both = snapshot.select("address", "token_address", F.inline(sides))
    ids = both.select("address", "token_address", "sign", F.explode_outer("ids").alias("token_id"))
    marker = F.col("token_id").isNull()
    return (ids.where(~marker | (F.col("sign") > 0))
               .select("address", "token_address", "token_id",
                       F.when(marker, F.lit(0)).otherwise(F.col("sign")).alias("sign")))


def nft_state_legs(state: DataFrame) -> DataFrame:
    """Stored NFT state (net per id) as legs, for merging with new legs."""
    return state.select("address", "token_address", "token_id", F.col("net").alias("sign"))


def for_holders(legs: DataFrame, holders: DataFrame | None) -> DataFrame:
    """Keep legs whose address, lower-cased, is in ``holders.holder_key``; all legs when None.

    A semi join, so a repeated holder key never multiplies legs; filtering legs
    before the reduction means only those holders are aggregated and shuffled.
    """
    if holders is None:
        return legs
    keys = holders.select("holder_key").distinct()
    return legs.join(keys, F.lower(legs["address"]) == keys["holder_key"], "left_semi")


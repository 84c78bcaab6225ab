"""Declared schemas of every input and output table; nothing is inferred."""

from pyspark.sql import types as T

S, L, I, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


NATIVE_TXS = _struct(
    ("hash", S), ("nonce", L), ("block_number", L), ("block_timestamp", TS),
    ("from_address", S), ("to_address", S), ("value", S), ("gas", L),
    ("receipt_status", I), ("loaded_at", TS))

TOKEN_TRANSFERS = _struct(
    ("transaction_hash", S), ("log_index", L), ("block_number", L), ("block_timestamp", TS),
    ("token_address", S), ("from_address", S), ("to_address", S), ("value", S),
    ("loaded_at", TS))

CONTRACTS = _struct(
    ("address", S), ("is_erc20", B), ("is_erc721", B), ("bytecode_size", I), ("block_number", L))

TOKEN_METADATA = _struct(("token_address", S), ("code", S), ("name", S), ("decimals", I))

NATIVE_SNAPSHOT = _struct(("address", S), ("balance", S))
TOKEN_SNAPSHOT = _struct(("address", S), ("token_address", S), ("balance", S))
NFT_SNAPSHOT = _struct(("address", S), ("token_address", S), ("deposit", S), ("debit", S))

# NFT ledger state as stored between runs: one row per holder, collection and id
# with the net count of receipts minus sends. A row with a NULL id keeps a key
# that holds no ids at all.
NFT_STATE = _struct(("address", S), ("token_address", S), ("token_id", S), ("net", L))

ADDRESS_QUERIES = _struct(("query_id", L), ("asked_at", TS), ("query_text", S))

TABLES = {
    "native_txs": NATIVE_TXS,
    "token_transfers": TOKEN_TRANSFERS,
    "contracts": CONTRACTS,
    "token_metadata": TOKEN_METADATA,
    "native_opening": NATIVE_SNAPSHOT,
    "token_opening": TOKEN_SNAPSHOT,
    "nft_opening": NFT_SNAPSHOT,
    "address_queries": ADDRESS_QUERIES,
    "native_published": NATIVE_SNAPSHOT,
    "token_published": TOKEN_SNAPSHOT,
    "nft_published": NFT_SNAPSHOT,
}

# Published ledgers are all-string tables.
PUBLISHED = {"native": NATIVE_SNAPSHOT, "token": TOKEN_SNAPSHOT, "nft": NFT_SNAPSHOT}

PORTFOLIO = _struct(
    ("address", S), ("asset_type", S), ("token_address", S), ("code", S), ("name", S),
    ("balance_or_id", S))

"""Rows of results and of reference SQL in a form that compares."""

import datetime as dt

import duckdb

TABLES = ["native_txs", "token_transfers", "contracts", "token_metadata", "native_opening",
          "token_opening", "nft_opening", "address_queries", "native_published", "token_published", "nft_published"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalise(row) -> tuple:
    out = []
    for v in row:
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if isinstance(v, list):
            v = tuple(tuple(x.values()) if isinstance(x, dict) else tuple(x) if isinstance(x, tuple) else x for x in v)
        out.append(v)
    return tuple(out)


def rows(df) -> list[tuple]:
    return sorted((normalise(r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((normalise(r) for r in con.execute(sql).fetchall()), key=repr)


def utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)

"""Queries without fixed SQL output: checked against brute force and exact values."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.plans import analytics, approx, custody, native
from ledgerloom.sources.tables import Tables

from ledger_rows import duck


def transfer(minute, token_id, sender, receiver):
    """An NFT transfer made up for these tests."""
    at = dt.datetime(2019, 3, 1, 0, minute, tzinfo=dt.timezone.utc)
    return (f"h{minute}", 0, at, at, "N", sender, receiver, token_id)


@pytest.mark.parametrize("moves,expected", [
    # One receipt and one send leave nothing on either side.
    ([("1", "A", "B"), ("1", "B", "C")], {"A": ("", "1"), "B": ("", ""), "C": ("1", "")}),
    # A set holds an id once, so a second receipt adds nothing and one send empties it.
    ([("1", "A", "B"), ("1", "C", "B"), ("1", "B", "D")], {"A": ("", "1"), "B": ("", ""), "C": ("", "1"), "D": ("1", "")}),
    # Several ids in one value.
    ([("1 10 2", "A", "B"), ("10", "B", "A")], {"A": ("", "1 2"), "B": ("1 2", "")}),
])
def test_original_reducer_on_small_ledgers(spark, tmp_path, moves, expected):
    names = {f.name: i for i, f in enumerate(schemas.TOKEN_TRANSFERS)}
    fields = ["transaction_hash", "log_index", "block_timestamp", "loaded_at", "token_address", "from_address", "to_address", "value"]
    rows = []
    for minute, move in enumerate(moves):
        row = [None] * len(names)
        for name, value in zip(fields, transfer(minute, *move)):
            row[names[name]] = value
        rows.append(tuple(row))
    spark.createDataFrame(rows, schemas.TOKEN_TRANSFERS).write.parquet(str(tmp_path / "token_transfers.parquet"))
    contracts = spark.createDataFrame([("N", True)], "address string, is_erc721 boolean")
    columns = [F.col(f.name) if f.name in contracts.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.CONTRACTS]
    contracts.select(*columns).write.parquet(str(tmp_path / "contracts.parquet"))
    got = {r["address"]: (r["deposit"], r["debit"]) for r in custody.nft_rebuild_original_reducer(spark, str(tmp_path)).collect()}
    assert got == expected


def test_approx_active_addresses_within_five_percent(spark, sf001):
    est = {r["day"]: r["estimate"] for r in approx.approx_daily_active_addresses(spark, sf001).collect()}
    exact = {r["day"]: r["active"] for r in analytics.daily_active_addresses(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_token_senders_within_five_percent(spark, odd):
    con = duck(odd)
    exact = {(d, t): n for d, t, n in con.execute(
        "SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE), token_address, count(DISTINCT from_address) "
        "FROM token_transfers WHERE token_address IN (SELECT address FROM contracts WHERE is_erc20) "
        "GROUP BY 1, 2").fetchall()}
    est = {(r["day"], r["token_address"]): r["estimate"]
           for r in approx.approx_token_daily_senders(spark, odd).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_percentiles_rank_within_one_percent(spark, odd):
    balances = sorted(int(r["balance"]) for r in native.native_balances(Tables(spark, odd).native_txs).collect())
    n = len(balances)
    got = approx.approx_balance_percentiles(spark, odd).collect()
    assert sorted(r["percentile"] for r in got) == [0.5, 0.9, 0.99]
    for r in got:
        value = int(r["balance"])
        ranks = [i + 1 for i, b in enumerate(balances) if b == value]
        assert any(abs(rank - r["percentile"] * n) <= 0.01 * n for rank in ranks)


def test_heavy_hitters_bounds(spark, odd):
    con = duck(odd)
    n = con.execute("SELECT count(*) FROM token_transfers").fetchall()[0][0]
    exact = dict(con.execute(
        "SELECT a, count(*) FROM (SELECT from_address a FROM token_transfers UNION ALL "
        "SELECT to_address FROM token_transfers WHERE to_address IS DISTINCT FROM from_address) "
        "WHERE a IS NOT NULL GROUP BY a").fetchall())
    got = {r["address"]: r["est_rows"] for r in approx.approx_heavy_hitters(spark, odd).collect()}
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert not {a for a, c in exact.items() if c < 0.009 * n} & set(got)
    assert all(abs(got[a] - exact[a]) <= 0.001 * n for a in got)


def test_heavy_hitter_summary_is_bounded_under_skew(spark):
    """With few counters and one address in a third of the rows, the estimate stays within bound."""
    rows = [("hot", f"w{i}") if i % 3 == 0 else (f"s{i}", f"r{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "from_address string, to_address string").repartition(4)
    summaries = tempfile.mkdtemp(prefix="ledgerloom-mg-") + "/summaries"
    got = {r["address"]: r["est_rows"] for r in approx.heavy_hitters(df, summaries, share=0.2, counters=50).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 1000) <= 2 * 3000 / 51

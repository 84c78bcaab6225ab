"""Laws the ledgers must satisfy: range splitting, reruns, restarts and conservation."""

import tempfile

import pytest

from ledgerloom.plans import native, nfts, tokens
from ledgerloom.plans.runs import Run
from ledgerloom.sources.store import MissingSnapshot
from ledgerloom.sources.tables import Tables

from ledger_rows import rows, duck, sql_rows

START, MID, END = "2019-03-01", "2019-04-01", "2019-04-15"


def fresh():
    return tempfile.mkdtemp(prefix="ledgerloom-store-")


@pytest.mark.parametrize("job", [native.native_daily_update, tokens.token_daily_update,
                                 tokens.token_daily_update_endpoint, nfts.nft_daily_update],
                         ids=["native", "token", "token_endpoint", "nft"])
def test_two_updates_equal_one(spark, sf0001, job):
    store = fresh()
    job(spark, sf0001, START, MID, store_root=store)
    split = rows(job(spark, sf0001, MID, END, store_root=store))
    whole = rows(job(spark, sf0001, START, END))
    assert split == whole


@pytest.mark.parametrize("job", [native.native_daily_update, tokens.token_daily_update, nfts.nft_daily_update],
                         ids=["native", "token", "nft"])
def test_rerun_changes_nothing(spark, sf0001, job):
    store = fresh()
    first = rows(job(spark, sf0001, START, END, store_root=store))
    again = rows(job(spark, sf0001, START, END, store_root=store))
    assert first == again


def test_update_needs_its_opening_snapshot(spark, sf0001):
    run = Run(spark, sf0001, "missing", store_root=fresh())
    with pytest.raises(MissingSnapshot):
        native.update_native(run, "2019-04-01", "2019-04-02")


def test_rebuild_then_update_equals_rebuild(spark, sf0001):
    run = Run(spark, sf0001, "rebuild_update", store_root=fresh())
    native.rebuild_native(run, "2019-04-01")
    rolled = rows(native.update_native(run, "2019-04-01", "2019-04-14"))
    assert rolled == rows(native.native_balances(Tables(spark, sf0001).native_txs, "2019-04-14"))


def test_token_balances_sum_to_zero(spark, odd):
    bal = tokens.token_balances(Tables(spark, odd).token_transfers, Tables(spark, odd).contracts)
    totals = {}
    for r in bal.collect():
        totals[r["token_address"]] = totals.get(r["token_address"], 0) + int(r["balance"])
    assert totals and all(v == 0 for v in totals.values())


def test_native_balances_sum_to_minus_unreceived(spark, odd):
    total = sum(int(r["balance"]) for r in native.native_balances(Tables(spark, odd).native_txs).collect())
    con = duck(odd)
    unreceived = sql_rows(con, "SELECT CAST(coalesce(sum(value::BIGNUM), '0'::BIGNUM) AS VARCHAR) FROM native_txs "
                               "WHERE to_address IS NULL AND value IS NOT NULL "
                               "AND block_timestamp < TIMESTAMPTZ '2019-04-14 00:00:00+00'")[0][0]
    assert total == -int(unreceived)


def test_results_ignore_partitioning(spark, odd):
    t = Tables(spark, odd)
    base = rows(tokens.token_balances(t.token_transfers, t.contracts))
    shuffled = rows(tokens.token_balances(t.token_transfers.repartition(7), t.contracts.repartition(3)))
    assert base == shuffled

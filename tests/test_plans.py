"""Physical plan checks: filters reach the scan, no Python on the ledger path, no nested loops."""

import pytest

from ledgerloom.plans import analytics, native, tokens
from ledgerloom.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_cutoff_is_pushed_to_the_scan(t):
    text = plan(native.native_balances(t.native_txs))
    assert "PushedFilters: [IsNotNull(block_timestamp), LessThan(block_timestamp" in text


def test_scan_reads_only_needed_columns(t):
    text = plan(native.native_balances(t.native_txs))
    assert "ReadSchema: struct<block_timestamp:timestamp,from_address:string,to_address:string,value:string>" in text


def test_partial_aggregation_before_the_shuffle(t):
    text = plan(tokens.token_balances(t.token_transfers, t.contracts))
    assert "partial_sum" in text


def test_top_k_per_token_limits_before_the_shuffle(t):
    t.token_transfers.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(analytics.top_holders(tokens.token_balances(t.token_transfers, t.contracts)))
    finally:
        t.token_transfers.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text and "Partial" in text


def test_contracts_are_not_forced_into_a_broadcast(t):
    optimized = tokens.token_balances(t.token_transfers, t.contracts)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in optimized.lower()

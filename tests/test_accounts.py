"""Statements of busy and of quiet accounts."""

import re

from ledger_rows import rows

from ledgerloom.plans import accounts


def test_busy_accounts_are_stated_by_the_hour(spark, odd, monkeypatch):
    want = rows(accounts.account_statement(spark, odd))
    monkeypatch.setattr(accounts, "LEGS_AT_ONCE", 2)
    monkeypatch.setattr(accounts, "SHARES", 64)
    assert rows(accounts.account_statement(spark, odd)) == want


def test_legs_of_a_statement_are_shuffled_once(spark, odd):
    plan = accounts.account_statement(spark, odd)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert sum("address" in keys and "token_address" in keys for keys in dealt) == 1

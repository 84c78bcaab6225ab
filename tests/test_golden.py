"""Small hand-worked ledgers: native, fungible (every scope) and NFT, rebuild and update.

The rows are made up for the test; single letters stand for addresses.
"""

import pytest

from ledgerloom import schemas
from ledgerloom.operators.netting import id_lists
from ledgerloom.plans.native import native_balances, native_update
from ledgerloom.plans.nfts import nft_state, nft_state_update
from ledgerloom.plans.tokens import token_balances, token_update

from ledger_rows import utc

CUTOFF, END = "2019-04-14", "2019-04-15"


@pytest.fixture(scope="module")
def contracts(spark):
    rows = [("T", True, False, 1, 1), ("T", True, False, 1, 1), ("N", False, True, 1, 1), ("U", None, None, 1, 1)]
    return spark.createDataFrame(rows, schemas.CONTRACTS)


def txs(spark, rows):
    full = [("h%d" % i, 0, 0, utc(ts), f, t, v, 0, 1, utc(ts)) for i, (ts, f, t, v) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.NATIVE_TXS)


def transfers(spark, rows):
    full = [("h%d" % i, i, 0, utc(ts), tok, f, t, v, utc(ts)) for i, (ts, f, t, tok, v) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.TOKEN_TRANSFERS)


def as_dict(df, value="balance"):
    return {r["address"]: r[value] for r in df.collect()}


def test_native_rebuild_and_update(spark):
    log = txs(spark, [
        ("2019-04-13 10:00:00", "A", "B", "100"), ("2019-04-13 11:00:00", "B", "C", "30"),
        ("2019-04-13 12:00:00", "A", None, "5"), ("2019-04-13 13:00:00", "C", "A", None),
        ("2019-04-13 14:00:00", "C", "C", "7"), ("2019-04-13 23:59:59", "D", "A", "0"),
        ("2019-04-14 00:00:00", "B", "A", "70"), ("2019-04-14 09:00:00", "C", "E", "10"),
        ("2019-04-15 00:00:00", "A", "B", "1"),
    ])
    rebuilt = native_balances(log, CUTOFF)
    assert as_dict(rebuilt) == {"A": "-105", "B": "70", "C": "30", "D": "0"}
    updated = native_update(rebuilt, log, CUTOFF, END)
    assert as_dict(updated) == {"A": "-35", "B": "0", "C": "20", "D": "0", "E": "10"}


TOKEN_ROWS = [
    ("2019-04-13 01:00:00", "Z", "A", "T", "100"), ("2019-04-13 02:00:00", "A", "B", "T", "40"),
    ("2019-04-13 03:00:00", "A", "T", "T", "10"), ("2019-04-13 04:00:00", "T", "B", "T", "3"),
    ("2019-04-13 05:00:00", "A", "B", "U", "9"), ("2019-04-14 01:00:00", "B", "A", "T", "5"),
    ("2019-04-20 01:00:00", "B", "T", "T", "2"),
]


@pytest.mark.parametrize("scope,debits,rebuild,update", [
    ("token", True, {"A": "50", "B": "43", "T": "7", "Z": "-100"}, {"A": "55", "B": "38", "T": "7", "Z": "-100"}),
    ("endpoint", True, {"A": "-10", "B": "3", "T": "7"}, {"A": "-10", "B": "3", "T": "7"}),
    ("as_written", False, {"B": "3", "T": "12"}, {"B": "3", "T": "24"}),
])
def test_token_scopes(spark, contracts, scope, debits, rebuild, update):
    log = transfers(spark, TOKEN_ROWS)
    rebuilt = token_balances(log, contracts, CUTOFF, scope, debits)
    assert {r["token_address"] for r in rebuilt.collect()} <= {"T"}
    assert as_dict(rebuilt) == rebuild
    updated = token_update(rebuilt, log, contracts, CUTOFF, END, scope, debits)
    assert as_dict(updated) == update


NFT_ROWS = [
    ("2019-04-13 01:00:00", "Z", "A", "N", "1"), ("2019-04-13 02:00:00", "A", "B", "N", "1"),
    ("2019-04-13 03:00:00", "B", "A", "N", "1"), ("2019-04-13 04:00:00", "Z", "A", "N", "2 10"),
    ("2019-04-13 05:00:00", "C", "N", "N", "3"), ("2019-04-14 01:00:00", "A", "B", "N", "2"),
]


def holdings(df):
    return {r["address"]: (r["deposit"], r["debit"]) for r in id_lists(df).collect()}


def test_nft_netting(spark, contracts):
    log = transfers(spark, NFT_ROWS)
    state = nft_state(log, contracts, CUTOFF)
    assert holdings(state) == {"A": ("1 10 2", ""), "B": ("", ""), "C": ("", "3"), "N": ("3", ""),
                               "Z": ("", "1 10 2")}
    updated = nft_state_update(state, log, contracts, CUTOFF, END)
    assert holdings(updated) == {"A": ("1 10", ""), "B": ("2", ""), "C": ("", "3"), "N": ("3", ""),
                                 "Z": ("", "1 10 2")}


def test_nft_as_written(spark, contracts):
    log = transfers(spark, NFT_ROWS)
    state = nft_state(log, contracts, CUTOFF, "as_written", False)
    assert holdings(state) == {"N": ("3", "")}
    updated = nft_state_update(state, log, contracts, CUTOFF, END, "as_written", False)
    assert holdings(updated) == {"N": ("3", "")}


def test_reacquired_id_is_held_under_any_partitioning(spark, contracts):
    log = transfers(spark, NFT_ROWS).repartition(5)
    state = nft_state(log, contracts, CUTOFF)
    assert holdings(state)["A"] == ("1 10 2", "")


def test_many_ids_of_one_holder_sort_by_code_point(spark):
    """One holder with thousands of ids of mixed length, some sent back, across id prefixes."""
    ids = [str(i) for i in range(1, 3000)] + ["0" + str(i) for i in range(50)] + [str(10 ** 70 + i) for i in range(20)]
    sent = {i for i in ids[::7]}
    state = spark.createDataFrame(
        [("Z", "N", i, -1 if i in sent else 1) for i in ids] + [("Y", "N", None, 0)],
        schemas.NFT_STATE)
    got = {r["address"]: (r["deposit"], r["debit"]) for r in id_lists(state).collect()}
    assert got["Z"] == (" ".join(sorted(i for i in ids if i not in sent)), " ".join(sorted(sent)))
    assert got["Y"] == ("", "")

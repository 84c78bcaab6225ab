"""Age of holdings, funding chains and log intake on small ledgers.

All rows are made up for the test; short names stand for addresses and hashes.
"""

import datetime as dt
import tempfile

import pytest
from ledger_rows import rows, utc

from ledgerloom import schemas
from ledgerloom.operators.select import within
from ledgerloom.plans import flows, native
from ledgerloom.plans.intake import TransferLogs
from ledgerloom.sources.tables import Tables


def tx(number, time, sender, receiver, value, loaded=None):
    return (f"h{number:06}", number, number, utc(time), sender, receiver, value, 21000, 1, utc(loaded or time))


def tables(spark, txs, transfers=(), contracts=()):
    folder = tempfile.mkdtemp(prefix="ledgerloom-flows-")
    for name, made in (("native_txs", txs), ("token_transfers", transfers), ("contracts", contracts)):
        spark.createDataFrame(list(made), schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return Tables(spark, folder)


def test_supply_is_dated_by_the_latest_receipts(spark):
    big = 10 ** 120
    txs = [tx(1, "2019-03-01", "mint", "a", "10"), tx(2, "2019-03-02", "mint", "a", "5"), tx(3, "2019-03-03", "a", "b", "7"),
           tx(4, "2019-03-04", "b", "b", "2"), tx(5, "2019-03-05", "mint", "c", str(big)), tx(6, "2019-03-06", "c", None, "1"),
           tx(7, "2019-04-14", "mint", "a", "100")]
    token = [("t1", 0, 1, utc("2019-03-07"), "T", "x", "y", "4", utc("2019-03-07"))]
    got = flows.age_of_supply(tables(spark, txs, token, [("T", True, None, 1, 1)])).collect()
    # a has 8: 5 from the second day and 3 of the first; b has 7: the 2 it sent itself and 5 of the third day.
    assert {(r[0], r[1].isoformat()): (r[2], r[3]) for r in got} == {
        (None, "2019-03-01"): ("3", 1), (None, "2019-03-02"): ("5", 1), (None, "2019-03-03"): ("5", 1), (None, "2019-03-04"): ("2", 1),
        (None, "2019-03-05"): (str(big - 1), 1), ("T", "2019-03-07"): ("4", 1)}


def test_funding_chains(spark):
    txs = [tx(1, "2019-03-01", "root", "a", "1"), tx(2, "2019-03-02", "a", "b", "1"), tx(3, "2019-03-02", "b", "c", "1"),
           tx(4, "2019-03-03", "x", "b", "9"), tx(5, "2019-02-01", "z", "a", "000"), tx(6, "2019-02-01", "a", "a", "5"),
           tx(7, "2019-03-05", "c", "root", "1"), tx(8, "2019-03-06", "a", None, "1"), tx(1, "2019-03-01", "root", "a", "1")]
    got = {r["address"]: (r["funder"], r["origin"], r["hops"]) for r in flows.funding_chains(spark.createDataFrame(txs, schemas.NATIVE_TXS)).collect()}
    # b funds c at the moment it is funded itself, so c's chain ends at b.
    assert got == {"a": ("root", "root", 1), "b": ("a", "root", 2), "c": ("b", "b", 1), "root": ("c", "b", 2)}


def test_a_funding_chain_of_ten_thousand_steps(spark):
    start = dt.datetime(2019, 3, 1, tzinfo=dt.timezone.utc)
    log = [(f"h{i}", 0, i, start + dt.timedelta(seconds=i), f"w{i}", f"w{i + 1}", "1", 0, 1, start) for i in range(10_000)]
    chains = flows.funding_chains(spark.createDataFrame(log, schemas.NATIVE_TXS))
    last = chains.where("address = 'w10000'").first()
    assert (last["origin"], last["hops"]) == ("w0", 10_000)


@pytest.fixture
def arriving(spark):
    log = [tx(1, "2019-03-01 10:00:00", "a", "b", "5"), tx(2, "2019-03-01 23:59:59", "a", "b", "6", "2019-03-02 00:10:00"),
           tx(3, "2019-03-02 00:00:00", "b", "c", "7"), tx(3, "2019-03-02 00:00:00", "b", "c", "7"),
           tx(4, "2019-03-01 12:00:00", "a", "c", "8", "2019-03-05 00:00:00")]
    return spark.createDataFrame(log, schemas.NATIVE_TXS)


def test_intake_takes_each_batch_once(spark, arriving):
    root = tempfile.mkdtemp(prefix="ledgerloom-intake-")
    logs = TransferLogs(spark, root)
    early = arriving.where("loaded_at < '2019-03-05'")
    logs.catch_up("native_txs", early)
    logs.land("native_txs", early, [dt.date(2019, 3, 2)])  # a batch that runs again
    TransferLogs(spark, root).catch_up("native_txs", arriving, dates_at_once=1)  # a new process goes on
    log = logs.read("native_txs")
    assert rows(log.select(*arriving.columns)) == rows(arriving)
    assert [(r["day"].isoformat(), r["rows"], r["batches"]) for r in logs.days("native_txs").orderBy("day").collect()] == [
        ("2019-03-01", 3, 3), ("2019-03-02", 2, 1)]


def test_a_daily_run_opens_only_the_files_of_its_day(spark, arriving):
    root = tempfile.mkdtemp(prefix="ledgerloom-intake-")
    logs = TransferLogs(spark, root)
    logs.catch_up("native_txs", arriving)
    day = within(logs.read("native_txs"), "2019-03-02", "2019-03-03")
    assert all("block_day=2019-03-02" in file for file in
               [r[0] for r in day.selectExpr("input_file_name()").distinct().collect()])
    scan = day._jdf.queryExecution().executedPlan().toString()
    filters = scan[scan.index("PartitionFilters: ["):].split("]")[0]
    assert "block_day" in filters and "2019-03-02" in filters
    snapshot = spark.createDataFrame([("b", "11")], schemas.NATIVE_SNAPSHOT)
    for log in (arriving, logs.read("native_txs")):
        assert rows(native.native_update(snapshot, log, "2019-03-02", "2019-03-03")) == [("b", "-3"), ("c", "14")]

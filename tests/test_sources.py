"""Sources and sinks: JSON and CSV records, staging, CSV publishing and the snapshot store."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.plans import native, nfts, tokens
from ledgerloom.sources.export import export_csv, load_csv, publish_via_csv, replace_table
from ledgerloom.sources.store import MissingSnapshot, SnapshotStore
from ledgerloom.sources.tables import TIMESTAMP_FORMAT, Tables, read_records

from ledger_rows import rows, utc


def test_staged_json_round_trip_is_exact(spark, odd):
    t = Tables(spark, odd)
    staged = tokens.token_fetch(t.token_transfers, t.contracts)
    folder = tempfile.mkdtemp(prefix="ledgerloom-json-")
    back = replace_table(staged, os.path.join(folder, "staged"), fmt="json")
    assert rows(back) == rows(staged)
    schema = staged.schema
    assert rows(read_records(spark, os.path.join(folder, "staged"), schema, "json")) == rows(staged)


def test_json_tables_read_under_the_declared_schema(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="ledgerloom-jsontables-")
    parquet = Tables(spark, sf0001)
    parquet.native_txs.write.option("timestampFormat", TIMESTAMP_FORMAT).json(os.path.join(folder, "native_txs.json"))
    as_json = Tables(spark, folder, fmt="json")
    assert as_json.native_txs.schema == schemas.NATIVE_TXS
    assert rows(as_json.native_txs) == rows(parquet.native_txs)


def test_csv_export_refuses_an_existing_folder(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="ledgerloom-csv-"), "export")
    df = spark.createDataFrame([("A", "1")], schemas.NATIVE_SNAPSHOT)
    export_csv(df, folder)
    with pytest.raises(AnalysisException):
        export_csv(df, folder)


def test_csv_publish_keeps_empty_lists_and_long_amounts(spark):
    root = tempfile.mkdtemp(prefix="ledgerloom-pub-")
    big = str(10 * (2 ** 256 - 1))
    nft = spark.createDataFrame([("A", "N", "", "3"), ("B", "N", "1 2", "")], schemas.NFT_SNAPSHOT)
    out = publish_via_csv(nft, f"{root}/e1", f"{root}/t1", schemas.NFT_SNAPSHOT, ("deposit", "debit"))
    assert rows(out) == [("A", "N", "", "3"), ("B", "N", "1 2", "")]
    coin = spark.createDataFrame([("A", big), ("B", "-5")], schemas.NATIVE_SNAPSHOT)
    assert rows(publish_via_csv(coin, f"{root}/e2", f"{root}/t2", schemas.NATIVE_SNAPSHOT)) == \
        [("A", big), ("B", "-5")]
    assert rows(load_csv(spark, f"{root}/e2", schemas.NATIVE_SNAPSHOT)) == [("A", big), ("B", "-5")]


def test_snapshot_store_dates_and_missing(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="ledgerloom-store-"))
    df = spark.createDataFrame([("A", "1")], schemas.NATIVE_SNAPSHOT)
    store.write("native", "2019-03-02", df)
    store.write("native", "2019-03-01", df.limit(0))
    assert [d.isoformat() for d in store.dates("native")] == ["2019-03-01", "2019-03-02"]
    assert store.read("native", "2019-03-01", schemas.NATIVE_SNAPSHOT).count() == 0
    with pytest.raises(MissingSnapshot):
        store.read("native", "2019-03-03", schemas.NATIVE_SNAPSHOT)


def test_staging_jobs_write_json_records_and_replace_on_rerun(spark, sf0001):
    run_dir = tempfile.mkdtemp(prefix="ledgerloom-stage-")
    first = rows(native.native_fetch_legs(spark, sf0001, run_dir=run_dir, fmt="json"))
    again = rows(native.native_fetch_legs(spark, sf0001, run_dir=run_dir, fmt="json"))
    assert first == again == rows(native.native_fetch_legs(spark, sf0001))
    assert os.listdir(os.path.join(run_dir, "staging", "native_legs"))
    assert rows(nfts.nft_fetch_staging(spark, sf0001, fmt="json")) == rows(nfts.nft_fetch_staging(spark, sf0001))


@pytest.mark.parametrize("digits", [91, 200, 1000])
def test_ledger_jobs_sum_amounts_of_any_length(spark, digits):
    folder, long = tempfile.mkdtemp(prefix="ledgerloom-long-"), int("9" * digits)
    log = [("h", 0, 0, utc(day), a, b, v, 0, 1, utc(day)) for day, a, b, v in
           [("2019-03-02", "a", "b", str(long)), ("2019-03-02", "a", "b", str(long)), ("2019-03-03", "b", "c", "5"),
            ("2019-04-14", "b", "a", str(long))]]
    spark.createDataFrame(log, schemas.NATIVE_TXS).write.parquet(f"{folder}/native_txs.parquet")
    first = native.native_rebuild(spark, folder, run_dir=f"{folder}/run")
    assert rows(first) == [("a", str(-2 * long)), ("b", str(2 * long - 5)), ("c", "5")]
    later = native.native_daily_update(spark, folder, "2019-04-14", "2019-04-15", store_root=f"{folder}/run/snapshots")
    assert rows(later) == [("a", str(-long)), ("b", str(long - 5)), ("c", "5")]


def test_a_failed_or_empty_rerun_of_a_snapshot(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="ledgerloom-rerun-"))
    good = spark.createDataFrame([("a", "1")], schemas.NATIVE_SNAPSHOT)
    store.write("native", "2019-04-14", good)
    with pytest.raises(PySparkException):
        store.write("native", "2019-04-14", good.selectExpr("address", "raise_error('stopped') AS balance"))
    assert rows(store.read("native", "2019-04-14", schemas.NATIVE_SNAPSHOT)) == [("a", "1")]
    store.write("native", "2019-04-14", good.limit(0))
    assert store.read("native", "2019-04-14", schemas.NATIVE_SNAPSHOT).isEmpty()


def test_dates_are_written_without_a_shuffle(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="ledgerloom-dates-"))
    dates = [dt.date(2020, 1, d) for d in (1, 2, 3)]
    dated = spark.range(0, 40, 1, 4).select("id", F.explode(F.lit(dates)).alias("as_of"))
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    store.write_dates("ledger", dated, [*dates, dt.date(2020, 1, 4)])
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    assert store.dates("ledger") == [*dates, dt.date(2020, 1, 4)]
    for date in dates:  # each of the four tasks has written its own rows
        got = spark.read.parquet(store.path("ledger", date)).groupBy(F.input_file_name()).count().collect()
        assert [r["count"] for r in got] == [10] * 4

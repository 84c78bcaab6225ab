"""Stream jobs on small arriving files: results, restarts and exactly-once behaviour.

All rows are made up for the test; short names stand for addresses and hashes.
"""

import datetime as dt
import os
import tempfile
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.streaming.dedup import deduplicate
from ledgerloom.streaming.late import detect_late, late_rows
from ledgerloom.streaming.maintain import maintain
from ledgerloom.streaming.volume import daily_token_volume

from ledger_rows import utc


def tx(h, ts, f, t, v, loaded=None):
    return (h, 0, 0, utc(ts), f, t, v, 21000, 1, utc(loaded or ts))


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="ledgerloom-stream-")


def test_native_maintain_restarts_without_double_counting(spark, scratch):
    source = os.path.join(scratch, "landing")
    opening = spark.createDataFrame([("A", "100"), ("Q", None)], schemas.NATIVE_SNAPSHOT)
    land(spark, source, [tx("h1", "2019-03-01 01:00:00", "A", "B", "30"),
                         tx("h2", "2019-03-01 02:00:00", "B", None, "5")], schemas.NATIVE_TXS)
    land(spark, source, [tx("h1", "2019-03-01 01:00:00", "A", "B", "30"),
                         tx("h3", "2019-02-20 02:00:00", "C", "A", "7", "2019-03-02 00:00:00")], schemas.NATIVE_TXS)
    args = dict(opening=opening, state_root=os.path.join(scratch, "state"),
                checkpoint=os.path.join(scratch, "checkpoint"), max_files_per_trigger=1)
    first = {r["address"]: r["balance"] for r in maintain(spark, "native", source, **args).collect()}
    assert first == {"A": "47", "B": "55", "C": "-7", "Q": "0"}
    again = {r["address"]: r["balance"] for r in maintain(spark, "native", source, **args).collect()}
    assert again == first
    land(spark, source, [tx("h4", "2019-03-03 00:00:00", "B", "D", "55")], schemas.NATIVE_TXS)
    later = {r["address"]: r["balance"] for r in maintain(spark, "native", source, **args).collect()}
    assert later == {"A": "47", "B": "0", "C": "-7", "D": "55", "Q": "0"}


def tt(h, i, ts, token, f, t, v):
    return (h, i, 0, utc(ts), token, f, t, v, utc(ts))


def test_nft_maintain_nets_ids(spark, scratch):
    source = os.path.join(scratch, "landing")
    contracts = spark.createDataFrame([("N", False, True, 1, 1)], schemas.CONTRACTS)
    opening = spark.createDataFrame([("A", "N", "7", None), ("E", "N", "", "")], schemas.NFT_SNAPSHOT)
    land(spark, source, [tt("h1", 0, "2019-03-01 00:00:00", "N", "A", "B", "7"),
                         tt("h2", 0, "2019-03-01 01:00:00", "N", "Z", "A", "1 2")], schemas.TOKEN_TRANSFERS)
    land(spark, source, [tt("h3", 0, "2019-03-02 00:00:00", "N", "A", "C", "2")], schemas.TOKEN_TRANSFERS)
    result = maintain(spark, "nft", source, opening, os.path.join(scratch, "state"),
                      os.path.join(scratch, "checkpoint"), contracts=contracts, max_files_per_trigger=1)
    got = {r["address"]: (r["deposit"], r["debit"]) for r in result.collect()}
    assert got == {"A": ("1", ""), "B": ("7", ""), "C": ("2", ""), "E": ("", ""), "Z": ("", "1 2")}


def test_dedup_delivers_each_row_once_across_restarts(spark, scratch):
    source = os.path.join(scratch, "landing")
    args = (os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))
    land(spark, source, [tx("h1", "2019-03-01 01:00:00", "A", "B", "1"),
                         tx("h1", "2019-03-01 01:00:00", "A", "B", "1"),
                         tx("h2", "2019-03-01 02:00:00", "A", None, None)], schemas.NATIVE_TXS)
    assert sorted(r["hash"] for r in deduplicate(spark, "native_txs", source, *args).collect()) == ["h1", "h2"]
    land(spark, source, [tx("h1", "2019-03-01 01:00:00", "A", "B", "1"),
                         tx("h3", "2019-03-01 03:00:00", "B", "A", "0")], schemas.NATIVE_TXS)
    delivered = deduplicate(spark, "native_txs", source, *args).collect()
    assert sorted(r["hash"] for r in delivered) == ["h1", "h2", "h3"]
    assert [r for r in delivered if r["hash"] == "h2"][0]["to_address"] is None


def test_daily_token_volume_equals_batch_aggregate(spark, scratch):
    source = os.path.join(scratch, "landing")
    contracts = spark.createDataFrame([("T", True, False, 1, 1), ("T", True, False, 1, 1)], schemas.CONTRACTS)
    big = str(2 ** 256 - 1)
    land(spark, source, [tt("h1", 0, "2019-03-01 01:00:00", "T", "A", "B", big),
                         tt("h2", 0, "2019-03-01 02:00:00", "T", "A", "C", "5"),
                         tt("h3", 0, "2019-03-01 03:00:00", "X", "A", "C", "5")], schemas.TOKEN_TRANSFERS)
    land(spark, source, [tt("h4", 0, "2019-03-01 04:00:00", "T", "D", "B", big),
                         tt("h5", 0, "2019-03-02 04:00:00", "T", "A", "B", "1")], schemas.TOKEN_TRANSFERS)
    out = daily_token_volume(spark, source, contracts, os.path.join(scratch, "state"), max_files_per_trigger=1)
    got = {(str(r["day"]), r["token_address"]): (r["transfers"], r["total_value"], r["senders"])
           for r in out.collect()}
    assert got == {("2019-03-01", "T"): (3, str(2 * (2 ** 256 - 1) + 5), 2), ("2019-03-02", "T"): (1, "1", 1)}


def test_late_detection_across_batches(spark, scratch):
    source = os.path.join(scratch, "landing")
    land(spark, source, [tx("a", "2019-03-01 10:00:00", "A", "B", "1", "2019-03-01 10:01:00"),
                         tx("b", "2019-03-01 08:30:00", "A", "B", "1", "2019-03-01 10:02:00"),
                         tx("c", "2019-03-01 09:30:00", "A", "B", "1", "2019-03-01 10:03:00")], schemas.NATIVE_TXS)
    land(spark, source, [tx("d", "2019-03-01 08:00:00", "A", "B", "1", "2019-03-02 00:00:00"),
                         tx("e", "2019-03-01 12:00:00", "A", "B", "1", "2019-03-02 00:00:01"),
                         tx("f", "2019-03-01 10:30:00", "A", "B", "1", "2019-03-02 00:00:02")], schemas.NATIVE_TXS)
    late = detect_late(spark, source, os.path.join(scratch, "late"), os.path.join(scratch, "state"),
                       os.path.join(scratch, "checkpoint"), max_files_per_trigger=1)
    got = {r["hash"]: r["watermark"] for r in late.collect()}
    assert set(got) == {"b", "d", "f"}
    assert got["f"] == dt.datetime(2019, 3, 1, 11, 0) or got["f"].hour == 11


def test_late_rows_equal_a_plain_calculation(spark):
    """The running maximum must not depend on how the rows are partitioned."""
    table = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "native_txs.parquet")
    batch = spark.read.parquet(table).repartition(7)
    got = sorted(tuple(r) for r in late_rows(batch, None).select(
        "hash", F.unix_micros("block_timestamp"), F.unix_micros("loaded_at"), F.unix_micros("watermark")).collect())
    rows = batch.select("hash", F.unix_micros("block_timestamp"), F.unix_micros("loaded_at")).collect()
    expected, latest = [], None
    for arrival, together in groupby(sorted(rows, key=lambda r: r[2]), key=lambda r: r[2]):
        together = list(together)
        if latest is not None:
            expected += [(h, at, arrival, latest - 3_600_000_000) for h, at, _ in together if at < latest - 3_600_000_000]
        latest = max([at for _, at, _ in together] + ([] if latest is None else [latest]))
    assert got == sorted(expected) and got


def test_rows_stamped_with_one_moment_are_shared_out(spark):
    load = spark.range(80_000, numPartitions=4).select(
        F.sha2(F.col("id").cast("string"), 256).alias("hash"), F.timestamp_seconds(F.col("id")).alias("block_timestamp"),
        F.timestamp_seconds(90_000 + F.col("id") % 1).alias("loaded_at"))
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k"}
    usual = {name: spark.conf.get(name) for name in sizes}
    for name, value in sizes.items():
        spark.conf.set(name, value)
    try:
        late = late_rows(load, utc("1970-01-01 22:00:00")).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    assert sum(n for _, n in late) == 21 * 3600
    assert max(n for _, n in late) < 40_000

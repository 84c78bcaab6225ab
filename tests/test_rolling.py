"""Snapshots in buckets, and updates that leave them where they lie."""

import re
import tempfile

from ledger_rows import rows

from ledgerloom import schemas
from ledgerloom.operators.rolling import add_changes
from ledgerloom.plans import native, nfts, tokens
from ledgerloom.plans.runs import Run
from ledgerloom.sources.store import SnapshotStore


def shuffled_sides(df) -> list[bool]:
    """For each scan of stored buckets, but for that of null keys alone: whether an exchange lies above it."""
    path, found = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().split("\n"):
        depth = len(re.match(r"[\s:+\-|]*", line)[0])
        path = [(d, name) for d, name in path if d < depth] + [(depth, line)]
        if "Bucketed: true" in line and "IsNull(" not in line:
            found.append(any("Exchange" in name for _, name in path))
    return found


def test_an_update_does_not_shuffle_the_snapshot(spark, sf0001):
    run = Run(spark, sf0001, "rolling")
    t, start, end = run.tables, "2019-03-01", "2019-03-02"
    native.seed_native(run), tokens.seed_tokens(run), nfts.seed_nfts(run)
    read = lambda plan, schema, key: run.store.read(plan.LEDGER, start, schema, key)
    plans = [native.native_update(read(native, schemas.NATIVE_SNAPSHOT, native.KEY), t.native_txs, start, end),
             tokens.token_update(read(tokens, schemas.TOKEN_SNAPSHOT, tokens.KEY), t.token_transfers, t.contracts, start, end),
             nfts.nft_state_update(read(nfts, schemas.NFT_STATE, nfts.STATE_KEY), t.token_transfers, t.contracts, start, end)]
    assert [shuffled_sides(p) for p in plans] == [[False]] * 3


def test_snapshots_keep_their_rows_in_buckets(spark):
    root = tempfile.mkdtemp(prefix="ledgerloom-buckets-")
    first = spark.createDataFrame([(f"a{i}", str(i)) for i in range(50)] + [(None, "7")], schemas.NATIVE_SNAPSHOT)
    SnapshotStore(spark, root, buckets=3).write("native", "2019-03-01", first, native.KEY)
    store = SnapshotStore(spark, root)
    store.write("native", "2019-03-02", first.limit(20), native.KEY)
    assert [store.buckets("native", d, native.KEY) for d in store.dates("native")] == [3, 8]
    assert store.buckets("native", "2019-03-01", tokens.KEY) is None
    for key in ((), native.KEY, tokens.KEY):  # a reader that knows nothing of the buckets sees the same rows
        assert sorted(map(str, store.read("native", "2019-03-01", schemas.NATIVE_SNAPSHOT, key).collect())) == sorted(map(str, first.collect()))
    store.write("native", "2019-03-02", first.limit(0), native.KEY)
    assert store.read("native", "2019-03-02", schemas.NATIVE_SNAPSHOT, native.KEY).isEmpty()
    store.write("native", "2019-03-02", first)
    assert store.buckets("native", "2019-03-02", native.KEY) is None
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("snapshot_")]


def test_changes_of_keys_with_nulls(spark):
    state = spark.createDataFrame([("a", "x", 1), ("a", None, 2), (None, None, 3), ("b", "x", None)], "k string, l string, n long")
    changes = spark.createDataFrame([("a", "x", 10), ("a", None, 20), ("c", None, 30), ("d", "x", 40)], "k string, l string, n long")
    got = {(r.k, r.l): r.n for r in add_changes(state, changes, ["k", "l"], ["n"]).collect()}
    assert got == {("a", "x"): 11, ("a", None): 22, (None, None): 3, ("b", "x"): 0, ("c", None): 30, ("d", "x"): 40}

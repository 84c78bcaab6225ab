"""Native coin ledger: balance per address.

A balance is the net value transferred: every transaction with a value debits
its sender and credits its recipient, failed ones included; fees and rewards are
not part of the log. A transaction with no recipient (a contract creation)
debits the sender and credits nobody, so balances sum to minus that value.
Zero and negative balances are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.amounts import Limbs, canonical, require_digits
from ledgerloom.operators.legs import balance_legs, for_holders, native_legs, signed_text
from ledgerloom.operators.rolling import add_changes
from ledgerloom.operators.select import within
from ledgerloom.plans.runs import OPENING_AS_OF, REBUILD_CUTOFF, UPDATE_END, Run, ensure_opening
from ledgerloom.sources.export import publish, publish_via_csv, replace_table
from ledgerloom.sources.tables import read_table

LEDGER = "native"
KEY = ("address",)


def native_balances(txs: DataFrame, cutoff=REBUILD_CUTOFF, holders: DataFrame | None = None) -> DataFrame:
    """Balance of every address (or of ``holders`` only) from all transactions before ``cutoff``."""
    log = within(txs, end=cutoff)
    return Limbs.holding((log, "value")).total(for_holders(native_legs(log), holders), KEY)


def native_update(snapshot: DataFrame, txs: DataFrame, start, end) -> DataFrame:
    """Roll a snapshot as of ``start``, with one row per address, forward over [start, end)."""
    log = within(txs, start, end)
    limbs = Limbs.holding((log, "value"), (snapshot, "balance"))
    held = limbs.split(balance_legs(snapshot, KEY), KEY, "value")
    return limbs.render(add_changes(held, limbs.sum_by(native_legs(log), KEY), KEY, limbs.names("_l")))


def native_fetch(txs: DataFrame, end=REBUILD_CUTOFF, start=None) -> DataFrame:
    """The signed legs in [start, end) as (address, balance) text rows, a bag."""
    legs = native_legs(within(txs, start, end))
    return signed_text(legs, KEY, out="balance")


def clean_opening(snapshot: DataFrame) -> DataFrame:
    """A published native snapshot with NULL as '0' and balances in canonical form."""
    value = require_digits(F.coalesce(F.col("balance"), F.lit("0")), "balance", signed=True)
    return snapshot.select("address", canonical(value).alias("balance"))


# ---- job entry points -----------------------------------------------------------

def rebuild_native(run: Run, cutoff=REBUILD_CUTOFF) -> DataFrame:
    """Rebuild, write the snapshot as of ``cutoff`` and return it."""
    run.store.write(LEDGER, cutoff, native_balances(run.tables.native_txs, cutoff), KEY)
    return run.store.read(LEDGER, cutoff, schemas.NATIVE_SNAPSHOT)


def update_native(run: Run, start, end) -> DataFrame:
    """Read the snapshot as of ``start`` (it must exist), write the one as of ``end``."""
    if str(start) >= str(end):
        raise ValueError("an update needs start < end")
    snapshot = run.store.read(LEDGER, start, schemas.NATIVE_SNAPSHOT, KEY)
    run.store.write(LEDGER, end, native_update(snapshot, run.tables.native_txs, start, end), KEY)
    return run.store.read(LEDGER, end, schemas.NATIVE_SNAPSHOT)


def seed_native(run: Run, as_of=OPENING_AS_OF) -> None:
    """Import the opening snapshot table into the store as of its date; repeated addresses are added up."""
    opening = run.tables.native_opening
    run.store.write(LEDGER, as_of, Limbs.holding((opening, "balance")).total(balance_legs(opening, KEY), KEY), KEY)


def native_rebuild(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF,
                   run_dir: str | None = None) -> DataFrame:
    """Full rebuild before ``cutoff``: snapshot for that date, then the all-string published table."""
    run = Run(spark, data_dir, "native_rebuild", run_dir)
    snapshot = rebuild_native(run, cutoff)
    return publish(snapshot, run.path("published/native"), schemas.NATIVE_SNAPSHOT)


def native_daily_update(spark: SparkSession, data_dir: str, start=OPENING_AS_OF, end=UPDATE_END,
                        run_dir: str | None = None, store_root: str | None = None) -> DataFrame:
    """Roll the opening snapshot forward over [start, end) and return the new snapshot."""
    run = Run(spark, data_dir, "native_daily_update", run_dir, store_root)
    ensure_opening(run, LEDGER, start, seed_native)
    return update_native(run, start, end)


def native_fetch_legs(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF,
                      run_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Stage the signed legs before ``cutoff``, replacing the staging table (Parquet or JSON lines)."""
    run = Run(spark, data_dir, "native_fetch_legs", run_dir)
    return replace_table(native_fetch(run.tables.native_txs, cutoff), run.path("staging/native_legs"), fmt)


def native_daily_fetch(spark: SparkSession, data_dir: str, start=REBUILD_CUTOFF, end=UPDATE_END,
                       run_dir: str | None = None) -> DataFrame:
    """Stage the signed legs of one update's days; each run replaces the staging table."""
    run = Run(spark, data_dir, "native_daily_fetch", run_dir)
    return replace_table(native_fetch(run.tables.native_txs, end, start), run.path("staging/native_day"))


def native_snapshot_publish(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF,
                            run_dir: str | None = None) -> DataFrame:
    """Rebuild, export as headerless CSV, load under an all-string schema and publish."""
    run = Run(spark, data_dir, "native_snapshot_publish", run_dir)
    snapshot = rebuild_native(run, cutoff)
    return publish_via_csv(snapshot, run.path("export/native"), run.path("published/native"),
                           schemas.NATIVE_SNAPSHOT)


def opening_balances_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The native opening snapshot with defaults and canonical amounts."""
    return clean_opening(read_table(spark, data_dir, "native_opening"))


def ledger_preview(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF, rows: int = 5) -> DataFrame:
    """The first rows of the native rebuild by address, for an operator to eyeball a run."""
    return native_balances(read_table(spark, data_dir, "native_txs"), cutoff).orderBy("address").limit(rows)


# ---- reference SQL (DuckDB, tables as views under their names) -----------------

NATIVE_LEGS_BEFORE_CUTOFF_SQL = """
SELECT from_address AS address, -(value::BIGNUM) AS amount FROM native_txs
 WHERE value IS NOT NULL AND block_timestamp < TIMESTAMPTZ '2019-04-14 00:00:00+00'
UNION ALL
SELECT to_address, value::BIGNUM FROM native_txs
 WHERE value IS NOT NULL AND to_address IS NOT NULL
   AND block_timestamp < TIMESTAMPTZ '2019-04-14 00:00:00+00'
"""

NATIVE_BALANCES_SQL = f"""
SELECT address, CAST(sum(amount) AS VARCHAR) AS balance
FROM ({NATIVE_LEGS_BEFORE_CUTOFF_SQL}) legs GROUP BY address
"""

NATIVE_UPDATE_SQL = """
SELECT address, CAST(sum(amount) AS VARCHAR) AS balance FROM (
  SELECT address, coalesce(balance, '0')::BIGNUM AS amount FROM native_opening
  UNION ALL
  SELECT from_address, -(value::BIGNUM) FROM native_txs
   WHERE value IS NOT NULL AND block_timestamp >= TIMESTAMPTZ '2019-03-01 00:00:00+00'
     AND block_timestamp < TIMESTAMPTZ '2019-04-15 00:00:00+00'
  UNION ALL
  SELECT to_address, value::BIGNUM FROM native_txs
   WHERE value IS NOT NULL AND to_address IS NOT NULL
     AND block_timestamp >= TIMESTAMPTZ '2019-03-01 00:00:00+00'
     AND block_timestamp < TIMESTAMPTZ '2019-04-15 00:00:00+00'
) legs GROUP BY address
"""

NATIVE_FETCH_LEGS_SQL = f"""
SELECT address, CAST(amount AS VARCHAR) AS balance FROM ({NATIVE_LEGS_BEFORE_CUTOFF_SQL}) legs
"""

NATIVE_DAILY_FETCH_SQL = """
SELECT from_address AS address, CAST(-(value::BIGNUM) AS VARCHAR) AS balance FROM native_txs
 WHERE value IS NOT NULL AND block_timestamp >= TIMESTAMPTZ '2019-04-14 00:00:00+00'
   AND block_timestamp < TIMESTAMPTZ '2019-04-15 00:00:00+00'
UNION ALL
SELECT to_address, CAST(value::BIGNUM AS VARCHAR) FROM native_txs
 WHERE value IS NOT NULL AND to_address IS NOT NULL AND block_timestamp >= TIMESTAMPTZ '2019-04-14 00:00:00+00'
   AND block_timestamp < TIMESTAMPTZ '2019-04-15 00:00:00+00'
"""

OPENING_BALANCES_CLEAN_SQL = """
SELECT address, CAST(coalesce(balance, '0')::BIGNUM AS VARCHAR) AS balance FROM native_opening
"""

LEDGER_PREVIEW_SQL = f"""
SELECT address, balance FROM ({NATIVE_BALANCES_SQL}) b ORDER BY address LIMIT 5
"""

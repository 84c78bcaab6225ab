"""Fungible token ledger: balance per holder and token.

Transfers are selected by their token contract (``scope='token'``) and split into
a credit for the recipient and a debit for the sender, so with no NULL address
each token's balances sum to zero. ``scope='endpoint'`` selects transfers with a
flagged contract at either end instead, and ``scope='as_written', debits=False``
reproduces the legacy job: credits only, with the time bound on the sender
branch alone (see :mod:`ledgerloom.operators.select`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.functions.amounts import Limbs
from ledgerloom.operators.legs import balance_legs, for_holders, signed_text, token_legs
from ledgerloom.operators.rolling import add_changes
from ledgerloom.operators.select import select_transfers, within
from ledgerloom.plans.runs import OPENING_AS_OF, REBUILD_CUTOFF, UPDATE_END, Run, ensure_opening
from ledgerloom.sources.export import publish, publish_via_csv, replace_table
from ledgerloom.sources.tables import Tables

LEDGER = "token"
KEY = ("address", "token_address")
STANDARD = "erc20"


def amount_limbs(transfers: DataFrame, start=None, end=None, scope: str = "token", *more: tuple[DataFrame, str]) -> Limbs:
    """Limbs for the amounts of the transfers that a ledger of this scope reads, and of ``more`` columns."""
    log = transfers if scope == "as_written" else within(transfers, start, end)
    return Limbs.holding((log, "value"), *more)


def token_balances(transfers: DataFrame, contracts: DataFrame, cutoff=REBUILD_CUTOFF,
                   scope: str = "token", debits: bool = True, holders: DataFrame | None = None) -> DataFrame:
    """Balance per (address, token_address) from selected transfers before ``cutoff``
    (for ``holders`` only when given)."""
    selected = select_transfers(transfers, contracts, STANDARD, end=cutoff, scope=scope)
    return amount_limbs(transfers, None, cutoff, scope).total(for_holders(token_legs(selected, debits), holders), KEY)


def token_update(snapshot: DataFrame, transfers: DataFrame, contracts: DataFrame, start, end,
                 scope: str = "token", debits: bool = True) -> DataFrame:
    """Roll a snapshot as of ``start``, with one row per holder and token, forward over [start, end)."""
    selected = select_transfers(transfers, contracts, STANDARD, start, end, scope)
    limbs = amount_limbs(transfers, start, end, scope, (snapshot, "balance"))
    held = limbs.split(balance_legs(snapshot, KEY), KEY, "value")
    return limbs.render(add_changes(held, limbs.sum_by(token_legs(selected, debits), KEY), KEY, limbs.names("_l")))


def token_fetch(transfers: DataFrame, contracts: DataFrame, end=REBUILD_CUTOFF, scope: str = "token",
                start=None) -> DataFrame:
    """The transfers a rebuild reads, unchanged: (from, to, token, value), copies kept."""
    selected = select_transfers(transfers, contracts, STANDARD, start, end, scope)
    return selected.select("from_address", "to_address", "token_address", "value")


def token_leg_rows(transfers: DataFrame, contracts: DataFrame, cutoff=REBUILD_CUTOFF) -> DataFrame:
    """Each selected transfer as signed (address, token_address, amount) text legs, a bag."""
    selected = select_transfers(transfers, contracts, STANDARD, end=cutoff)
    return signed_text(token_legs(selected), KEY, out="amount")


# ---- job entry points -----------------------------------------------------------

def rebuild_tokens(run: Run, cutoff=REBUILD_CUTOFF, scope="token", debits=True) -> DataFrame:
    t = run.tables
    run.store.write(LEDGER, cutoff, token_balances(t.token_transfers, t.contracts, cutoff, scope, debits), KEY)
    return run.store.read(LEDGER, cutoff, schemas.TOKEN_SNAPSHOT)


def update_tokens(run: Run, start, end, scope="token", debits=True) -> DataFrame:
    if str(start) >= str(end):
        raise ValueError("an update needs start < end")
    t = run.tables
    snapshot = run.store.read(LEDGER, start, schemas.TOKEN_SNAPSHOT, KEY)
    run.store.write(LEDGER, end, token_update(snapshot, t.token_transfers, t.contracts, start, end,
                                              scope, debits), KEY)
    return run.store.read(LEDGER, end, schemas.TOKEN_SNAPSHOT)


def seed_tokens(run: Run, as_of=OPENING_AS_OF) -> None:
    """Import the opening snapshot table into the store as of its date; repeated keys are added up."""
    opening = run.tables.token_opening
    run.store.write(LEDGER, as_of, Limbs.holding((opening, "balance")).total(balance_legs(opening, KEY), KEY), KEY)


def _rebuild(spark, data_dir, job, cutoff, scope, debits, run_dir):
    run = Run(spark, data_dir, job, run_dir)
    snapshot = rebuild_tokens(run, cutoff, scope, debits)
    return publish(snapshot, run.path("published/token"), schemas.TOKEN_SNAPSHOT)


def _update(spark, data_dir, job, start, end, scope, debits, run_dir, store_root):
    run = Run(spark, data_dir, job, run_dir, store_root)
    ensure_opening(run, LEDGER, start, seed_tokens)
    return update_tokens(run, start, end, scope, debits)


def token_rebuild(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF,
                  run_dir: str | None = None) -> DataFrame:
    """Rebuild before ``cutoff`` selecting by token contract, with debits; snapshot and publish."""
    return _rebuild(spark, data_dir, "token_rebuild", cutoff, "token", True, run_dir)


def token_rebuild_endpoint(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF,
                           run_dir: str | None = None) -> DataFrame:
    """Rebuild selecting transfers with a flagged contract at either end."""
    return _rebuild(spark, data_dir, "token_rebuild_endpoint", cutoff, "endpoint", True, run_dir)


def token_rebuild_as_written(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF,
                             run_dir: str | None = None) -> DataFrame:
    """Rebuild as the legacy job computes it: credits only, sender-only time bound."""
    return _rebuild(spark, data_dir, "token_rebuild_as_written", cutoff, "as_written", False, run_dir)


def token_daily_update(spark: SparkSession, data_dir: str, start=OPENING_AS_OF, end=UPDATE_END,
                       run_dir: str | None = None, store_root: str | None = None) -> DataFrame:
    """Roll the token snapshot forward over [start, end), selecting by token contract."""
    return _update(spark, data_dir, "token_daily_update", start, end, "token", True, run_dir, store_root)


def token_daily_update_endpoint(spark: SparkSession, data_dir: str, start=OPENING_AS_OF, end=UPDATE_END,
                                run_dir: str | None = None, store_root: str | None = None) -> DataFrame:
    """Roll forward selecting transfers with a flagged contract at either end."""
    return _update(spark, data_dir, "token_daily_update_endpoint", start, end, "endpoint", True,
                   run_dir, store_root)


def token_daily_update_as_written(spark: SparkSession, data_dir: str, start=OPENING_AS_OF,
                                  end=UPDATE_END, run_dir: str | None = None,
                                  store_root: str | None = None) -> DataFrame:
    """Roll forward as the legacy job does; not additive over ranges."""
    return _update(spark, data_dir, "token_daily_update_as_written", start, end, "as_written", False,
                   run_dir, store_root)


def token_fetch_staging(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF,
                        run_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Stage the transfers a token rebuild reads, replacing the staging table (Parquet or JSON lines)."""
    run = Run(spark, data_dir, "token_fetch_staging", run_dir)
    staged = token_fetch(run.tables.token_transfers, run.tables.contracts, cutoff)
    return replace_table(staged, run.path("staging/token_transfers"), fmt)


def token_daily_fetch(spark: SparkSession, data_dir: str, start=REBUILD_CUTOFF, end=UPDATE_END,
                     run_dir: str | None = None) -> DataFrame:
    """Stage the fungible transfers of one update's days; each run replaces the staging table."""
    run = Run(spark, data_dir, "token_daily_fetch", run_dir)
    staged = token_fetch(run.tables.token_transfers, run.tables.contracts, end, start=start)
    return replace_table(staged, run.path("staging/token_day"))


def token_ledger_preview(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF, rows: int = 5) -> DataFrame:
    """The first rows of the fungible rebuild by address and token, for an operator to eyeball a run."""
    t = Tables(spark, data_dir)
    return token_balances(t.token_transfers, t.contracts, cutoff).orderBy("address", "token_address").limit(rows)


def token_snapshot_publish(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF,
                           run_dir: str | None = None) -> DataFrame:
    """Rebuild, export as headerless CSV, load under an all-string schema and publish."""
    run = Run(spark, data_dir, "token_snapshot_publish", run_dir)
    snapshot = rebuild_tokens(run, cutoff)
    return publish_via_csv(snapshot, run.path("export/token"), run.path("published/token"),
                           schemas.TOKEN_SNAPSHOT)


def token_legs_table(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF) -> DataFrame:
    """Signed holder legs of every selected fungible transfer before ``cutoff``."""
    t = Tables(spark, data_dir)
    return token_leg_rows(t.token_transfers, t.contracts, cutoff)


# ---- reference SQL (DuckDB, tables as views under their names) -----------------

_C20 = "(SELECT DISTINCT address FROM contracts WHERE is_erc20 IS TRUE)"


def _selection_sql(scope: str, start: str | None, end: str) -> str:
    time = f"block_timestamp < TIMESTAMPTZ '{end} 00:00:00+00'"
    if start:
        time = f"block_timestamp >= TIMESTAMPTZ '{start} 00:00:00+00' AND {time}"
    if scope == "token":
        where = f"{time} AND token_address IN {_C20}"
    elif scope == "endpoint":
        where = f"{time} AND (from_address IN {_C20} OR to_address IN {_C20})"
    else:
        where = f"({time} AND from_address IN {_C20}) OR to_address IN {_C20}"
    return f"SELECT * FROM token_transfers WHERE {where}"


def _legs_sql(scope: str, start: str | None, end: str, debits: bool) -> str:
    sel = _selection_sql(scope, start, end)
    legs = (f"SELECT to_address AS address, token_address, value::BIGNUM AS amount FROM ({sel}) s "
            f"WHERE to_address IS NOT NULL AND value IS NOT NULL")
    if debits:
        legs += (f" UNION ALL SELECT from_address, token_address, -(value::BIGNUM) FROM ({sel}) s "
                 f"WHERE from_address IS NOT NULL AND value IS NOT NULL")
    return legs


def _balances_sql(scope: str, debits: bool, start: str | None = None, end: str = "2019-04-14") -> str:
    legs = _legs_sql(scope, start, end, debits)
    if start:
        legs += (" UNION ALL SELECT address, token_address, coalesce(balance, '0')::BIGNUM "
                 "FROM token_opening")
    return (f"SELECT address, token_address, CAST(sum(amount) AS VARCHAR) AS balance "
            f"FROM ({legs}) legs GROUP BY address, token_address")


TOKEN_BALANCES_SQL = _balances_sql("token", True)
TOKEN_BALANCES_ENDPOINT_SQL = _balances_sql("endpoint", True)
TOKEN_BALANCES_AS_WRITTEN_SQL = _balances_sql("as_written", False)
TOKEN_UPDATE_SQL = _balances_sql("token", True, "2019-03-01", "2019-04-15")
TOKEN_UPDATE_ENDPOINT_SQL = _balances_sql("endpoint", True, "2019-03-01", "2019-04-15")
TOKEN_UPDATE_AS_WRITTEN_SQL = _balances_sql("as_written", False, "2019-03-01", "2019-04-15")

TOKEN_FETCH_STAGING_SQL = (
    "SELECT from_address, to_address, token_address, value FROM ("
    + _selection_sql("token", None, "2019-04-14") + ") s")

TOKEN_LEGS_SQL = ("SELECT address, token_address, CAST(amount AS VARCHAR) AS amount FROM ("
                  + _legs_sql("token", None, "2019-04-14", True) + ") legs")

TOKEN_DAILY_FETCH_SQL = ("SELECT from_address, to_address, token_address, value FROM ("
                        + _selection_sql("token", "2019-04-14", "2019-04-15") + ") s")

TOKEN_LEDGER_PREVIEW_SQL = f"SELECT * FROM ({TOKEN_BALANCES_SQL}) b ORDER BY address, token_address LIMIT 5"

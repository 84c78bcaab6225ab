"""NFT ledger: ids held and ids sent but never received, per holder and collection.

The stored state is one row per (address, token_address, token_id) with the net
count of receipts minus sends (see :mod:`ledgerloom.operators.netting`); the
published form joins the positive ids into ``deposit`` and the negative ones
into ``debit``, sorted by code point. Scopes work as for fungible tokens, with
collections flagged ``is_erc721``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.ids import split_ids
from ledgerloom.operators.legs import for_holders, nft_legs, nft_opening_legs
from ledgerloom.operators.netting import KEY, id_lists, net_ids
from ledgerloom.operators.rolling import add_changes
from ledgerloom.operators.select import select_transfers
from ledgerloom.plans.runs import OPENING_AS_OF, REBUILD_CUTOFF, UPDATE_END, Run, ensure_opening
from ledgerloom.sources.export import publish, publish_via_csv, replace_table
from ledgerloom.sources.tables import Tables

LEDGER = "nft"
STANDARD = "erc721"
STATE_KEY = (*KEY, "token_id")


def nft_state(transfers: DataFrame, contracts: DataFrame, cutoff=REBUILD_CUTOFF,
              scope: str = "token", debits: bool = True, holders: DataFrame | None = None) -> DataFrame:
    """Net count per (address, token_address, token_id) from selected transfers before ``cutoff``
    (for ``holders`` only when given)."""
    selected = select_transfers(transfers, contracts, STANDARD, end=cutoff, scope=scope)
    return net_ids(for_holders(nft_legs(selected, debits), holders))


def nft_state_update(state: DataFrame, transfers: DataFrame, contracts: DataFrame, start, end,
                     scope: str = "token", debits: bool = True) -> DataFrame:
    """Roll a stored state as of ``start``, with one row per holder and id, forward over [start, end)."""
    selected = select_transfers(transfers, contracts, STANDARD, start, end, scope)
    return add_changes(state, net_ids(nft_legs(selected, debits)), STATE_KEY, ["net"])


def opening_state(snapshot: DataFrame) -> DataFrame:
    """Stored state from a published (string) NFT snapshot."""
    return net_ids(nft_opening_legs(snapshot))


def nft_holdings(transfers: DataFrame, contracts: DataFrame, cutoff=REBUILD_CUTOFF,
                 scope: str = "token", debits: bool = True) -> DataFrame:
    """Published form of :func:`nft_state`."""
    return id_lists(nft_state(transfers, contracts, cutoff, scope, debits))


def nft_fetch(transfers: DataFrame, contracts: DataFrame, end=REBUILD_CUTOFF, scope: str = "token",
              start=None) -> DataFrame:
    """The transfers in [start, end) that an NFT job reads, unchanged, copies kept."""
    selected = select_transfers(transfers, contracts, STANDARD, start, end, scope)
    return selected.select("from_address", "to_address", "token_address", "value")


def opening_decode(snapshot: DataFrame) -> DataFrame:
    """One row per (address, token_address, token_id, side) of a published snapshot."""
    sides = F.array(
        F.struct(split_ids(F.col("deposit")).alias("ids"), F.lit("deposit").alias("side")),
        F.struct(split_ids(F.col("debit")).alias("ids"), F.lit("debit").alias("side")))
    both = snapshot.select("address", "token_address", F.inline(sides))
    return both.select("address", "token_address", F.explode("ids").alias("token_id"), "side")


# ---- job entry points -----------------------------------------------------------

def rebuild_nfts(run: Run, cutoff=REBUILD_CUTOFF, scope="token", debits=True) -> DataFrame:
    t = run.tables
    run.store.write(LEDGER, cutoff, nft_state(t.token_transfers, t.contracts, cutoff, scope, debits), STATE_KEY)
    return run.store.read(LEDGER, cutoff, schemas.NFT_STATE)


def update_nfts(run: Run, start, end, scope="token", debits=True) -> DataFrame:
    if str(start) >= str(end):
        raise ValueError("an update needs start < end")
    t = run.tables
    state = run.store.read(LEDGER, start, schemas.NFT_STATE, STATE_KEY)
    run.store.write(LEDGER, end, nft_state_update(state, t.token_transfers, t.contracts, start, end,
                                                  scope, debits), STATE_KEY)
    return run.store.read(LEDGER, end, schemas.NFT_STATE)


def seed_nfts(run: Run, as_of=OPENING_AS_OF) -> None:
    """Import the opening (string) snapshot into the store as state."""
    run.store.write(LEDGER, as_of, opening_state(run.tables.nft_opening), STATE_KEY)


def _rebuild(spark, data_dir, job, cutoff, scope, debits, run_dir):
    run = Run(spark, data_dir, job, run_dir)
    state = rebuild_nfts(run, cutoff, scope, debits)
    return publish(id_lists(state), run.path("published/nft"), schemas.NFT_SNAPSHOT)


def _update(spark, data_dir, job, start, end, scope, debits, run_dir, store_root):
    run = Run(spark, data_dir, job, run_dir, store_root)
    ensure_opening(run, LEDGER, start, seed_nfts)
    return id_lists(update_nfts(run, start, end, scope, debits))


def nft_rebuild(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF,
                run_dir: str | None = None) -> DataFrame:
    """Rebuild before ``cutoff`` selecting by collection, with debits; state and published table."""
    return _rebuild(spark, data_dir, "nft_rebuild", cutoff, "token", True, run_dir)


def nft_rebuild_endpoint(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF,
                         run_dir: str | None = None) -> DataFrame:
    """Rebuild selecting transfers with a flagged collection at either end."""
    return _rebuild(spark, data_dir, "nft_rebuild_endpoint", cutoff, "endpoint", True, run_dir)


def nft_rebuild_as_written(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF,
                           run_dir: str | None = None) -> DataFrame:
    """Rebuild as the legacy job computes it: credits only, sender-only time bound."""
    return _rebuild(spark, data_dir, "nft_rebuild_as_written", cutoff, "as_written", False, run_dir)


def nft_daily_update(spark: SparkSession, data_dir: str, start=OPENING_AS_OF, end=UPDATE_END,
                     run_dir: str | None = None, store_root: str | None = None) -> DataFrame:
    """Roll the NFT state forward over [start, end), selecting by collection."""
    return _update(spark, data_dir, "nft_daily_update", start, end, "token", True, run_dir, store_root)


def nft_daily_update_endpoint(spark: SparkSession, data_dir: str, start=OPENING_AS_OF, end=UPDATE_END,
                              run_dir: str | None = None, store_root: str | None = None) -> DataFrame:
    """Roll forward selecting transfers with a flagged collection at either end."""
    return _update(spark, data_dir, "nft_daily_update_endpoint", start, end, "endpoint", True,
                   run_dir, store_root)


def nft_daily_update_as_written(spark: SparkSession, data_dir: str, start=OPENING_AS_OF, end=UPDATE_END,
                                run_dir: str | None = None, store_root: str | None = None) -> DataFrame:
    """Roll forward as the legacy job does: credits only, sender-only time bound."""
    return _update(spark, data_dir, "nft_daily_update_as_written", start, end, "as_written", False,
                   run_dir, store_root)


def nft_fetch_staging(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF,
                      run_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Stage the transfers an NFT rebuild reads, replacing the staging table (Parquet or JSON lines)."""
    run = Run(spark, data_dir, "nft_fetch_staging", run_dir)
    staged = nft_fetch(run.tables.token_transfers, run.tables.contracts, cutoff)
    return replace_table(staged, run.path("staging/nft_transfers"), fmt)


def nft_fetch_staging_as_written(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF,
                                 run_dir: str | None = None) -> DataFrame:
    """Stage the transfers that the legacy NFT rebuild reads; each run replaces the staging table."""
    run = Run(spark, data_dir, "nft_fetch_staging_as_written", run_dir)
    staged = nft_fetch(run.tables.token_transfers, run.tables.contracts, cutoff, "as_written")
    return replace_table(staged, run.path("staging/nft_transfers_as_written"))


def nft_daily_fetch(spark: SparkSession, data_dir: str, start=REBUILD_CUTOFF, end=UPDATE_END,
                   run_dir: str | None = None) -> DataFrame:
    """Stage the NFT transfers of one update's days; each run replaces the staging table."""
    run = Run(spark, data_dir, "nft_daily_fetch", run_dir)
    staged = nft_fetch(run.tables.token_transfers, run.tables.contracts, end, start=start)
    return replace_table(staged, run.path("staging/nft_day"))


def nft_ledger_preview(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF, rows: int = 5) -> DataFrame:
    """The first rows of the NFT rebuild by address and token, for an operator to eyeball a run."""
    t = Tables(spark, data_dir)
    return nft_holdings(t.token_transfers, t.contracts, cutoff).orderBy("address", "token_address").limit(rows)


def nft_snapshot_publish(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF,
                         run_dir: str | None = None) -> DataFrame:
    """Rebuild, export as headerless CSV, load under an all-string schema and publish."""
    run = Run(spark, data_dir, "nft_snapshot_publish", run_dir)
    state = rebuild_nfts(run, cutoff)
    return publish_via_csv(id_lists(state), run.path("export/nft"), run.path("published/nft"),
                           schemas.NFT_SNAPSHOT, empty_as_text=("deposit", "debit"))


def nft_id_legs(spark: SparkSession, data_dir: str, cutoff=REBUILD_CUTOFF) -> DataFrame:
    """One signed row per id per side of every selected NFT transfer before ``cutoff``."""
    t = Tables(spark, data_dir)
    selected = select_transfers(t.token_transfers, t.contracts, STANDARD, end=cutoff)
    return nft_legs(selected).withColumn("sign", F.col("sign").cast("int"))


def nft_opening_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published NFT opening snapshot as one row per id and side."""
    return opening_decode(Tables(spark, data_dir).nft_opening)


# ---- reference SQL (DuckDB, tables as views under their names) -----------------

_C721 = "(SELECT DISTINCT address FROM contracts WHERE is_erc721 IS TRUE)"
_IDS = "list_distinct(list_filter(string_split({col}, ' '), lambda x: x <> ''))"


def _selection_sql(scope: str, start: str | None, end: str) -> str:
    time = f"block_timestamp < TIMESTAMPTZ '{end} 00:00:00+00'"
    if start:
        time = f"block_timestamp >= TIMESTAMPTZ '{start} 00:00:00+00' AND {time}"
    if scope == "token":
        where = f"{time} AND token_address IN {_C721}"
    elif scope == "endpoint":
        where = f"{time} AND (from_address IN {_C721} OR to_address IN {_C721})"
    else:
        where = f"({time} AND from_address IN {_C721}) OR to_address IN {_C721}"
    return f"SELECT * FROM token_transfers WHERE {where}"


def _id_legs_sql(scope: str, start: str | None, end: str, debits: bool) -> str:
    ids = (f"SELECT from_address, to_address, token_address, unnest({_IDS.format(col='value')}) AS token_id "
           f"FROM ({_selection_sql(scope, start, end)}) s")
    legs = (f"SELECT to_address AS address, token_address, token_id, 1 AS sign FROM ({ids}) i "
            f"WHERE to_address IS NOT NULL")
    if debits:
        legs += (f" UNION ALL SELECT from_address, token_address, token_id, -1 FROM ({ids}) i "
                 f"WHERE from_address IS NOT NULL")
    return legs


_OPENING_LEGS_SQL = (
    f"SELECT address, token_address, unnest({_IDS.format(col='deposit')}) AS token_id, 1 AS sign FROM nft_opening "
    f"UNION ALL SELECT address, token_address, unnest({_IDS.format(col='debit')}), -1 FROM nft_opening "
    f"UNION ALL SELECT address, token_address, NULL, 0 FROM nft_opening")


def _holdings_sql(scope: str, debits: bool, start: str | None = None, end: str = "2019-04-14") -> str:
    legs = _id_legs_sql(scope, start, end, debits)
    if start:
        legs += " UNION ALL " + _OPENING_LEGS_SQL
    net = (f"SELECT address, token_address, token_id, sum(sign) AS net FROM ({legs}) l "
           f"GROUP BY address, token_address, token_id")
    return ("SELECT address, token_address, "
            "coalesce(string_agg(token_id, ' ' ORDER BY token_id) FILTER (WHERE net > 0), '') AS deposit, "
            "coalesce(string_agg(token_id, ' ' ORDER BY token_id) FILTER (WHERE net < 0), '') AS debit "
            f"FROM ({net}) n GROUP BY address, token_address")


NFT_HOLDINGS_SQL = _holdings_sql("token", True)
NFT_HOLDINGS_ENDPOINT_SQL = _holdings_sql("endpoint", True)
NFT_HOLDINGS_AS_WRITTEN_SQL = _holdings_sql("as_written", False)
NFT_UPDATE_SQL = _holdings_sql("token", True, "2019-03-01", "2019-04-15")
NFT_UPDATE_ENDPOINT_SQL = _holdings_sql("endpoint", True, "2019-03-01", "2019-04-15")
NFT_UPDATE_AS_WRITTEN_SQL = _holdings_sql("as_written", False, "2019-03-01", "2019-04-15")

NFT_FETCH_STAGING_SQL = ("SELECT from_address, to_address, token_address, value FROM ("
                         + _selection_sql("token", None, "2019-04-14") + ") s")

NFT_FETCH_STAGING_AS_WRITTEN_SQL = ("SELECT from_address, to_address, token_address, value FROM ("
                                    + _selection_sql("as_written", None, "2019-04-14") + ") s")

NFT_ID_LEGS_SQL = _id_legs_sql("token", None, "2019-04-14", True)

NFT_OPENING_DECODE_SQL = (
    f"SELECT address, token_address, unnest({_IDS.format(col='deposit')}) AS token_id, 'deposit' AS side "
    f"FROM nft_opening UNION ALL "
    f"SELECT address, token_address, unnest({_IDS.format(col='debit')}), 'debit' FROM nft_opening")

NFT_DAILY_FETCH_SQL = ("SELECT from_address, to_address, token_address, value FROM ("
                      + _selection_sql("token", "2019-04-14", "2019-04-15") + ") s")

NFT_LEDGER_PREVIEW_SQL = f"SELECT * FROM ({NFT_HOLDINGS_SQL}) b ORDER BY address, token_address LIMIT 5"

"""What one job run needs: the input tables, a snapshot store and output folders.

Each run of a job entry point gets its own folder under the session workspace
unless the caller names one; a persistent deployment passes the same ``store``
root on every run so that daily updates find the previous snapshot.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerloom.functions.dates import as_date
from ledgerloom.session import new_run_dir
from ledgerloom.sources.store import MissingSnapshot, SnapshotStore
from ledgerloom.sources.tables import Tables

# The deployment's schedule. The full rebuild covers every transfer before the
# first daily run; the opening snapshots are as of the start of the log; each
# daily run covers one UTC day.
REBUILD_CUTOFF = "2019-04-14"
OPENING_AS_OF = "2019-03-01"
UPDATE_END = "2019-04-15"
HISTORY_FIRST_DAY = "2019-04-14"
HISTORY_LAST_DAY = "2019-04-20"


class Run:
    def __init__(self, spark: SparkSession, data_dir: str, job: str,
                 run_dir: str | None = None, store_root: str | None = None):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.dir = (run_dir or new_run_dir(spark, job)).rstrip("/")
        self.store = SnapshotStore(spark, store_root or f"{self.dir}/snapshots")

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"


def ensure_opening(run: Run, ledger: str, start, seed) -> None:
    """Make sure the snapshot as of ``start`` exists.

    A store without it is seeded from the opening table only when ``start`` is the
    opening snapshot's own date; any other missing start date is an error, since
    the opening balances describe no other day.
    """
    if run.store.exists(ledger, start):
        return
    if as_date(start) != as_date(OPENING_AS_OF):
        raise MissingSnapshot(f"no {ledger} snapshot as of {as_date(start)} in {run.store.root}")
    seed(run, start)

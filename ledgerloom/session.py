"""Spark session set-up and the shared working folder that jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time, ANSI arithmetic (a decimal
# overflow raises instead of turning into NULL) and adaptive execution, which
# re-plans joins and shuffle partitions from runtime sizes.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

WORKSPACE_CONF = "ledgerloom.workspace"


def build_session(master: str | None = None, app_name: str = "ledgerloom",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the ledger jobs need.

    On a cluster, leave ``master`` unset and pass the cluster's own settings in
    ``conf``; ``spark.checkpoint.dir`` should name a shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        **REQUIRED_CONF,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in REQUIRED_CONF.items():
        if key not in (conf or {}):
            spark.conf.set(key, value)
    return spark


def workspace(spark: SparkSession) -> str:
    """Folder under which jobs without an explicit output path write their tables.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``) when one is
    set. A local session without one gets a fresh temporary folder; a cluster
    session without one is an error, since a machine-local folder would not be
    visible to the executors.
    """
    chosen = spark.conf.get(WORKSPACE_CONF, None)
    if chosen:
        return chosen
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job output")
        base = tempfile.mkdtemp(prefix="ledgerloom-")
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
    chosen = base.rstrip("/") + "/ledgerloom"
    spark.conf.set(WORKSPACE_CONF, chosen)
    return chosen


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    return f"{workspace(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def settled(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and cut its lineage, in the folder that all executors share."""
    workspace(frame.sparkSession)  # names a checkpoint folder where a local session has none
    return frame.checkpoint()

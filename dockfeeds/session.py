"""Session settings the jobs rely on, and the shared folder for lineage cuts and job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps, adaptive execution with skew-join splitting, and
# smaller scan splits: archive tables hold text that expands several times when decoded and is
# parsed at a few MB per second per core, so splits are sized by compressed bytes well below the
# default, and small tables still spread over every core.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": str(64 * 1024 * 1024),
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def build(master: str | None = None, app_name: str = "dockfeeds", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in {**SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, from ``spark.checkpoint.dir``.

    Falls back to the directory set through ``SparkContext.setCheckpointDir``, and for a
    single-machine (``local``) session to a new folder on its disk. Raises on a cluster when
    neither is set, since job state must live on storage every executor can reach.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own disk is the only storage its tasks share.
        local = tempfile.mkdtemp(prefix="dockfeeds-")
        spark.sparkContext.setCheckpointDir(local)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to storage that every executor can reach"
    )


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder, for one run's outputs."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df`` written once to the shared folder as Parquet and read back, with its lineage cut there.

    Parquet takes a fraction of the space of ``DataFrame.checkpoint``, and readers get only the columns they use.
    """
    path = new_work_dir(df.sparkSession, "checkpoint")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

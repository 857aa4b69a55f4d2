"""Session helpers: building a session and locating durable scratch space."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Optional fallback for ``spark.checkpoint.dir`` when a session was built
# without it; it must name a folder shared by the cluster.
CHECKPOINT_ENV = "ROOMSENSE_CHECKPOINT_DIR"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream state (for example the seen payloads of the dedupe stream) grows
    # with the data, so it lives in RocksDB rather than on the JVM heap.
    STATE_STORE: STATE_STORE_PROVIDER,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "roomsense",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    Times are epoch milliseconds interpreted in UTC, so the session time zone
    is pinned to UTC; AQE is on so shuffle partition counts adapt at runtime.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write tables, cut lineage or keep streaming checkpoints put them
    here, because it is the folder every executor of the cluster can reach.
    Falls back to the SparkContext checkpoint folder, then to the
    ``ROOMSENSE_CHECKPOINT_DIR`` environment variable.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = os.environ.get(CHECKPOINT_ENV)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of a job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/roomsense/{job}/{uuid.uuid4().hex}"


def cut_lineage(df, spark: SparkSession | None = None):
    """Materialise ``df`` through a reliable checkpoint in the shared folder."""
    spark = spark or df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")
    return df.checkpoint(eager=True)

"""Session construction and the shared working folder.

Jobs that write (dumps, topics, checkpoints, tables) put their output under
the folder named by ``spark.checkpoint.dir``.  On a cluster that setting
names shared storage; it is only filled in here when it is unset and Spark
runs in local mode, which is the case for tests and single-machine runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "scriptorium",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or fetch) a session with the settings these jobs are written for.

    UTC session time, adaptive execution with partition coalescing and skew
    joins, Arrow transfer for the Python extraction step with batches capped
    at 256 rows and 64 MiB, RocksDB state for streaming deduplication, and
    no web UI.  Sessions built elsewhere should carry the same Arrow caps
    before extracting large files.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Files travel to the parser in Arrow batches; cap them by rows and by
        # bytes so a run of large documents never builds a huge batch.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared working folder, setting a local one only when allowed.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the master is local, a fresh folder is created and
    registered; on a cluster an unset value is an error, because a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    conf_value = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if conf_value:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_value)
        return conf_value.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage for this cluster")
    local = tempfile.mkdtemp(prefix="scriptorium-")
    spark.conf.set(CHECKPOINT_CONF, local)
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the shared working folder for one run;
    Spark creates it with the first table written there."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"

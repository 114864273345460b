"""Session-level settings: the shared storage folder and broadcast limits."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# A side is broadcast only when its exact row count is known to be at most this.
# Beyond it, joins shuffle (or adaptive execution chooses at runtime).
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_ROWS_CONF = "spark.wardstats.broadcastMaxRows"


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    When the session names none (a local test session), a fresh local folder is
    created and registered as the checkpoint folder; on a cluster that is an
    error, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="wardstats-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def broadcast_max_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_ROWS_CONF, str(DEFAULT_BROADCAST_MAX_ROWS)))

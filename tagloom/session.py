"""Session helpers: recommended settings, output and checkpoint locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; a cluster sets its own sizes on top.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

OUTPUT_DIR_KEY = "spark.tagloom.outputDir"
LOCAL_DRIVER_MEMORY = "8g"


def build_session(master: str | None = "local[*]", app_name: str = "tagloom",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings and the web UI off.

    ``master=None`` leaves the master to the launcher (``spark-submit``). Shuffle
    partitions default to the core count for a local master and to the
    cluster's own setting otherwise; adaptive execution coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    local = bool(master and master.startswith("local"))
    if shuffle_partitions is None and local:
        shuffle_partitions = os.cpu_count() or 8
    if local and "spark.driver.memory" not in (extra or {}):
        # In local mode the driver JVM runs every task; the 1 GiB default starves eight of them.
        builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without one gets a fresh temporary folder; on a
    cluster a machine-local folder would not be shared, so the setting is required.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tagloom-checkpoint-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own under the checkpoint folder and read it back.

    Later readers and lost executors then start from the written table, and values that depend on
    how rows were partitioned stay as they are.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Where jobs publish their tables when the caller names no target.

    Set ``spark.tagloom.outputDir`` to a shared folder on a cluster; otherwise the
    session's warehouse folder is used.
    """
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/tagloom"


def local_path(path: str) -> str:
    """Strip a file: scheme for local file checks."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def splits_skewed_joins(spark: SparkSession) -> bool:
    """Whether adaptive execution will split hot partitions of sort-merge joins by itself."""
    def on(key: str) -> bool:
        return (spark.conf.get(key, "true") or "true").lower() == "true"
    return on("spark.sql.adaptive.enabled") and on("spark.sql.adaptive.skewJoin.enabled")

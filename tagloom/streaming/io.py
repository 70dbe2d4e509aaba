"""Stream sources and per-batch sinks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from ..schemas import ACTION_LOG

BATCH_COL = "batch_no"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# The default store holds every key ever seen in the executors' heaps. This one keeps them on local disks, in
# bounded memory, and doesn't look keys up only to count them.
DISK_STATE = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_log_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The action log arriving as parquet files in ``landing``, oldest file first."""
    reader = spark.readStream.schema(ACTION_LOG)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing)


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame | None:
    """All batch folders under ``root`` with their ``batch_no``; None before the first batch."""
    full = StructType(schema.fields + [StructField(BATCH_COL, IntegerType())])
    try:
        return spark.read.schema(full).parquet(root)
    except AnalysisException:
        return None


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace the folder of one batch."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{BATCH_COL}={batch_id}")


def latest_snapshot(spark: SparkSession, root: str, schema: StructType,
                    before: int | None = None) -> DataFrame | None:
    """The newest batch snapshot under ``root`` (older than ``before`` if given)."""
    df = read_batches(spark, root, schema)
    if df is None:
        return None
    if before is not None:
        df = df.filter(F.col(BATCH_COL) < before)
    last = df.select(F.max(BATCH_COL)).scalar()
    return df.filter(F.col(BATCH_COL) == last).drop(BATCH_COL)


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside this context keep their state on disk, unless the session names a state store."""
    missing = {} if spark.conf.get(STATE_STORE, None) else {
        key: value for key, value in DISK_STATE.items() if spark.conf.get(key, None) is None}
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)


def run_available(query_builder, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Start a query that processes everything available now, then stops; wait for it.

    A query takes its settings when it starts, and a restarted one keeps the state store of its checkpoint.
    """
    writer = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    with disk_state(SparkSession.active()):
        query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query

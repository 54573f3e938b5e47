"""Spark session configuration and helpers for checkpointing, partitioning and concurrency."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_GROUP_ROWS_KEY = "spark.tablewright.maxGroupRows"
CONCURRENT_JOBS_KEY = "spark.tablewright.concurrentJobs"
# Maximum number of partial results merged by a single reducer.
MAX_FAN_IN = 256
# Readers decode up to one row group at a time, so use small row groups for rows with large arrays.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 * 2**20)}

# Settings the jobs rely on at scale. Also applied to externally created sessions, unless already set.
SCALE_SETTINGS = {
    # Interpret naive timestamps as UTC, so that every day has 24 hours.
    "spark.sql.session.timeZone": "UTC",
    # Bound Python worker memory regardless of row size: a task holds one batch plus the data derived from it.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so stages with many columns run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state grows with key cardinality, so keep it on disk in RocksDB and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
SETTINGS = {
    **SCALE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    name: str = "tablewright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library defaults. Sizing and the checkpoint directory come from the cluster."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def prepare_session(spark: SparkSession) -> None:
    """Apply any ``SCALE_SETTINGS`` not already set on the session. All sources call this."""
    for key, value in SCALE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that an operator may send to a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "200000"))


def task_count(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages, which AQE would otherwise coalesce by data size alone."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which must be accessible from every node.

    It may be unset only in local mode, where it falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory for one run's files."""
    return f"{get_checkpoint_dir(spark)}/tablewright/{uuid.uuid4().hex}"


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage to truncate its lineage and survive executor loss."""
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but as Parquet, which is far smaller for arrays and supports column pruning.

    Spark's ContextCleaner does not track these files, so they remain in the checkpoint directory like run outputs.
    """
    path = new_run_dir(df.sparkSession)
    df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(rdd: RDD, durable: bool = False) -> RDD:
    """Lazily persist an RDD of array blocks. If ``durable`` is set, also mark it for checkpointing."""
    rdd.persist(StorageLevel.MEMORY_AND_DISK)
    if durable:
        _ensure_checkpoint_dir(SparkSession.active())
        rdd.checkpoint()
    return rdd


def tree_reduce(partials: RDD, combine: Callable) -> object:
    """Reduce per-partition partial results, choosing the tree depth from the partition count."""
    depth = math.ceil(math.log(partials.getNumPartitions(), MAX_FAN_IN))
    return (
        partials.treeReduce(combine, depth) if depth > 1 else partials.reduce(combine)
    )


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` before expensive per-row work if it has fewer input files than cores.

    Inputs with enough files are already parallel and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    # Count the files in the JVM, because Python would fetch each path separately over Py4J.
    return (
        df.repartition(parallelism, *keys)
        if len(df._jdf.inputFiles()) < parallelism
        else df
    )


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run one Spark action per item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(int(spark.conf.get(CONCURRENT_JOBS_KEY, "8"))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]

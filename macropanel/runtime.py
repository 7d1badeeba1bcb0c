"""Spark session utilities for the jobs: shared storage, size limits and concurrency."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macropanel import files

Item = TypeVar("Item")
Result = TypeVar("Result")

HOT_GROUP_ROWS = "spark.macropanel.hotGroupRows"
TASK_ROWS = "spark.macropanel.taskRows"
BROADCAST_BYTES = "spark.macropanel.broadcastBytes"
CONCURRENT_JOBS = "spark.macropanel.concurrentJobs"

_DEFAULTS = {
    HOT_GROUP_ROWS: 200_000,
    TASK_ROWS: 250_000,
    BROADCAST_BYTES: 64 << 20,
    CONCURRENT_JOBS: 8,
}

# Above this many tasks, tracking shuffle blocks costs more than letting sorts spill to disk.
_MAX_TASKS = 20_000

# Above this partition count threshold, each map task buffers its entire output in memory.
# Buffering only becomes cheaper once reduce tasks exceed this multiple of their target row count.
_UNBUFFERED_WIDTH = "spark.shuffle.sort.bypassMergeThreshold"
_MOST_OVERFILL = 32

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def setting(spark: SparkSession, name: str) -> int:
    """Return a library limit from the session configuration, or its default if unset."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count targeting `TASK_ROWS` rows each, or 0 if Spark's default suffices.

    Spark sizes tasks by compressed bytes, which is a poor predictor of sort memory. At the bypass
    merge threshold, partitions are allowed to grow up to a limit before their count increases.
    """
    default_counts = (
        get_shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism,
    )
    target = math.ceil(row_count / setting(spark, TASK_ROWS))
    if target <= min(default_counts):
        return 0
    bypass_threshold = int(spark.sparkContext.getConf().get(_UNBUFFERED_WIDTH, "200"))
    return min(
        target,
        max(bypass_threshold, *default_counts, math.ceil(target / _MOST_OVERFILL)),
        _MAX_TASKS,
    )


def repartition_by_keys(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Repartition by `keys`. If `num_partitions` is 0, Spark chooses the partition count."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; that gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="macropanel-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/macropanel/{label}-{uuid.uuid4().hex}"
    )


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def repartition_small_scan(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan of a few small files to parallelise expensive per-row work.

    A large input already has enough splits and is returned unchanged, without a shuffle.
    """
    spark = scan_df.sparkSession
    paths = scan_df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < 2 * len(paths) <= cores:
        return scan_df
    total_bytes = sum(files.size(spark, unquote(path)) for path in paths)
    return (
        scan_df.repartition(cores, *keys)
        if total_bytes < cores * _MIN_SPLIT_BYTES
        else scan_df
    )


def coalesce_to_parallelism(scan_df: DataFrame) -> DataFrame:
    """Coalesce a scan to the cluster's parallelism before aggregating it into sketches.

    Every task emits a sketch per group, and one task has to merge them all. Coalescing bounds the
    number of sketches by the cluster size rather than the data size.
    """
    spark = scan_df.sparkSession
    return scan_df.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    serial: bool = False,
) -> list[Result]:
    """Apply `func` to independent items concurrently, so small Spark jobs leave no cores idle."""
    with ThreadPoolExecutor(1 if serial else setting(spark, CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_in_background(
    spark: SparkSession, func: Callable[[], Result]
) -> Future[Result]:
    """Run `func` in a background thread. Any exception is raised by the future's `result()`."""
    pool = ThreadPoolExecutor(1)
    try:
        return pool.submit(inheritable_thread_target(spark)(func))
    finally:
        pool.shutdown(wait=False)

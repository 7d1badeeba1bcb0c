"""Shared infrastructure for streaming jobs: file ingestion, checkpointing and backfills."""

from __future__ import annotations

import json
import math
import posixpath
import re
from abc import ABC, abstractmethod
from bisect import bisect_left
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from macropanel import files, schemas
from macropanel.runtime import configured, new_folder
from macropanel.sinks.warehouse import Warehouse

# These jobs accept arbitrarily late data, so their state never expires. Unless the session
# overrides it, state is kept on disk in RocksDB and only the changelog is uploaded per batch.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

_TRIAL_FILES = 64


class StreamJob(ABC):
    """Reads the `schema` columns of incoming Parquet files and updates tables under `output_dir`.

    After a restart, Spark retries the unfinished micro-batch with the same id, so `handle` must
    be idempotent.
    """

    schema: StructType
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.store = Warehouse(spark, output_dir)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from storage."""

    def start(
        self, path: str, trigger_interval: str | None = None, **options
    ) -> StreamingQuery:
        """Process the files in `path` and stop, or poll at a `trigger_interval` like `"5 minutes"`.

        Each file is read once, regardless of age. `options` are passed to Spark's file source.
        """
        reader = self.spark.readStream.schema(self.schema).options(
            maxFileAge="36500d", **options
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        missing_conf = {
            k: v
            for k, v in _STATE_DEFAULTS.items()
            if self.spark.conf.get(k, None) is None
        }
        with configured(self.spark, missing_conf):
            return (
                self.prepare(reader.parquet(path))
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(self.handle)
                .option("checkpointLocation", f"{self.store.root}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def replay(self, path: str, num_batches: int = 3) -> DataFrame:
        """Backfill from a stored table in `num_batches` micro-batches and return the `result`.

        A trial run processes a few files to fail fast before the bulk is read. A second run resumes
        from its checkpoint. A table with too few files is first copied and split into more files.
        """
        reader = self.spark.read.schema(self.schema)
        table = reader.parquet(path)
        if len(table.inputFiles()) < num_batches:
            path = new_folder(self.spark, "replay")
            num_files = num_batches * max(
                1, self.spark.sparkContext.defaultParallelism // 2
            )
            table.write.option(
                "maxRecordsPerFile", math.ceil(table.count() / num_files)
            ).parquet(path)
            table = reader.parquet(path)
        file_names = sorted(
            unquote(posixpath.basename(file)) for file in table.inputFiles()
        )
        trial_files = file_names[
            : min(math.ceil(len(file_names) / num_batches), _TRIAL_FILES)
        ]
        files_per_batch = math.ceil(
            (len(file_names) - len(trial_files)) / max(1, num_batches - 1)
        )
        self.start(path, pathGlobFilter=_build_glob(trial_files)).awaitTermination()
        self.start(path, maxFilesPerTrigger=max(1, files_per_batch)).awaitTermination()
        return self.result()


class BatchLog:
    """An append-only table partitioned by batch id. A retried batch overwrites its partition.

    `cursor_col` is an integer column that generally increases over time. Each batch records its
    running maximum as a high-water mark, so readers can binary search for the first relevant batch
    without listing older partitions.
    """

    def __init__(
        self, store: Warehouse, name: str, schema: StructType, cursor_col: Column
    ):
        table_schema = schemas.struct(schema, batch_id=schemas.LONG)
        self._table = store.table(name, table_schema, partition_by=("batch_id",))
        self._mark = cursor_col

    def put(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, record its high-water mark and return the rows read back from storage."""
        batch_df = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        self._table.replace_partitions(batch_df, cluster=False)
        stored_df = self._table.only(str(batch_id)).read().drop("batch_id")
        if not files.exists(self._table.spark, self._note(batch_id)):
            prev_max = self._highest_until(batch_id - 1) if batch_id else -math.inf
            scan_df, prev_max = (
                (stored_df, prev_max)
                if prev_max < math.inf
                else (self.read(), -math.inf)
            )
            (scan_max,) = scan_df.agg(F.max(self._mark)).first()
            high_water_mark = prev_max if scan_max is None else max(prev_max, scan_max)
            files.create_text_file(
                self._table.spark, self._note(batch_id), json.dumps([high_water_mark])
            )
        return stored_df

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self._table.read().drop("batch_id")

    def since(self, lower_bound: int | None, before: int) -> DataFrame:
        """Read rows with cursor >= `lower_bound` and batch id < `before`.

        Returns no rows if `lower_bound` is None.
        """
        batch_ids = range(0 if lower_bound is None else before)
        recent_ids = batch_ids[
            bisect_left(batch_ids, lower_bound, key=self._highest_until) :
        ]
        df = self._table.only(*map(str, recent_ids)).read()
        return df.filter(self._mark >= F.lit(lower_bound)).drop("batch_id")

    def _highest_until(self, batch_id: int) -> float:
        """Return a batch's high-water mark, or infinity if its file is missing or truncated."""
        try:
            return json.loads(files.read_text(self._table.spark, self._note(batch_id)))[
                0
            ]
        except (FileNotFoundError, ValueError):
            return math.inf

    def _note(self, batch_id: int) -> str:
        return f"{self._table.path}/_highest/{batch_id}.json"


def _build_glob(file_names: list[str]) -> str:
    """Build a glob pattern that matches exactly these file names."""
    return (
        "{"
        + ",".join(re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name) for name in file_names)
        + "}"
    )

"""File sources and the base view class shared by the streaming jobs.

Readings are republished days late and none may be dropped, so no watermark could ever evict state.
Unbounded state is therefore kept in the stored tables instead of the state store, and each
micro-batch reads and rewrites only the slices it affects.
"""

import math
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridmix.sources.tables import SCHEMAS, read_table, table_path
from gridmix.storage.files import fingerprint, list_files
from gridmix.storage.folder import Folder
from gridmix.storage.table import Table
from gridmix.storage.workspace import checkpoint

REPLAY_BATCH_COUNT = 3
MAX_BYTES_PER_BATCH = 1 << 32


def read_inbox_stream(
    spark: SparkSession,
    source_path: str,
    table: str,
    files_per_batch: int | None = None,
    delivery_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the schema of an input table.

    Each micro-batch has up to ``files_per_batch`` files if that is set. Otherwise it has as many as
    fit in ``delivery_bytes``, and at least one.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", delivery_bytes)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(source_path)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str,
    num_batches: int = REPLAY_BATCH_COUNT,
    delivery_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Replay a stored input table as a stream.

    A small table is read in up to ``num_batches`` micro-batches, and a large one is batched by
    size. A folder of files is read in place. A single file is first split into smaller files under
    ``folder``.
    """
    df = read_table(spark, data_dir, table)
    source_path = table_path(data_dir, table)
    if Folder(spark, source_path).is_file():
        num_files = num_batches * spark.sparkContext.defaultParallelism
        source_version = fingerprint(list_files(spark, source_path))
        source_path = f"{folder}/inbox/{table}"
        _split_into_files(df, source_version, num_files, source_path)
    if Folder(spark, source_path).size() > delivery_bytes:
        return read_inbox_stream(
            spark, source_path, table, delivery_bytes=delivery_bytes
        )
    total_files = len(spark.read.schema(df.schema).parquet(source_path).inputFiles())
    return read_inbox_stream(
        spark, source_path, table, max(math.ceil(total_files / num_batches), 1)
    )


def _split_into_files(
    df: DataFrame, source_version: str, num_files: int, folder: str
) -> None:
    """Copy rows into evenly sized files. For a later source version, append only the new rows."""
    target = Folder(df.sparkSession, folder)
    marker_file = f"_copied-{source_version}"
    if target.has(marker_file):
        return
    if target.names("part-*"):
        existing_df = df.sparkSession.read.schema(df.schema).parquet(folder)
        if not existing_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"the input has lost rows that {folder} has already streamed"
            )
        df = checkpoint(df.exceptAll(existing_df))
    writer = df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files))
    writer.mode("append").parquet(folder)
    target.publish_text(marker_file, "")


class StreamingView(ABC):
    """A materialized view of a stream, backed by tables under one folder.

    On restart, Spark replays the micro-batch that was in progress. Every write carries the batch
    label and is skipped if already committed, which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Update the tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the view."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query with the given trigger options, resuming from its checkpoint."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, f"delivery-{batch_id}")
            )
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()

    def _table(self, name: str, slice_by: Column | None = None) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", slice_by)

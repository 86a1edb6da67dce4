"""List, read and write files as DataFrame rows, including empty files."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.operators.shipping import register_pickle_by_value
from gridmix.storage.folder import Folder

register_pickle_by_value(__name__)


def file_fingerprint() -> Column:
    """Return a ``file`` struct that identifies the source file of a scanned row.

    The size and modification time distinguish a replaced file from the original.
    """
    fields = ("file_path", "file_size", "file_modification_time")
    return F.struct(*[f"_metadata.{name}" for name in fields]).alias("file")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_fingerprint`` of each file in a table without opening the files."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        file_fingerprint()
    )


def fingerprint(df: DataFrame) -> str:
    """Return a short, order-independent hash of a set of distinct rows."""
    return df.agg(F.hex(F.zeroifnull(F.bit_xor(F.xxhash64(*df.columns))))).first()[0]


def _list_empty_files(scan_df: DataFrame) -> list[str]:
    """Return the paths of a scan's empty files from Spark's file index."""
    # ``inputFiles`` gives the same listing, but without the sizes.
    statuses = scan_df._jdf.queryExecution().analyzed().relation().location().allFiles()
    files = scan_df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        statuses
    )
    return [file.getPath().toString() for file in files if file.getLen() == 0]


def read_files(
    spark: SparkSession, folder: str, pattern: str, nested: bool = False
) -> DataFrame:
    """Read the ``path`` and ``content`` of the files in a folder whose names match a glob pattern.

    Spark lists empty files but returns no rows for them, so they are added from its file index.
    """
    df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=nested
    )
    empty_files = spark.createDataFrame(
        pa.table({"path": pa.array(_list_empty_files(df), pa.string())})
    )
    return df.select("path", "content").union(
        empty_files.withColumn("content", F.lit(b""))
    )


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path, for use on executors."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_batches(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = open_file_system(uri)
    for batch in batches:
        for name, content in zip(batch["name"], batch["content"]):
            with file_system.open_output_stream(
                f"{root}/{name.as_py()}", compression=None
            ) as stream:
                stream.write(content.as_buffer())
        yield pa.record_batch({"written": pa.array([len(batch)], pa.int64())})


def write_files(files_df: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to the file ``name`` in a new folder and return the file count.

    Writes are idempotent, so tasks can safely be retried after executor loss.
    """
    target = Folder(files_df.sparkSession, folder)
    target.create_empty()
    counts = files_df.select("name", F.col("content").cast("binary")).mapInArrow(
        partial(_write_batches, uri=target.uri), "written bigint"
    )
    return counts.agg(F.sum("written")).first()[0] or 0

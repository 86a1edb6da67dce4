"""Export and ingestion of the generation feed as a directory of ``<response_id>.json`` files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.operators.joins import filter_new_rows
from gridmix.sources.feed import (
    decode_feed,
    select_feed_readings,
    refused_responses,
    with_typed_times,
)
from gridmix.sources.verdicts import HTTP_OK, was_downloaded
from gridmix.storage.files import read_files, write_files
from gridmix.storage.table import Table
from gridmix.storage.workspace import cached


def export_feed_files(responses: DataFrame, folder: str) -> int:
    """Write each downloaded response body to a file in a new directory and return the file count."""
    downloaded = responses.filter(was_downloaded() & F.col("body").isNotNull())
    file_name = F.format_string("%d.json", "response_id")
    return write_files(
        downloaded.select(file_name.alias("name"), F.col("body").alias("content")),
        folder,
    )


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of feed files as rows of ``file_name``, ``response_id`` and ``body``."""
    files = read_files(spark, folder, "*.json")
    file_name = F.substring_index("path", "/", -1)
    return files.select(
        file_name.alias("file_name"),
        F.regexp_extract(file_name, r"\A(-?\d+)\.json\z", 1)
        .try_cast("bigint")
        .alias("response_id"),
        F.col("content").cast("string").alias("body"),
    )


class FeedArchive:
    """An archive of typed readings partitioned by settlement date, plus a table of rejected files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.readings = Table(
            spark, f"{folder}/readings", partition_by=["settlement_date"]
        )
        self.refused_files = Table(spark, f"{folder}/refused_files")

    def load(self, files: DataFrame) -> None:
        """Append readings from files not yet loaded. Rejected files can be fixed and loaded later."""
        if self.readings.exists():
            files = filter_new_rows(files, self.readings.read(), "response_id")
        # Treat a file with no id as a failed download, since its readings could not be traced to it.
        has_response_id = F.col("response_id").isNotNull()
        verdict = (
            F.when(has_response_id, F.col("verdict"))
            .otherwise("bad_name")
            .alias("verdict")
        )
        responses = files.withColumn("http_status", F.when(has_response_id, HTTP_OK))
        with cached(decode_feed(responses)) as decoded:
            rejected = refused_responses(decoded).select(
                "file_name", "response_id", verdict, "body"
            )
            self.refused_files.append_new(rejected, ["file_name", "verdict"])
            self.readings.append(
                with_typed_times(select_feed_readings(decoded).drop("item_index"))
            )

"""Read the planning register's published XLSX workbooks and decode them in parallel."""

import re
from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gridmix.functions.times import parse_date
from gridmix.sources import xlsx
from gridmix.sources.tables import (
    REGISTER_COLUMNS,
    REGISTER_FIELDS,
    REGISTER_HEADERS,
    read_payloads,
)
from gridmix.sources.verdicts import HTTP_OK, refused, was_downloaded
from gridmix.storage.files import read_files
from gridmix.storage.folder import Folder
from gridmix.storage.report import RejectionReport
from gridmix.storage.workspace import stored

REGISTER_SHEET = "REPD"
WORKBOOK_COLUMNS = ("workbook_id", "source_file", "extract_date")

# Excel serial dates for 0001-01-01, 1970-01-01 and 9999-12-31.
_FIRST_SERIAL = -693593
_EPOCH_SERIAL = 25569
_LAST_SERIAL = 2958465
_DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)\z"


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.xlsx`` files in a folder as a table of workbooks.

    ``source_file`` is the relative path and ``workbook_id`` is its hash. The extract date is the
    first date in that path, as in ``2025-01-31/north.xlsx``.
    """
    files = read_files(spark, folder, "*.xlsx", nested=True)
    root = unquote(urlsplit(Folder(spark, folder).uri).path).rstrip("/")
    relative_path_pattern = rf"\A[^/]*(?://[^/]*)?{re.escape(root)}/(.*)"
    source_file = F.regexp_extract("path", relative_path_pattern, 1)
    return files.select(
        F.xxhash64(source_file).alias("workbook_id"),
        source_file.alias("source_file"),
        parse_date(F.regexp_substr(source_file, F.lit(r"\d{4}-\d\d-\d\d"))).alias(
            "extract_date"
        ),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("content").alias("body"),
    )


def read_workbooks(
    spark: SparkSession, data_dir: str, inbox: str | None = None
) -> DataFrame:
    """Read workbooks from the ``inbox`` folder if given, otherwise from the input table."""
    if inbox is not None:
        return read_workbook_folder(spark, inbox)
    return read_payloads(spark, data_dir, "register_workbooks")


def filter_latest_extract(df: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Filter to the latest extract in ``workbooks``, since sites are repeated across extracts."""
    latest_date = workbooks.agg(F.max("extract_date")).first()[0]
    return df.where(F.col("extract_date").eqNullSafe(latest_date))


def _cast_cell(position: int, data_type: str) -> Column:
    text = F.col("texts")[position]
    is_number = F.col("is_number")[position]
    numeric_text = F.when(is_number | text.rlike(_DECIMAL_PATTERN), text)
    if data_type == "string":
        return text
    if data_type == "double":
        return numeric_text.try_cast("double")
    if data_type == "date":
        serial = F.floor(text.try_cast("double"))
        is_valid_date = is_number & serial.between(_FIRST_SERIAL, _LAST_SERIAL)
        return F.when(
            is_valid_date, F.date_from_unix_date((serial - _EPOCH_SERIAL).cast("int"))
        )
    decimal_value = numeric_text.try_cast("decimal(38, 18)")
    return F.when(
        decimal_value == F.floor(decimal_value), decimal_value.try_cast(data_type)
    )


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """Decode each workbook into one ``verdict`` row plus one row per record.

    Cells that cannot be cast to their column's type become null. Split the result with
    ``select_workbook_verdicts`` and ``register_records``.
    """
    passthrough = workbooks.select(*WORKBOOK_COLUMNS, "http_status")
    body = F.when(was_downloaded(), F.col("body")).alias("body")
    decoded = workbooks.select(*passthrough.columns, body).mapInArrow(
        partial(xlsx.decode_batches, sheet=REGISTER_SHEET, headers=REGISTER_HEADERS),
        StructType([*passthrough.schema, *from_arrow_schema(xlsx.DECODED_SCHEMA)]),
    )
    verdict = F.when(was_downloaded(), F.col("verdict")).otherwise("bad_status")
    typed_columns = {
        name: _cast_cell(position, data_type)
        for position, (_, name, data_type) in enumerate(REGISTER_FIELDS)
    }
    return decoded.withColumns({"verdict": verdict} | typed_columns).drop(
        "texts", "is_number"
    )


def select_workbook_verdicts(decoded: DataFrame) -> DataFrame:
    """Return one verdict row per workbook, with its first missing header or its record count.

    The verdict is ``ok``, or the first of ``bad_status``, ``unreadable``, ``no_sheet`` and
    ``missing_column`` that applies.
    """
    return decoded.where(F.col("sheet_row").isNull()).select(
        *WORKBOOK_COLUMNS, "http_status", "verdict", "missing_header", "record_count"
    )


def refused_workbooks(decoded: DataFrame) -> DataFrame:
    """Return the rejected workbooks with their missing sheet or header, if any."""
    missing_sheet = F.when(F.col("verdict") == "no_sheet", REGISTER_SHEET)
    rejected = refused(select_workbook_verdicts(decoded))
    return rejected.drop("record_count").withColumn("missing_sheet", missing_sheet)


def register_records(decoded: DataFrame) -> DataFrame:
    """Return the records of accepted workbooks, each with its source workbook and sheet row."""
    records = decoded.where(F.col("sheet_row").isNotNull())
    return records.select(*WORKBOOK_COLUMNS, "sheet_row", *REGISTER_COLUMNS)


def materialise_workbooks(workbooks: DataFrame, report: RejectionReport) -> DataFrame:
    """Decode the workbooks once, materialise the result and report rejected workbooks."""
    decoded = stored(
        decode_workbooks(workbooks), "decoded-workbooks", split_by=["verdict"]
    )
    report.refuse("refused_workbooks", refused_workbooks(decoded))
    return decoded


def read_records(workbooks: DataFrame, report: RejectionReport) -> DataFrame:
    """Return the typed records of valid workbooks and report rejected workbooks."""
    return register_records(materialise_workbooks(workbooks, report))

"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in one folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.operators.columns import require_columns

# Register columns to keep, as (published workbook header, column name, data type).
REGISTER_FIELDS = (
    ("Ref ID", "ref_id", "bigint"),
    ("Operator (or Applicant)", "operator", "string"),
    ("Site Name", "site_name", "string"),
    ("Technology Type", "technology_type", "string"),
    ("Storage Type", "storage_type", "string"),
    ("Installed Capacity (MWelec)", "installed_capacity_mw", "double"),
    ("Turbine Capacity (MW)", "turbine_capacity_mw", "double"),
    ("No. of Turbines", "number_of_turbines", "int"),
    ("Height of Turbines (m)", "turbine_height_m", "double"),
    ("Development Status", "development_status", "string"),
    ("County", "county", "string"),
    ("Region", "region", "string"),
    ("Country", "country", "string"),
    ("Post Code", "post_code", "string"),
    ("X-coordinate", "x_coordinate", "double"),
    ("Y-coordinate", "y_coordinate", "double"),
    ("Operational", "date_operational", "date"),
)
REGISTER_HEADERS = tuple(header for header, _, _ in REGISTER_FIELDS)
REGISTER_COLUMNS = tuple(name for _, name, _ in REGISTER_FIELDS)

_RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for _, name, data_type in REGISTER_FIELDS
)
_WEATHER_RESPONSE_SCHEMA = (
    "response_id bigint, point_id bigint, latitude double, longitude double, "
    "fetched_at timestamp, http_status int, body string"
)

SCHEMAS = {
    "fuel_readings": (
        "publish_time string, start_time string, settlement_date string, settlement_period int, "
        "fuel_type string, generation bigint"
    ),
    "fuel_types": "fuel_type string, fuel_group string, fuel_name string",
    "feed_responses": (
        "response_id bigint, publish_from timestamp, publish_to timestamp, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "site_register": _RECORD_SCHEMA,
    "register_changes": f"{_RECORD_SCHEMA}, extract_date date",
    "register_workbooks": (
        "workbook_id bigint, source_file string, extract_date date, http_status int, body binary"
    ),
    "weather_points": "point_id bigint, latitude double, longitude double",
    "weather_responses": _WEATHER_RESPONSE_SCHEMA,
    "forecast_responses": _WEATHER_RESPONSE_SCHEMA,
    "download_requests": (
        "request_id bigint, request_kind string, point_id bigint, start_text string, "
        "end_text string, hours_in_future int"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the fuel readings and the fuel type lookup table."""
    return read_table(spark, data_dir, "fuel_readings"), read_table(
        spark, data_dir, "fuel_types"
    )


def rename_published_headers(sheet: DataFrame) -> DataFrame:
    """Select the required register columns and map their published headers to internal names."""
    require_columns(sheet, REGISTER_HEADERS, "the register")
    return sheet.select(
        *[F.col(f"`{header}`").alias(name) for header, name, _ in REGISTER_FIELDS]
    )


def read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the register with an inferred schema, renaming published headers if present.

    The schema drifts between editions, and a declared schema would fill missing columns with nulls.
    """
    register = spark.read.parquet(table_path(data_dir, "site_register"))
    return (
        rename_published_headers(register)
        if REGISTER_HEADERS[0] in register.columns
        else register
    )


def read_payloads(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw payloads with enough partitions to decode them in parallel."""
    return ensure_min_partitions(read_table(spark, data_dir, name))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition by the first column if there are too few partitions to keep every core busy.

    Decoding a body costs far more than shuffling it. Inputs with enough partitions are unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= 2 * parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])

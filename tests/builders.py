"""Builders for small test input tables. All values are synthetic."""

import io
import json
import uuid
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from gridmix.sources.tables import REGISTER_COLUMNS, REGISTER_HEADERS, SCHEMAS
from gridmix.sources.weather import FORECAST_METRICS


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def naive_utc_datetime(text: str) -> datetime:
    """Parse a timestamp as a naive UTC datetime, matching the output of ``compare.rows``."""
    return datetime.fromisoformat(text)


def format_feed_timestamp(timestamp: datetime) -> str:
    return timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")


def _to_arrow_table(schema: str, rows: list) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    if schema in ("site_register", "register_changes"):
        arrow_schema = arrow_schema.append(pa.field("case_notes", pa.string()))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples. ``schema`` is an input table name or DDL string."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_table_file(
    data_dir: Path | str, table_name: str, rows: list, file_stem: str = ""
) -> None:
    """Add a Parquet file to a table directory, or overwrite the file named by ``file_stem``."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{file_stem or uuid.uuid4().hex}.parquet"
    )


def make_snapshot(
    start: str, published: str | None = None, **generation: int | None
) -> list[dict]:
    """Build one snapshot's readings. Publish time defaults to five minutes after ``start``."""
    publish_time = (
        utc_datetime(published)
        if published
        else utc_datetime(start) + timedelta(minutes=5)
    )
    key = {
        "publish_time": format_feed_timestamp(publish_time),
        "start_time": format_feed_timestamp(utc_datetime(start)),
        "settlement_date": start[:10],
        "settlement_period": 1,
    }
    return [
        key | {"fuel_type": code, "generation": mw} for code, mw in generation.items()
    ]


def make_feed_body(readings: list[dict]) -> str:
    def to_camel(name: str) -> str:
        first, *rest = name.split("_")
        return first + "".join(map(str.title, rest))

    return json.dumps(
        [{to_camel(name): value for name, value in row.items()} for row in readings]
    )


def make_feed_response(response_id: int, body: str | None, **overrides) -> dict:
    start = utc_datetime("2025-01-01") + timedelta(hours=response_id)
    return {
        "response_id": response_id,
        "publish_from": start,
        "publish_to": start + timedelta(seconds=3599),
        "fetched_at": utc_datetime("2025-02-01"),
        "http_status": 200,
        "body": body,
    } | overrides


def make_site(ref_id: int | None, **overrides) -> dict:
    return {
        "ref_id": ref_id,
        "site_name": f"Site {ref_id}",
        "technology_type": "Wind Onshore",
        "development_status": "Operational",
        "installed_capacity_mw": 10.0,
        "x_coordinate": 400000.0,
        "y_coordinate": 300000.0,
        "date_operational": date(2023, 1, 10),
    } | overrides


def hour(time: str | datetime, speed: float | None = 5.0, **overrides) -> dict:
    """Build one hourly entry for a weather payload, with all metrics set unless overridden."""
    timestamp = utc_datetime(time) if isinstance(time, str) else time
    values = {metric: {"sg": 1.0} for metric in FORECAST_METRICS} | {
        "windSpeed": {"sg": speed}
    }
    return {"time": timestamp.isoformat()} | values | overrides


def make_weather_response(
    response_id: int, hours: list | None = None, **overrides
) -> dict:
    return {
        "response_id": response_id,
        "point_id": 1,
        "latitude": 56.0,
        "longitude": -3.5,
        "fetched_at": utc_datetime("2025-01-01"),
        "http_status": 200,
        "body": json.dumps({"hours": hours}),
    } | overrides


class RawCell(str):
    """Raw XML following a cell's address, for cells that ``make_workbook`` cannot generate."""


def make_sheet_rows(*records: dict) -> list[list]:
    """Build a header row and one row per record, with dates as Excel serial numbers."""

    def to_cell_value(value: object) -> object:
        return (value - date(1899, 12, 30)).days if isinstance(value, date) else value

    rows = [
        [to_cell_value(record.get(name)) for name in REGISTER_COLUMNS]
        for record in records
    ]
    return [list(REGISTER_HEADERS), *rows]


def make_workbook(
    rows: list[list], sheet: str = "REPD", use_shared_strings: bool = True
) -> bytes:
    """Build an XLSX file with a cover sheet followed by the data sheet. None cells are omitted."""
    shared_strings: list[str] = []

    def render_cell(col_index: int, row_num: int, value: object) -> str:
        address = f"{'A' * (col_index // 26)}{chr(ord('A') + col_index % 26)}{row_num}"
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not use_shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows_xml = "".join(
        f'<row r="{row_num}">{"".join(render_cell(i, row_num, value) for i, value in enumerate(row))}</row>'
        for row_num, row in enumerate(rows, start=1)
    )
    base = "http://schemas.openxmlformats.org"
    main_ns = f"{base}/spreadsheetml/2006/main"
    rel_ns = f"{base}/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{main_ns}" xmlns:r="{rel_ns}"><sheets><sheet name="Cover" r:id="a"/>'
            f'<sheet name="{sheet}" r:id="b"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships xmlns="{base}/package/2006/relationships">'
            f'<Relationship Id="a" Type="{rel_ns}/worksheet" Target="worksheets/sheet2.xml"/>'
            f'<Relationship Id="b" Type="{rel_ns}/worksheet" Target="/xl/worksheets/sheet1.xml"/>'
            f'<Relationship Id="c" Type="{rel_ns}/sharedStrings" Target="sharedStrings.xml"/>'
            "</Relationships>"
        ),
        "xl/worksheets/sheet1.xml": (
            f'<worksheet xmlns="{main_ns}"><sheetData>{rows_xml}</sheetData></worksheet>'
        ),
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{main_ns}"><sheetData/></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main_ns}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_workbook_row(workbook_id: int, body: bytes | None, **overrides) -> dict:
    return {
        "workbook_id": workbook_id,
        "source_file": f"office-{workbook_id}.xlsx",
        "extract_date": date(2025, 1, 31),
        "http_status": 200,
        "body": body,
    } | overrides

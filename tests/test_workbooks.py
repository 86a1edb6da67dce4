"""Test register workbook ingestion. The corrupt files are synthetic test data."""

import io
import random
import zipfile
from collections import Counter
from datetime import date, timedelta
from xml.etree import ElementTree

import pytest

from gridmix.sites.jobs import register_extract_changes, wind_sites_from_workbooks
from gridmix.sources import jobs
from gridmix.sources.tables import REGISTER_COLUMNS, REGISTER_FIELDS, read_table
from gridmix.storage.report import RejectedInputError, RejectionReport
from tests.builders import make_sheet_rows, make_site, make_workbook
from tests.compare import assert_rows_equal, rows


def test_empty_workbook_file_is_rejected(spark, tmp_path):
    (tmp_path / "100% east+west.xlsx").write_bytes(b"")
    (tmp_path / "100% north.xlsx").write_bytes(
        make_workbook(make_sheet_rows(make_site(7)))
    )
    report = RejectionReport(strict=True)
    with pytest.raises(RejectedInputError):
        jobs.register_workbook_scan(spark, "", inbox=str(tmp_path), report=report)
    rejected_rows = rows(report["refused_workbooks"], "source_file", "verdict")
    assert rejected_rows == [("100% east+west.xlsx", "unreadable")]


@pytest.mark.parametrize("spelling", ["{}", "file://{}/", "{}/../in box"])
def test_inbox_scan_derives_source_file_and_extract_date_from_path(
    spark, tmp_path, spelling
):
    inbox = tmp_path / "in box"
    for name in ("2025-01-31/north office.xlsx", "loose.xlsx"):
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_bytes(make_workbook(make_sheet_rows(make_site(7))))
    result_df = jobs.register_workbook_scan(spark, "", inbox=spelling.format(inbox))
    assert rows(result_df, "source_file", "extract_date", "ref_id") == [
        ("2025-01-31/north office.xlsx", date(2025, 1, 31), 7),
        ("loose.xlsx", None, 7),
    ]


def read_reference_records(body: bytes) -> list[tuple]:
    """Parse records with a minimal reference reader that assumes the stored workbooks' layout."""
    with zipfile.ZipFile(io.BytesIO(body)) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    shared_strings = [
        "".join(item.itertext()) for item in parts.get("xl/sharedStrings.xml", [])
    ]
    sheet_id = parts["xl/workbook.xml"].find(".//{*}sheet[@name='REPD']").get("sheetId")
    headers, records = {}, {}
    for cell in parts[f"xl/worksheets/sheet{sheet_id}.xml"].iterfind(".//{*}c"):
        column, row, text = (
            cell.get("r")[0],
            int(cell.get("r")[1:]),
            "".join(cell.itertext()),
        )
        text = shared_strings[int(text)] if cell.get("t") == "s" else text
        if row == 1:
            headers[column] = text
        elif text and headers[column] != "Case Notes":
            records.setdefault(row, {})[headers[column]] = text

    def parse_cell(text: str | None, data_type: str) -> object:
        if text is None or data_type == "string":
            return text
        if not text.replace(".", "", 1).isdigit():
            return None
        return (
            date(1899, 12, 30) + timedelta(int(text))
            if data_type == "date"
            else float(text)
        )

    return [
        (
            row,
            *[
                parse_cell(cells.get(header), data_type)
                for header, _, data_type in REGISTER_FIELDS
            ],
        )
        for row, cells in records.items()
    ]


def test_workbook_scan_matches_reference_reader(spark, large_data):
    validation_df = jobs.register_workbook_validation(spark, large_data)
    record_counts = Counter(
        dict(
            rows(validation_df.filter("verdict = 'ok'"), "workbook_id", "record_count")
        )
    )
    workbooks = rows(
        read_table(spark, large_data, "register_workbooks"), "workbook_id", "body"
    )
    expected = [
        (workbook_id, *row)
        for workbook_id, body in workbooks
        if workbook_id in record_counts
        for row in read_reference_records(body)
    ]
    result_df = jobs.register_workbook_scan(spark, large_data)
    assert_rows_equal(
        rows(result_df, "workbook_id", "sheet_row", *REGISTER_COLUMNS), expected
    )
    assert Counter(row[0] for row in expected) == record_counts and len(
        record_counts
    ) > 0.9 * len(workbooks)

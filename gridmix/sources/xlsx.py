"""Extract columns from XLSX files by header name, inside Spark tasks.

Cell values are returned as text, with a flag for numeric cells. Type casting is left to Spark.
"""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa

from gridmix.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

HEADER_ROW = 1
DECODED_SCHEMA = pa.schema(
    [
        ("verdict", pa.string()),
        ("missing_header", pa.string()),
        ("record_count", pa.int64()),
        ("sheet_row", pa.int32()),
        ("texts", pa.list_(pa.string())),
        ("is_number", pa.list_(pa.bool_())),
    ]
)

# Exceptions that reading a corrupt ZIP archive or XML document can raise.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_ROWS_PER_BATCH = 10_000
_MAX_SHEET_ROWS = 2**20

Cells = dict[int, tuple[str, bool]]


def _namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _join_text_runs(element: ElementTree.Element) -> str:
    namespace = _namespace(element)
    runs = [element, *element.findall(namespace + "r")]
    return "".join(run.findtext(namespace + "t", "") for run in runs)


def _elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    tag_suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix) or element.tag == tag:
                yield element
                element.clear()


def _locate_sheet(archive: zipfile.ZipFile, sheet: str) -> tuple[str | None, list[str]]:
    """Return the sheet's archive path (None if missing) and the workbook's shared strings."""
    parts_by_id, shared_strings = {}, []
    for rel in _elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        parts_by_id[rel.attrib["Id"]] = part
        if (
            rel.get("Type", "").endswith("/sharedStrings")
            and part in archive.namelist()
        ):
            shared_strings = [
                _join_text_runs(item) for item in _elements(archive, part, "si")
            ]
    for entry in _elements(archive, "xl/workbook.xml", "sheet"):
        if entry.get("name") == sheet:
            attributes = {key.rpartition("}")[2]: value for key, value in entry.items()}
            return parts_by_id[attributes["id"]], shared_strings
    return None, shared_strings


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple[int, Cells]]:
    """Yield each row's number and non-empty cells.

    A row or cell without an explicit reference is placed directly after the previous one.
    """
    row_number = 0
    for row in _elements(archive, part, "row"):
        row_number = int(row.get("r", row_number + 1))
        if not HEADER_ROW <= row_number <= _MAX_SHEET_ROWS:
            raise ValueError(f"a sheet cannot have a row {row_number}")
        namespace, column, cells = _namespace(row), 0, {}
        for cell in row:
            column = _column_number(cell.get("r", "")) or column + 1
            cell_type = cell.get("t", "n")
            text = cell.findtext(namespace + "v")
            if cell_type == "inlineStr":
                text = "".join(map(_join_text_runs, cell.findall(namespace + "is")))
            elif cell_type == "s" and text:
                text = shared_strings[int(text)]
            elif cell_type == "b" and text:
                text = "TRUE" if text == "1" else "FALSE"
            if text:
                cells[column] = (text, cell_type == "n")
        yield row_number, cells


def _decode_workbook(
    body: bytes | None, sheet: str, headers: Sequence[str]
) -> list[dict]:
    """Decode a workbook into a verdict row followed by one row per record."""
    try:
        with zipfile.ZipFile(io.BytesIO(body or b"")) as archive:
            part, shared_strings = _locate_sheet(archive, sheet)
            if part is None:
                return [{"verdict": "no_sheet"}]
            rows = dict(_rows(archive, part, shared_strings))
    except _CORRUPT_FILE_ERRORS:
        return [{"verdict": "unreadable"}]

    reversed_header_cells = sorted(rows.pop(HEADER_ROW, {}).items(), reverse=True)
    column_by_header = {text: column for column, (text, _) in reversed_header_cells}
    for header in headers:
        if header not in column_by_header:
            return [{"verdict": "missing_column", "missing_header": header}]
    records = []
    for row_number, cells in rows.items():
        texts, is_number = zip(
            *[cells.get(column_by_header[name], (None, False)) for name in headers]
        )
        if any(texts):
            records.append(
                {"sheet_row": row_number, "texts": texts, "is_number": is_number}
            )
    return [{"verdict": "ok", "record_count": len(records)}, *records]


def decode_batches(
    batches: Iterator[pa.RecordBatch], sheet: str, headers: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Replace ``body`` with the ``DECODED_SCHEMA`` columns, repeating other columns on each row."""
    for batch in batches:
        passthrough = batch.drop_columns("body")
        source_indices = []
        buffered_rows = []
        for index, body in enumerate(batch["body"]):
            decoded = _decode_workbook(body.as_py(), sheet, headers)
            buffered_rows += decoded
            source_indices += [index] * len(decoded)
            if len(buffered_rows) >= _ROWS_PER_BATCH or index == len(batch) - 1:
                decoded_batch = pa.RecordBatch.from_pylist(
                    buffered_rows, DECODED_SCHEMA
                )
                yield pa.RecordBatch.from_arrays(
                    passthrough.take(source_indices).columns + decoded_batch.columns,
                    passthrough.schema.names + DECODED_SCHEMA.names,
                )
                source_indices, buffered_rows = [], []

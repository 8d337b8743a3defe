"""Reading a folder of Excel workbooks (``.xlsx``) into typed rows, in parallel.

Spark has no Excel source, so the workbooks are listed and loaded with the
``binaryFile`` source and decoded on the executors with ``mapInPandas``: each file is
opened as a zip archive and its sheet streamed with an incremental XML parser. A workbook
cannot be split, so parallelism is per file; many files spread over many tasks.

Supported cell kinds: shared strings, inline strings, formula results (the cached
value), booleans, numbers, date serials (for date and timestamp columns) and empty or
missing cells. Columns are bound by header name
(row 1) or, with ``by_position=True``, by position, in which case the sheet ends at the
last row whose first cell is non-empty. Cells that hold nothing, or empty text, are NULL.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
# Day zero of spreadsheet date serials (serial 1 is 1900-01-01 in the 1900 date system,
# counting the non-existent 1900-02-29, so later serials line up with this origin).
_SERIAL_ORIGIN = dt.datetime(1899, 12, 30)

FIELD_UNITS_SHEET_SCHEMA = T.StructType([
    T.StructField("serial_number", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("customer", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("deployed_date", T.StringType()),
    T.StructField("unit_price_usd", T.DecimalType(12, 2)),
])


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text_of(element) -> str:
    """Text of an element's plain or rich-text runs, without phonetic guides."""
    runs = [child for child in element if child.tag in (f"{_MAIN}t", f"{_MAIN}r")]
    return "".join(t.text or "" for run in runs for t in run.iter(f"{_MAIN}t"))


def _sheet_path(archive: zipfile.ZipFile, sheet: str) -> str | None:
    book = ET.fromstring(archive.read("xl/workbook.xml"))
    rel_id = None
    for s in book.iter(f"{_MAIN}sheet"):
        if s.get("name") == sheet:
            rel_id = s.get(f"{_REL}id")
    if rel_id is None:
        return None
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iter(f"{_PKG_REL}Relationship"):
        if r.get("Id") == rel_id:
            target = r.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    return None


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    out = []
    for _, elem in ET.iterparse(io.BytesIO(archive.read("xl/sharedStrings.xml"))):
        if elem.tag == f"{_MAIN}si":
            out.append(_text_of(elem))
            elem.clear()
    return out


def _cell_value(cell, shared: list[str]):
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return _text_of(node) if node is not None else None
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return v.text.strip() in ("1", "true")
    if kind in ("str", "e"):
        return v.text
    return ("number", v.text)


def iter_sheet_rows(content: bytes, sheet: str) -> Iterator[list]:
    """Rows of ``sheet`` as lists of raw cell values (gaps filled with None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        path = _sheet_path(archive, sheet)
        if path is None:
            return
        shared = _shared_strings(archive)
        with archive.open(path) as fh:
            for _, elem in ET.iterparse(fh):
                if elem.tag != f"{_MAIN}row":
                    continue
                values: dict[int, object] = {}
                for cell in elem.iter(f"{_MAIN}c"):
                    ref = cell.get("r")
                    col = _column_index(_CELL_REF.match(ref).group(1)) if ref else len(values)
                    values[col] = _cell_value(cell, shared)
                width = max(values) + 1 if values else 0
                yield [values.get(i) for i in range(width)]
                elem.clear()


def _serial_to_datetime(text: str) -> dt.datetime:
    return _SERIAL_ORIGIN + dt.timedelta(days=float(text))


def _convert(value, dtype: T.DataType):
    """A raw cell value as a Python value of ``dtype``; empty text is NULL.

    Date and timestamp columns accept date serials (numbers) and ISO text.
    """
    if value is None:
        return None
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        if isinstance(value, tuple):
            moment = _serial_to_datetime(value[1])
        elif isinstance(value, str) and value.strip():
            moment = dt.datetime.fromisoformat(value.strip())
        else:
            return None
        return moment.date() if isinstance(dtype, T.DateType) else moment
    if isinstance(value, tuple):
        text = value[1]
        if isinstance(dtype, T.StringType):
            number = float(text)
            return str(int(number)) if number.is_integer() else text
        if isinstance(dtype, T.DecimalType):
            return Decimal(text).quantize(Decimal(1).scaleb(-dtype.scale))
        if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
            return int(Decimal(text))
        if isinstance(dtype, T.BooleanType):
            return float(text) != 0
        return float(text)
    if isinstance(value, bool):
        return str(value).upper() if isinstance(dtype, T.StringType) else value
    if value == "":
        return None
    if isinstance(dtype, T.DecimalType):
        return Decimal(value).quantize(Decimal(1).scaleb(-dtype.scale))
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return int(value)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(value)
    return value


def decode_workbook(content: bytes, sheet: str, schema: T.StructType, by_position: bool = False,
                    null_values: tuple[str, ...] = ()) -> list[tuple]:
    """Typed rows of one workbook's ``sheet`` (header in row 1); ``null_values`` are NULL texts."""
    rows = iter_sheet_rows(content, sheet)
    header = next(rows, None)
    if header is None:
        return []
    if by_position:
        positions = list(range(len(schema.fields)))
    else:
        names = {str(h).strip(): i for i, h in enumerate(header) if isinstance(h, str)}
        positions = [names.get(f.name) for f in schema.fields]
    out = []
    for raw in rows:
        if by_position and (not raw or raw[0] in (None, "")):
            break
        out.append(tuple(
            _convert(raw[p] if p is not None and p < len(raw) and raw[p] not in null_values else None, f.dataType)
            for p, f in zip(positions, schema.fields)
        ))
    return out


def read_workbooks(
    spark: SparkSession,
    path: str,
    sheet: str = "Units",
    schema: T.StructType = FIELD_UNITS_SHEET_SCHEMA,
    by_position: bool = False,
    path_column: str = "source_file",
    null_values: tuple[str, ...] = (),
) -> DataFrame:
    """Read sheet ``sheet`` of every ``.xlsx`` under ``path`` into rows of ``schema``.

    Adds ``path_column`` with the workbook's path. Cells with one of the texts in
    ``null_values`` (``NA``, say) are NULL like empty ones. Files decode in parallel on the
    executors; only file contents travel, and each task holds one workbook at a time.
    """
    import fleetlens
    from fleetlens.session import ship_package

    ship_package(spark, fleetlens)
    out_schema = T.StructType(list(schema.fields) + [T.StructField(path_column, T.StringType())])
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [f.name for f in out_schema.fields]
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                rows = decode_workbook(bytes(content), sheet, schema, by_position, null_values)
                if rows:
                    frame = pd.DataFrame([r + (file_path,) for r in rows], columns=columns, dtype=object)
                    yield frame

    return files.mapInPandas(decode, out_schema)

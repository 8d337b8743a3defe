"""Sources and sinks: CSV round trip, workbook decoding, SQL over tables, inserts."""

import datetime as dt
import io
import os
import zipfile
from decimal import Decimal as D

import pytest
from pyspark.sql import types as T

import samples as S
from fleetlens.operators.defaults import insert_rows
from fleetlens.plans import fleet
from fleetlens.sources import query_tables, read_csv, read_table, replace_table, write_csv
from fleetlens.sources.tables import current_version
from fleetlens.sources.workbooks import decode_workbook, read_workbooks


def test_csv_round_trip_keeps_spaces_and_reads_empty_as_null(spark, out_dir):
    rows = [(" SN-1\t", "pad, large", 3, "2024-01-05", D("1.50")),
            ("", 'say "hi"', None, None, None),
            (None, "  two  spaces  ", 1, "", D("0.00"))]
    schema = "serial_number string, item_name string, quantity bigint, order_date string, unit_price decimal(10,2)"
    df = spark.createDataFrame(rows, schema)
    version = write_csv(df, f"{out_dir}/export", single_file=False)
    back = sorted((tuple(r) for r in read_csv(spark, version).collect()), key=str)
    expected = sorted([(" SN-1\t", "pad, large", 3, "2024-01-05", D("1.50")),
                       (None, 'say "hi"', None, None, None),
                       (None, "  two  spaces  ", 1, None, D("0.00"))], key=str)
    assert back == expected


def _sheet_xml(rows):
    body = "".join(f'<row r="{i}">{cells}</row>' for i, cells in enumerate(rows, start=1))
    return ('<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            f"<sheetData>{body}</sheetData></worksheet>")


def _workbook(sheet_rows, shared=None, sheet="Units"):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   f'<sheets><sheet name="Other" r:id="rId9"/><sheet name="{sheet}" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId9" Target="worksheets/sheet9.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", _sheet_xml(sheet_rows))
        z.writestr("xl/worksheets/sheet9.xml", _sheet_xml(['<c r="A1" t="inlineStr"><is><t>x</t></is></c>']))
        if shared is not None:
            sst = "".join(f"<si>{s}</si>" for s in shared)
            z.writestr("xl/sharedStrings.xml",
                       f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{sst}</sst>')
    return buf.getvalue()


SCHEMA = T.StructType([T.StructField("serial_number", T.StringType()), T.StructField("qty", T.LongType()),
                       T.StructField("price", T.DecimalType(12, 2)), T.StructField("ok", T.BooleanType())])


def test_decode_binds_by_header_and_handles_cell_kinds():
    # Made-up sheet: header in shuffled order, shared and rich-text strings, a formula
    # with its cached value, a boolean, a gap and an empty row.
    content = _workbook([
        '<c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c>',
        '<c r="A2"><v>350000.5</v></c><c r="B2" t="s"><v>4</v></c><c r="C2"><f>1+1</f><v>2</v></c><c r="D2" t="b"><v>1</v></c>',
        '',
        '<c r="B4" t="inlineStr"><is><t xml:space="preserve"> sn-2 </t></is></c><c r="D4" t="b"><v>0</v></c>',
    ], shared=["<t>price</t>", "<t>serial_number</t>", "<t>qty</t>", "<t>ok</t>",
               "<r><t>SN</t></r><r><t>-1</t></r>"])
    rows = decode_workbook(content, "Units", SCHEMA)
    assert rows == [("SN-1", 2, D("350000.50"), True), (None, None, None, None), (" sn-2 ", None, None, False)]
    assert decode_workbook(content, "Missing", SCHEMA) == []


def test_positional_mode_stops_at_first_empty_first_cell():
    content = _workbook([
        '<c r="A1" t="inlineStr"><is><t>anything</t></is></c>',
        '<c r="A2" t="inlineStr"><is><t>SN-1</t></is></c><c r="B2"><v>3</v></c>',
        '<c r="B3"><v>9</v></c>',
        '<c r="A4" t="inlineStr"><is><t>SN-4</t></is></c>',
    ])
    assert decode_workbook(content, "Units", SCHEMA, by_position=True) == [("SN-1", 3, None, None)]


def test_date_serials_and_iso_text_in_date_columns():
    schema = T.StructType([T.StructField("d", T.DateType()), T.StructField("t", T.TimestampNTZType())])
    content = _workbook([
        '<c r="A1" t="inlineStr"><is><t>d</t></is></c><c r="B1" t="inlineStr"><is><t>t</t></is></c>',
        '<c r="A2"><v>45292</v></c><c r="B2"><v>45292.5</v></c>',
        '<c r="A3" t="inlineStr"><is><t>2024-02-29</t></is></c><c r="B3" t="inlineStr"><is><t>2024-02-29T06:00:00</t></is></c>',
    ])
    assert decode_workbook(content, "Units", schema) == [
        (dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 12)),
        (dt.date(2024, 2, 29), dt.datetime(2024, 2, 29, 6)),
    ]


def test_read_workbooks_reads_a_folder_in_parallel(spark, tmp_path):
    header = '<c r="A1" t="inlineStr"><is><t>serial_number</t></is></c><c r="B1" t="inlineStr"><is><t>qty</t></is></c>'
    for i in range(5):
        sub = tmp_path / f"region{i % 2}"
        sub.mkdir(exist_ok=True)
        (sub / f"w{i}.xlsx").write_bytes(_workbook([header, f'<c r="A2" t="inlineStr"><is><t>SN-{i}</t></is></c>'
                                                            f'<c r="B2"><v>{i}</v></c>']))
    (tmp_path / "notes.txt").write_text("not a workbook")
    df = read_workbooks(spark, str(tmp_path), sheet="Units", schema=SCHEMA)
    got = sorted((r.serial_number, r.qty, r.source_file.rsplit("/", 1)[-1]) for r in df.collect())
    assert got == [(f"SN-{i}", i, f"w{i}.xlsx") for i in range(5)]


def test_workbook_cells_keep_their_value(spark, tmp_path):
    text = lambda ref, t: f'<c r="{ref}" t="inlineStr"><is>{t}</is></c>'
    (tmp_path / "w.xlsx").write_bytes(_workbook([
        text("A1", "<t>serial_number</t>") + text("B1", "<t>qty</t>"),
        text("A2", "<r><t>AB</t></r><r><t>C</t></r><rPh sb=\"0\" eb=\"1\"><t>kana</t></rPh>") + '<c r="B2"><v>9007199254740993</v></c>',
        text("A3", "<t>NA</t>"),
    ]))
    read = lambda **options: [tuple(r)[:2] for r in read_workbooks(spark, str(tmp_path), schema=SCHEMA, **options).collect()]
    assert read() == [("ABC", 9007199254740993), ("NA", None)]
    assert read(null_values=("NA",)) == [("ABC", 9007199254740993), (None, None)]


def test_csv_null_values(spark, tmp_path):
    (tmp_path / "o.csv").write_text("serial_number,item_name,quantity,order_date,unit_price\nNA,pad,1,,2.50\n")
    assert tuple(read_csv(spark, str(tmp_path)).first())[:4] == ("NA", "pad", 1, None)
    assert read_csv(spark, str(tmp_path), null_values=("NA", "null")).first().serial_number is None


def test_query_tables(spark):
    deals = spark.createDataFrame(S.deals_rows(), S.DEALS_SCHEMA)
    out = query_tables(spark, {"deals": deals}, "SELECT status, count(*) AS n FROM deals GROUP BY status")
    assert {r.status: r.n for r in out.collect()}["Won"] == 2


def test_replace_table_versions_and_never_deletes(spark, out_dir):
    df = spark.range(3)
    first = replace_table(df, f"{out_dir}/t")
    v1 = current_version(spark, f"{out_dir}/t")
    replace_table(df.filter("id > 0"), f"{out_dir}/t")
    v2 = current_version(spark, f"{out_dir}/t")
    assert v1 != v2 and os.path.isdir(v1.replace("file:", ""))
    assert read_table(spark, f"{out_dir}/t").count() == 2 and first.count() == 3


def test_insert_rows_defaults_keys_and_checks(spark, out_dir):
    existing = spark.createDataFrame(S.units_rows(), S.UNITS_SCHEMA)
    batch = spark.createDataFrame([("SN-0100", "v3.0"), ("SN-0099", None)], "serial_number string, model_version string")
    rows = sorted(tuple(r) for r in insert_rows(batch, existing, "units").collect())
    assert [(r[0], r[1], r[4]) for r in rows] == [(6, "SN-0099", "In Stock"), (7, "SN-0100", "In Stock")]
    clash = spark.createDataFrame([("SN-0001", "v3.0")], "serial_number string, model_version string")
    with pytest.raises(ValueError, match="unique serial_number"):
        insert_rows(clash, existing, "units")
    missing = spark.createDataFrame([(None, "v3.0")], "serial_number string, model_version string")
    with pytest.raises(ValueError, match="not_null serial_number"):
        insert_rows(missing, existing, "units")
    replace_table(existing, f"{out_dir}/units")
    appended = fleet.insert_into_fleet_table(batch, f"{out_dir}/units", "units")
    assert appended.count() == 2 and read_table(spark, f"{out_dir}/units").count() == 7


def test_read_workbooks_on_a_folder_without_workbooks(spark, tmp_path):
    (tmp_path / "readme.txt").write_text("no workbooks here")
    df = read_workbooks(spark, str(tmp_path), sheet="Units", schema=SCHEMA)
    assert df.count() == 0 and df.columns == ["serial_number", "qty", "price", "ok", "source_file"]

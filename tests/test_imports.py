"""Sheet imports against Python's own CSV reader and plain loops, on made-up texts and on the tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
from decimal import Decimal

from pyspark.sql import functions as F

from beanline.plans import imports
from beanline.sources import read_member

HEADING = "No,Item,Category,Person,Remarks,Date,Location,Project,Invoice,Requested,Paid,Item type,Qty in,Qty out,Unit,Unit price,Total price,Notes"


def _records(text):
    return [r for r in csv.reader(io.StringIO(text, newline="")) if any(f.strip(" ") for f in r)]


def test_csv_texts_are_split_as_a_csv_reader_does(spark):
    texts = ['a,b\nc,d', 'a,"b,1"\r\n"c\r\nd","e ""x"" f"\r\n', '\n\n,,\n ,"",\n"",x', '"a', 'one', '', 'a\rb,c\r\r\nd', '"""q""",""""\n' * 3, "x" * 50_000 + ',"' + "y,\n" * 20_000 + '"']
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    for r in frame.select("i", imports.csv_records(F.col("t")).alias("records")).collect():
        assert r.records == _records(texts[r.i]), texts[r.i][:50]


def test_ledger_records(spark):
    rows = ['1,"Cup, large",,,,4/14/2025,,,,,,,"1,250.5",5,BOX,Rp 249.000,,"first\nsecond"', "2,Pen,Tools,,,soon,,,,,,,,3,,,,", "3,  ,,,,,,,,,,,4,,,,,", HEADING, "4,Ink,,,,,,,,,,,0,-2,,,,", ",,,,"]
    frame = spark.createDataFrame([(7, "\r\n".join([HEADING, *rows]))], "file_id BIGINT, content STRING")
    got = imports.build_ledger_import(frame)
    assert {(r.record, r.status, r.reason, r.movementType, r.quantity) for r in got.collect()} == {
        (0, "skipped", "heading", None, None), (1, "imported", None, "IN", Decimal("1250.5")), (1, "imported", None, "OUT", Decimal(5)),
        (2, "imported", None, "OUT", Decimal(3)), (3, "skipped", "no item", None, None), (4, "skipped", "heading", None, None), (5, "skipped", "no quantity", None, None)}
    first = got.where("record = 1 AND movementType = 'IN'").first()
    assert (first.item, first.category, first.unit, first.unitPrice, first.notes, first.transactionDate, first.dated) == (
        "Cup, large", "LAIN-LAIN", "BOX", 249000.0, "first\nsecond", dt.date(2025, 4, 14), True)
    assert {(r.item, r.currentStock, r.movements) for r in imports.ledger_items(got).collect()} == {("Cup, large", Decimal("1245.5"), 2), ("Pen", Decimal(-3), 1)}
    assert imports.build_ledger_import(frame.limit(0)).count() == 0


def test_every_ledger_record_of_the_tables_is_accounted_for(spark, table_dir):
    files = read_member(spark, table_dir, "sheets", "ledger_files")
    got = imports.ledger_csv_import(spark, table_dir).collect()
    expected, total = set(), 0.0
    for f in files.collect():
        records = _records(f.content or "")
        expected |= {(f.file_id, k) for k in range(len(records))}
        number = lambda text: float(text.replace(",", "") or 0)
        total += sum(number(r[12]) + number(r[13]) for r in records if r[1].strip() and r[1].strip() != "Item")
    assert {(r.file_id, r.record) for r in got} == expected
    assert all((r.status == "imported") == (r.reason is None) == (r.quantity is not None) for r in got)
    assert abs(sum(float(r.quantity) for r in got if r.quantity) - total) < 1e-6


def test_each_sheet_has_its_own_tasters(spark):
    sheets = [(1, 1, ["Batch", " Ann", None, "Bo", None]), (1, 2, [None, "Cupping Time", "QC Notes", "Cupping Time", "QC Notes"]),
              (1, 3, [" b1", "4/6/2026", "🟢 sweet", None, "flat"]), (1, 4, ["b1", "4/6/2026", "flat", "soon", "👍"]), (1, 5, [None, "4/6/2026", "x", None, None]),
              (2, 1, ["Batch", "Remarks", "Cy", None]), (2, 2, [None, None, "Cupping Time", "QC Notes"]), (2, 3, ["B2", "late", "12/31/2026", "🟡 👍"]), (2, 4, ["b3"]), (3, 3, ["b9", "4/6/2026", "x"])]
    frame = spark.createDataFrame([(i, *s) for i, s in enumerate(sheets)], "id BIGINT, sheet_id BIGINT, row_no INT, cells ARRAY<STRING>")
    pairs = imports.build_cupping_pairs(frame)
    assert sorted((r.batchNumber, r.taster, r.status) for r in pairs.collect()) == [
        ("B1", "Ann", "complete"), ("B1", "Ann", "complete"), ("B1", "Bo", "incomplete"), ("B1", "Bo", "no date"), ("B2", "Cy", "complete"), ("B3", "Cy", "incomplete")]
    stock = spark.createDataFrame([("b1-G1", "b1 ")], "batchNumber STRING, parentBatchNumber STRING")
    log = imports.build_cupping_log(pairs, stock).collect()
    assert sorted(map(tuple, log)) == [("B1", "Ann", dt.date(2026, 6, 4), "flat", False, True), ("B2", "Cy", dt.date(2026, 12, 31), "🟡 👍", True, False)]
    assert imports.build_cupping_pairs(frame.limit(0)).count() == 0


def test_cupping_pairs_of_the_tables(spark, table_dir):
    expected = {"complete": 0, "incomplete": 0}
    sheets = {}
    for r in read_member(spark, table_dir, "sheets", "cupping_sheet").collect():
        sheets.setdefault(r.sheet_id, {}).setdefault(r.row_no, []).append(r.cells)
    for rows in sheets.values():
        for number, copies in rows.items():
            for cells in copies if number > 2 else ():
                for k in range(1, len(cells), 2):
                    if cells[0] and cells[0].strip():
                        expected["complete" if (cells[k] or "").strip() and (cells[k + 1] or "").strip() else "incomplete"] += 1
    report = imports.cupping_import_report(spark, table_dir).agg(F.sum("complete"), F.sum("incomplete"), F.sum("without_date")).first()
    assert (report[0] + report[2], report[1]) == (expected["complete"], expected["incomplete"])


def test_a_day_holds_two_readings(spark):
    day = lambda n: dt.date(2026, 3, n)
    at = lambda n: dt.datetime(2026, 3, n, tzinfo=dt.timezone.utc)
    sheet = [(1, " b1", "1/3/2026", ["50", "49,5", "REST", "0", "40", None, "39"]), (2, "B1", "1/3/26", [None, "48"]), (3, "b2", None, ["30"]), (4, "zz", "1/3/2026", ["30"]), (5, "b2", "2026-03-01", ["130", "x"])]
    stored = [(1, "b1", 45.0, day(1), at(1)), (2, "b1", 41.0, day(3), at(3)), (3, "b1", 42.0, day(3), at(4)), (4, "b1", 43.0, day(3), at(2)), (5, "b2", None, day(1), at(1))]
    received = spark.createDataFrame([("b1",), ("b1",), ("b2",)], "batchNumber STRING")
    got = imports.build_drying_readings(spark.createDataFrame(sheet, "id BIGINT, batchNumber STRING, date_in STRING, readings ARRAY<STRING>"),
                                        spark.createDataFrame(stored, "id BIGINT, batchNumber STRING, moisture DOUBLE, measurement_date DATE, created_at TIMESTAMP"), received)
    assert {(r.id, r.sheet_row, r.batchNumber, r.measurement_date and r.measurement_date.day, r.moisture, r.status, r.reason) for r in got.collect()} == {
        (1, None, "b1", 1, 45.0, "kept", None), (None, 2, "b1", 1, 48.0, "added", None), (2, None, "b1", 3, 41.0, "kept", None), (3, None, "b1", 3, 42.0, "kept", None),
        (4, None, "b1", 3, 43.0, "rejected", "day is full"), (None, 1, "b1", 3, 40.0, "rejected", "day is full"), (None, 1, "b1", 4, 39.0, "added", None), (5, None, "b2", 1, None, "kept", None),
        (None, 3, "b2", None, None, "rejected", "no first day"), (None, 4, "ZZ", None, None, "rejected", "unknown batch"), (None, 5, "b2", 1, 130.0, "rejected", "no percentage")}


def test_readings_of_the_tables(spark, table_dir):
    got = imports.drying_readings_import(spark, table_dir)
    most = got.where("status != 'rejected'").groupBy("batchNumber", "measurement_date").count().agg(F.max("count")).first()[0]
    assert most == 2 and got.where("id IS NOT NULL").count() == read_member(spark, table_dir, "facility", "moisture_readings").count()
    rows = {r.id for r in read_member(spark, table_dir, "sheets", "moisture_sheet").collect()}
    assert got.where("status = 'added'").count() > 0 and {r.sheet_row for r in got.where("sheet_row IS NOT NULL").collect()} <= rows

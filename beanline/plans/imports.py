"""Imports of office sheets: the stock ledger as CSV texts, the cupping log of several tasters, and
moisture readings of drying batches.

Each import keeps a word on everything it read: a record either becomes rows or is listed with the
reason why not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.functions import blank_to_null, date_lit, parse_date_text, parse_number_text, strip_ws
from beanline.operators import latest_per_key
from beanline.sources import read_member, read_table

# Columns of the ledger export, in order.
LEDGER_COLUMNS = ("number", "item", "category", "person", "remarks", "transaction_date", "location", "project", "invoice", "request_date",
                  "paid_date", "item_type", "quantity_in", "quantity_out", "unit", "unit_price", "total_price", "notes")
# What the office means by an empty cell.
LEDGER_DEFAULTS = {"category": "LAIN-LAIN", "location": "BALI", "project": "PROCESSING FACILITY", "unit": "PCS"}
UNDATED = "2026-05-01"  # opening day of the ledger; entries without a readable date belong to it

# A quote opens a part in which commas and line breaks are text; a missing closing quote reaches to the end.
_QUOTED = r'"[^"]*+(?:"|\z)'
_RECORD = rf"(?:\r\n|\r|\n)((?:[^\"\r\n]++|{_QUOTED})*+)"
_FIELD = rf",((?:[^\",]++|{_QUOTED})*+)"


def csv_records(content: Column) -> Column:
    """The records of a CSV text, each as an array of its fields. Quotes are taken off, doubled ones
    stand for one; line breaks are LF, CR LF or CR. Blank records are left out."""
    unquoted = lambda f: F.replace(F.regexp_replace(f, r'"((?:[^"]|"")*+)(?:"|\z)', "$1"), F.lit('""'), F.lit('"'))
    fields = lambda record: F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1)), unquoted)
    records = F.transform(F.regexp_extract_all(F.concat(F.lit("\n"), content), F.lit(_RECORD), F.lit(1)), fields)
    return F.filter(records, lambda r: F.exists(r, lambda f: F.trim(f) != ""))


def build_ledger_import(ledger_files: DataFrame, undated: str = UNDATED) -> DataFrame:
    """One row per movement in the files (a record may move stock in and out), and one per record that
    moves nothing, with the ``reason``. ``record`` counts the records of a file; ``dated`` is false where
    the date could not be read and ``undated`` stands instead."""
    records = ledger_files.select("file_id", csv_records(F.col("content")).alias("records")).select(
        "file_id", F.lower(strip_ws(F.get(F.get("records", F.lit(0)), F.lit(1)))).alias("heading"), F.posexplode("records").alias("record", "fields"))
    cell = {name: blank_to_null(F.get("fields", F.lit(k))) for k, name in enumerate(LEDGER_COLUMNS)}
    quantity = lambda name: F.greatest(F.coalesce(parse_number_text(F.regexp_replace(cell[name], r"\s", ""), "thousands"), F.lit(0.0)), F.lit(0.0))
    day = parse_date_text(cell["transaction_date"], "mdy")
    moved = F.filter(F.array(F.struct(F.lit("IN").alias("type"), quantity("quantity_in").alias("quantity")),
                             F.struct(F.lit("OUT").alias("type"), quantity("quantity_out").alias("quantity"))), lambda m: m["quantity"] > 0)
    reason = (F.when(cell["item"].isNull(), "no item").when(F.lower(cell["item"]) == F.col("heading"), "heading").when(F.size(moved) == 0, "no quantity"))
    text = lambda name: F.coalesce(cell[name], F.lit(LEDGER_DEFAULTS.get(name)).cast("string")).alias(name)
    rows = records.select("file_id", "record", reason.alias("reason"), F.explode_outer(F.when(reason.isNull(), moved)).alias("move"), cell["item"].alias("item"),
                          text("category"), text("unit"), text("location"), text("project"), text("person"), text("remarks"), text("invoice"), text("item_type"),
                          F.coalesce(day, date_lit(undated)).alias("transactionDate"), day.isNotNull().alias("dated"),
                          parse_date_text(cell["request_date"], "mdy").alias("requestDate"), parse_date_text(cell["paid_date"], "mdy").alias("paidDate"),
                          parse_number_text(cell["unit_price"], "rupiah").alias("unitPrice"), parse_number_text(cell["total_price"], "rupiah").alias("totalPrice"), text("notes"))
    return rows.select("file_id", "record", F.when(F.col("reason").isNull(), "imported").otherwise("skipped").alias("status"), "reason", "item",
                       F.col("move.type").alias("movementType"), F.col("move.quantity").cast("decimal(18,4)").alias("quantity"), *rows.columns[5:])


def ledger_items(imported: DataFrame) -> DataFrame:
    """The items of an import with their category and unit as last entered, and the stock that their
    movements leave."""
    signed = F.when(F.col("movementType") == "IN", F.col("quantity")).otherwise(-F.col("quantity"))
    return imported.where("status = 'imported'").groupBy("item").agg(
        F.max_by(F.struct("category", "unit"), F.struct("transactionDate", "file_id", "record")).alias("last"),
        F.sum(signed).alias("currentStock"), F.count(F.lit(1)).alias("movements")).select("item", "last.category", "last.unit", "currentStock", "movements")


def ledger_csv_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movements and skipped records of all ledger exports."""
    return build_ledger_import(read_member(spark, base_dir, "sheets", "ledger_files"))


# Headings over the two columns of a taster, and the marks that pass a batch on.
CUPPING_HEADINGS = ("Cupping Time", "QC Notes")
PASS_MARKS = ("🟢", "👍")


def build_cupping_pairs(cupping_sheet: DataFrame) -> DataFrame:
    """One row per batch row and taster: ``tasted_at``, ``notes``, ``passed`` and ``status`` (complete,
    incomplete, or no date). The first two rows of a sheet say which columns are whose, so every sheet
    may have its own tasters."""
    heads = (cupping_sheet.where("row_no <= 2").groupBy("sheet_id")
             .agg(F.max(F.when(F.col("row_no") == 1, F.col("cells"))).alias("names"), F.max(F.when(F.col("row_no") == 2, F.col("cells"))).alias("headings")))
    under = lambda k: strip_ws(F.get("headings", k))
    found = F.filter(F.transform("names", lambda name, k: F.struct(strip_ws(name).alias("taster"), k.alias("at"))),
                     lambda t: (t["taster"] != "") & (under(t["at"]) == CUPPING_HEADINGS[0]) & (under(t["at"] + 1) == CUPPING_HEADINGS[1]))
    heads = heads.select("sheet_id", found.alias("tasters"))
    batch = blank_to_null(F.get("cells", F.lit(0)))
    rows = (cupping_sheet.where("row_no > 2").withColumn("batchNumber", batch).where(F.col("batchNumber").isNotNull() & (F.lower("batchNumber") != "batch"))
            .join(heads, "sheet_id").select("sheet_id", "row_no", F.upper("batchNumber").alias("batchNumber"), "cells", F.explode("tasters").alias("t")))
    typed, notes = blank_to_null(F.get("cells", F.col("t.at"))), blank_to_null(F.get("cells", F.col("t.at") + 1))
    day = parse_date_text(typed, "dmy")
    status = F.when(typed.isNull() | notes.isNull(), "incomplete").when(day.isNull(), "no date").otherwise("complete")
    passed = F.coalesce(F.contains(notes, F.lit(PASS_MARKS[0])) | F.contains(notes, F.lit(PASS_MARKS[1])), F.lit(False))
    return rows.select("sheet_id", "row_no", "batchNumber", F.col("t.taster").alias("taster"), day.alias("tasted_at"), notes.alias("notes"),
                       passed.alias("passed"), status.alias("status"))


def build_cupping_log(pairs: DataFrame, green_stock: DataFrame) -> DataFrame:
    """The cupping log: one row per batch, taster and day, the last one typed, for all complete pairs;
    ``stored`` tells whether green beans of the batch are in store."""
    last = latest_per_key(pairs.where("status = 'complete'"), ["batchNumber", "taster", "tasted_at"], ["sheet_id", "row_no"])
    stored = green_stock.where("parentBatchNumber IS NOT NULL").select(F.upper(strip_ws("parentBatchNumber")).alias("known")).distinct()
    return last.join(stored, F.col("batchNumber") == F.col("known"), "left").select(
        "batchNumber", "taster", "tasted_at", "notes", "passed", F.col("known").isNotNull().alias("stored"))


def cupping_log_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cupping log of all sheets."""
    return build_cupping_log(build_cupping_pairs(read_member(spark, base_dir, "sheets", "cupping_sheet")), read_table(spark, base_dir, "green_stock"))


def cupping_import_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sheet and taster: pairs by status, so that what the log lacks can be asked for."""
    pairs = build_cupping_pairs(read_member(spark, base_dir, "sheets", "cupping_sheet"))
    count = lambda status: F.count_if(F.col("status") == status)
    return pairs.groupBy("sheet_id", "taster").agg(count("complete").alias("complete"), count("incomplete").alias("incomplete"), count("no date").alias("without_date"))


READINGS_A_DAY = 2


def build_drying_readings(moisture_sheet: DataFrame, moisture_readings: DataFrame, receiving: DataFrame) -> DataFrame:
    """The readings of a sheet beside the stored ones, each with its ``status``: ``kept`` (stored), ``added``,
    or ``rejected`` with a ``reason``. The kept and added rows are the next table of readings.

    A sheet row has two cells for each day from ``date_in`` on; the later readable one of a day counts, and
    of several rows for a batch the last. A batch keeps two readings a day: stored ones first, the newest of
    them, then the sheet's."""
    known = receiving.select(F.upper("batchNumber").alias("known"), "batchNumber").distinct()
    typed = moisture_sheet.select("id", F.upper(strip_ws("batchNumber")).alias("typed"), parse_date_text(F.col("date_in"), "dmy").alias("first_day"), "readings")
    rows = typed.join(known, F.col("typed") == F.col("known"), "left").withColumn("batchNumber", F.coalesce("batchNumber", "typed"))
    flaw = F.when(F.col("known").isNull(), "unknown batch").when(F.col("first_day").isNull(), "no first day")
    # Words such as REST and cells with 0 are no readings.
    cells = (rows.where(flaw.isNull()).select("id", "batchNumber", "first_day", F.posexplode("readings").alias("cell", "text"))
             .withColumn("moisture", F.replace(strip_ws("text"), F.lit(","), F.lit(".")).try_cast("double")).where("moisture > 0")
             .withColumn("measurement_date", F.date_add("first_day", F.floor(F.col("cell") / 2).cast("int"))))
    new = latest_per_key(cells, ["batchNumber", "measurement_date"], ["id", "cell"]).select(
        "batchNumber", "measurement_date", "moisture", F.lit(None).cast("timestamp").alias("created_at"), F.lit(None).cast("bigint").alias("id"), F.col("id").alias("sheet_row"))
    stored = moisture_readings.select("batchNumber", "measurement_date", "moisture", "created_at", "id", F.lit(None).cast("bigint").alias("sheet_row"))
    order = Window.partitionBy("batchNumber", "measurement_date").orderBy(F.col("id").isNull(), F.desc("created_at"), F.desc("id"))
    fits, sheet = F.row_number().over(order) <= READINGS_A_DAY, F.col("sheet_row").isNotNull()
    reason = F.when(sheet & (F.col("moisture") > 100), "no percentage").when(~F.col("fits"), "day is full")
    judged = stored.unionByName(new.where("moisture <= 100")).withColumn("fits", fits).unionByName(new.where("moisture > 100").withColumn("fits", F.lit(False)))
    judged = judged.withColumn("reason", reason)
    unread = rows.where(flaw.isNotNull()).select("batchNumber", F.col("id").alias("sheet_row"), flaw.alias("reason"))
    status = F.when(F.col("reason").isNotNull(), "rejected").when(sheet, "added").otherwise("kept")
    return judged.drop("fits").unionByName(unread, allowMissingColumns=True).withColumn("status", status)


def drying_readings_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moisture readings after the import of the drying sheet, and what was rejected."""
    return build_drying_readings(read_member(spark, base_dir, "sheets", "moisture_sheet"), read_member(spark, base_dir, "facility", "moisture_readings"),
                                 read_table(spark, base_dir, "receiving"))

"""Declared schemas of the facility extracts and their readers.

Every table is read with its declared schema, never an inferred one, so types cannot change
silently; a column that a file lacks is read as nulls. Tables are Parquet files named ``<table>.parquet``
under a base folder (a single file or a folder of part files both work).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

_DEFECT_COUNTS = (
    "bijiHitam", "bijiHitamSebagian", "bijiHitamPecah", "kopiGelondong", "bijiCoklat",
    "kulitKopiBesar", "kulitKopiSedang", "kulitKopiKecil", "bijiBerKulitTanduk", "kulitTandukBesar",
    "kulitTandukSedang", "kulitTandukKecil", "bijiPecah", "bijiMuda", "bijiBerlubangSatu",
    "bijiBerlubangLebihSatu", "bijiBertutul", "rantingBesar", "rantingSedang", "rantingKecil",
)


def _members(**columns: str) -> str:
    return ", ".join(f"{name} STRUCT<{fields}>" for name, fields in columns.items())


_DDL = {
    "farmers": "farmerID BIGINT, farmerName STRING, farmType STRING, farmerLandArea DOUBLE, isActive INT, "
               "broker STRING, elevationMin DOUBLE, elevationMax DOUBLE, registrationDate DATE",
    "receiving": "batchNumber STRING, farmerID BIGINT, farmerName STRING, weight DOUBLE, totalBags INT, "
                 "type STRING, producer STRING, brix DOUBLE, price DOUBLE, moisture DOUBLE, "
                 "commodityType STRING, receivingDate TIMESTAMP, rfid STRING, currentAssign INT, "
                 "merged BOOLEAN, driverPickupHandoffCode STRING, processingType STRING, createdAt TIMESTAMP",
    "cherry_qc": "id BIGINT, batchNumber STRING, ripeness STRING, color STRING, foreignMatter STRING, "
                 "overallQuality STRING, unripePercentage DOUBLE, semiripePercentage DOUBLE, "
                 "ripePercentage DOUBLE, overripePercentage DOUBLE, price DOUBLE, paymentMethod STRING, "
                 "qcDate TIMESTAMP, merged BOOLEAN",
    "preprocessing": "id BIGINT, batchNumber STRING, weightProcessed DOUBLE, bagsProcessed INT, "
                     "processingDate TIMESTAMP, producer STRING, productLine STRING, processingType STRING, "
                     "quality STRING, lotNumber STRING, referenceNumber STRING, finished BOOLEAN, "
                     "merged BOOLEAN, createdAt TIMESTAMP",
    "weight_measurements": "id BIGINT, batchNumber STRING, stage STRING, processingType STRING, "
                           "producer STRING, bagNumber INT, weight DOUBLE, measurement_date DATE, "
                           "created_at TIMESTAMP",
    "gate_scans": "id BIGINT, rfid STRING, scanned_at STRING, created_at TIMESTAMP",
    "sensor_readings": "id BIGINT, device_id STRING, temperature DOUBLE, humidity DOUBLE, recorded_at TIMESTAMP",
    "dry_mill_events": "event_id BIGINT, batchNumber STRING, processingType STRING, processStep STRING, "
                       "producer STRING, grade STRING, inputWeight DOUBLE, outputWeight DOUBLE, "
                       "warehouseRow STRING, warehouseColumn SMALLINT, createdAt TIMESTAMP, updatedAt TIMESTAMP",
    "green_stock": "batchNumber STRING, parentBatchNumber STRING, referenceNumber STRING, type STRING, "
                   "processingType STRING, productLine STRING, producer STRING, quality STRING, "
                   "weight DOUBLE, totalBags INT, storedDate TIMESTAMP",
    "green_qc": "batchNumber STRING, seranggaHidup BOOLEAN, bijiBauBusuk BOOLEAN, kelembapan DOUBLE, "
                "waterActivity DOUBLE, " + ", ".join(f"{c} INT" for c in _DEFECT_COUNTS)
                + ", totalBobotKotoran DOUBLE, isCompleted BOOLEAN, createdAt TIMESTAMP",
    "batch_merges": "id BIGINT, new_batch_number STRING, original_batch_numbers ARRAY<STRING>, merged_at TIMESTAMP",
    "ledger_moves": "id BIGINT, itemId BIGINT, movementType STRING, quantity DECIMAL(18,4), "
                    "transactionDate DATE, importSortOrder INT, notes STRING, createdAt TIMESTAMP",
    # Small operational tables share a file: a column each, null in the rows of the others.
    "facility": _members(
        lot_bags="id BIGINT, batchNumber STRING, bagNumber INT, weight DOUBLE",
        moisture_readings="id BIGINT, batchNumber STRING, moisture DOUBLE, measurement_date DATE, created_at TIMESTAMP",
        inventory_status="batchNumber STRING, commodity STRING, status STRING, order_id BIGINT, location STRING, exited_at TIMESTAMP",
        fermentations="id BIGINT, batchNumber STRING, farmerName STRING, status STRING, tanks ARRAY<STRING>, startDate TIMESTAMP, "
                      "endDate TIMESTAMP, createdAt TIMESTAMP",
        fermentation_tanks="tank STRING, blocking BOOLEAN",
        fermentation_checkins="id BIGINT, fermentationId BIGINT, checkInDate DATE, period STRING",
        season_goals="id BIGINT, type STRING, processingType STRING, producer STRING, cherryTarget DOUBLE, greenTarget DOUBLE, deadline DATE",
        lot_goals="id BIGINT, lotNumber STRING, cherryTarget DOUBLE, greenTarget DOUBLE",
        target_metrics="id BIGINT, referenceNumber STRING, metric STRING, targetValue DOUBLE, startDate DATE, endDate DATE"),
    "trade": _members(
        sales_customers="customer_id BIGINT, name STRING, country STRING",
        sales_orders="order_id BIGINT, customer_id BIGINT, status STRING, price DOUBLE, tax_percentage DOUBLE, created_at TIMESTAMP",
        order_status_changes="id BIGINT, order_id BIGINT, status STRING, changed_at TIMESTAMP",
        sales_order_items="id BIGINT, order_id BIGINT, batchNumber STRING, quantity DOUBLE, price DOUBLE, bag_weight_kg DOUBLE, created_at TIMESTAMP",
        order_payments="id BIGINT, order_id BIGINT, amount DOUBLE, payment_date TIMESTAMP",
        transport_costs="id BIGINT, batchNumber STRING, farmerID BIGINT, paidTo STRING, paymentMethod STRING, cost DOUBLE, "
                        "loadingWorkerCount INT, loadingWorkerCostPerPerson DOUBLE, unloadingWorkerCount INT, unloadingWorkerCostPerPerson DOUBLE, "
                        "harvestWorkerCount INT, harvestWorkerCostPerPerson DOUBLE, transportCostFarmToCollection DOUBLE, "
                        "transportCostCollectionToFacility DOUBLE, createdAt TIMESTAMP",
        driver_pickups="id BIGINT, handoff_code STRING, latitude DOUBLE, longitude DOUBLE, species STRING, estimated_weight DOUBLE, "
                       "arrival_timestamp TIMESTAMP, created_at TIMESTAMP",
        price_periods="id BIGINT, type STRING, minPrice DOUBLE, maxPrice DOUBLE, validAt TIMESTAMP, validUntil TIMESTAMP",
        land_contracts="id BIGINT, farmerName STRING, brokerName STRING, askingPrice DOUBLE, cherryEstimate DOUBLE"),
    "requests": _members(
        tag_requests="id BIGINT, requested_at TIMESTAMP, action STRING, batchNumber STRING, rfid STRING",
        split_requests="id BIGINT, requested_at TIMESTAMP, batchNumber STRING, weights ARRAY<DOUBLE>, rfids ARRAY<STRING>",
        reject_weighings="id BIGINT, batchNumber STRING, rejectWeight DOUBLE, weighed_at TIMESTAMP",
        grade_split_requests="id BIGINT, requested_at TIMESTAMP, batchNumber STRING, processingType STRING, grades ARRAY<STRUCT<grade: STRING, "
                             "lotNumber: STRING, referenceNumber: STRING, bagWeights: ARRAY<DOUBLE>>>",
        finish_requests="id BIGINT, requested_at TIMESTAMP, batchNumber STRING, exited_at STRING",
        lot_bag_changes="id BIGINT, changed_at TIMESTAMP, batchNumber STRING, bagWeights ARRAY<DOUBLE>",
        inventory_requests="id BIGINT, requested_at TIMESTAMP, action STRING, batchNumber STRING, order_id BIGINT, new_location STRING"),
    "sheets": _members(
        moisture_sheet="id BIGINT, batchNumber STRING, date_in STRING, readings ARRAY<STRING>",
        dry_mill_sheet="id BIGINT, batchNumber STRING, input_weight STRING, hulled_weight STRING",
        area_sheet="id BIGINT, batchNumber STRING, label STRING, date_in STRING",
        roast_sheet="id BIGINT, batchNumber STRING, notes STRING, roast_date STRING, first_crack STRING, end_temp STRING, roaster STRING",
        cupping_sheet="id BIGINT, sheet_id BIGINT, row_no INT, cells ARRAY<STRING>",
        ledger_files="file_id BIGINT, content STRING"),
}

# Declared schemas as Spark DDL strings (accepted by readers and createDataFrame alike).
SCHEMAS: dict[str, str] = dict(_DDL)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    With ``missing_ok`` a table that cannot be found gives no rows instead of an error, and files
    that turn out to be damaged are passed over (used by the activity feed, where one broken source
    must not take the whole feed down). Spark logs each file that it passes over.
    """
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema)
    if missing_ok:
        reader = reader.option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
    try:
        return reader.parquet(table_path(base_dir, name))
    except AnalysisException:
        if not missing_ok:
            raise
        return spark.createDataFrame([], schema)


def read_member(spark: SparkSession, base_dir: str, name: str, member: str) -> DataFrame:
    """Read one of the small tables that share the file of table ``name``; only its columns are scanned."""
    return read_table(spark, base_dir, name).where(f"{member} IS NOT NULL").select(f"{member}.*")

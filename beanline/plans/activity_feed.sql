-- Station events of the 90 days up to as_of in one shape.
WITH feed AS (
  SELECT * FROM (
    SELECT DISTINCT 'receiving' AS source, batchNumber AS source_id, receivingDate AS occurred_at, batchNumber AS batch_number, 'received' AS action FROM receiving
    UNION ALL SELECT 'cherry_qc', CAST(id AS VARCHAR), qcDate, batchNumber, 'cherry qc' FROM cherry_qc
    UNION ALL SELECT 'preprocessing', CAST(id AS VARCHAR), processingDate, batchNumber, 'processed' FROM preprocessing
    UNION ALL SELECT 'weight_measurements', CAST(id AS VARCHAR), created_at, batchNumber, 'weighed ' || stage FROM weight_measurements
    UNION ALL SELECT 'gate_scans', CAST(id AS VARCHAR), created_at, NULL, 'scan ' || scanned_at FROM gate_scans
    UNION ALL SELECT 'dry_mill_events', CAST(event_id AS VARCHAR), createdAt, batchNumber, 'dry mill ' || processStep FROM dry_mill_events
    UNION ALL SELECT 'green_stock', batchNumber, storedDate, batchNumber, 'stored' FROM green_stock
    UNION ALL SELECT 'green_qc', batchNumber, createdAt, batchNumber, 'green qc' FROM green_qc)
  WHERE occurred_at > CAST('${as_of}+00' AS TIMESTAMPTZ) - INTERVAL 90 DAY AND occurred_at <= CAST('${as_of}+00' AS TIMESTAMPTZ))
SELECT * FROM feed

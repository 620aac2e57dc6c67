-- Stored lots with no completed green check, whether a draft exists and days since storage.
SELECT g.batchNumber, g.parentBatchNumber, g.quality, g.weight, g.storedDate, q.batchNumber IS NOT NULL AS has_draft,
       CAST(DATE '${as_of_date}' - CAST(timezone('UTC', g.storedDate) + INTERVAL 8 HOUR AS DATE) AS INTEGER) AS days_waiting
FROM green_stock g LEFT JOIN green_qc q ON q.batchNumber = g.batchNumber
WHERE NOT coalesce(q.isCompleted, false)

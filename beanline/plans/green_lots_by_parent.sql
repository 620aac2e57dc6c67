-- Stored lots under each parent batch, sorted by lot id, with totals and storage span.
SELECT parentBatchNumber,
       list({'batchNumber': batchNumber, 'quality': quality, 'weight': weight} ORDER BY batchNumber) AS lots,
       CAST(sum(coalesce(weight, 0)) AS DOUBLE) AS total_weight, min(storedDate) AS first_stored, max(storedDate) AS last_stored
FROM green_stock WHERE parentBatchNumber IS NOT NULL GROUP BY parentBatchNumber

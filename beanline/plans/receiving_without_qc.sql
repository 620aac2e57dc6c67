-- Received batches (one row per batch) with no cherry check of the same batchNumber, merged batches excluded.
SELECT DISTINCT r.batchNumber, r.farmerID, r.type, r.weight, r.receivingDate
FROM receiving r
WHERE r.batchNumber NOT LIKE '%-MB'
  AND NOT EXISTS (SELECT 1 FROM cherry_qc q WHERE q.batchNumber = r.batchNumber)

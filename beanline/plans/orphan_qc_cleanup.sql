-- Cherry checks that name a received batch.
SELECT id, batchNumber FROM cherry_qc q
WHERE EXISTS (SELECT 1 FROM receiving r WHERE r.batchNumber = q.batchNumber)

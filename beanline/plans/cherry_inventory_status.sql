-- Assigned cherry batches with each preprocessing row and the derived inventory status at as_of.
WITH b AS (SELECT DISTINCT * FROM receiving WHERE currentAssign = 1),
lots AS (SELECT DISTINCT parentBatchNumber FROM green_stock WHERE parentBatchNumber IS NOT NULL)
SELECT b.batchNumber, p.id AS preprocessing_id, b.farmerName, b.type, b.weight, b.receivingDate,
       CASE WHEN p.id IS NULL THEN 'Stored'
            WHEN p.processingDate > CAST('${as_of}+00' AS TIMESTAMPTZ) - INTERVAL 2 DAY THEN 'In Dry Mill'
            WHEN p.processingDate IS NOT NULL AND l.parentBatchNumber IS NULL THEN 'Drying'
            ELSE 'Processed' END AS status
FROM b LEFT JOIN preprocessing p ON p.batchNumber = b.batchNumber
LEFT JOIN lots l ON l.parentBatchNumber = b.batchNumber

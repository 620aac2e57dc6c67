-- Drying weight per batch and processing type less the stored lots of the same type.
WITH d AS (SELECT batchNumber, processingType, sum(coalesce(weight, 0)) AS drying_weight
           FROM weight_measurements WHERE stage = 'drying' GROUP BY 1, 2),
s AS (SELECT parentBatchNumber, processingType, sum(coalesce(weight, 0)) AS stored
      FROM green_stock WHERE parentBatchNumber IS NOT NULL GROUP BY 1, 2)
SELECT d.batchNumber, d.processingType, CAST(d.drying_weight AS DOUBLE) AS drying_weight,
       CAST(coalesce(s.stored, 0) AS DOUBLE) AS stored_weight,
       CAST(round(CAST(d.drying_weight - coalesce(s.stored, 0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS available_weight
FROM d LEFT JOIN s ON s.parentBatchNumber = d.batchNumber AND s.processingType IS NOT DISTINCT FROM d.processingType

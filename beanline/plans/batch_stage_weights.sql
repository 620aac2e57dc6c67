-- Per received batch: weight at each stage, summed from the stage tables (nulls as 0).
WITH b AS (SELECT DISTINCT batchNumber, processingType, producer, weight FROM receiving),
p AS (SELECT batchNumber, sum(coalesce(weightProcessed, 0)) AS w FROM preprocessing GROUP BY 1),
wm AS (SELECT batchNumber, sum(coalesce(weight, 0)) FILTER (WHERE stage = 'wetmill') AS wet,
              sum(coalesce(weight, 0)) FILTER (WHERE stage = 'drying') AS dry FROM weight_measurements GROUP BY 1),
d AS (SELECT batchNumber, sum(coalesce(outputWeight, 0)) AS w FROM dry_mill_events WHERE processStep = 'Bagging' GROUP BY 1)
SELECT b.batchNumber, b.processingType, b.producer,
       CASE WHEN b.weight > 0 THEN b.weight ELSE 0.0 END AS receiving_weight,
       CAST(coalesce(p.w, 0) AS DOUBLE) AS preprocessing_weight, CAST(coalesce(wm.wet, 0) AS DOUBLE) AS wetmill_weight,
       0.0 AS fermentation_weight, CAST(coalesce(wm.dry, 0) AS DOUBLE) AS drying_weight,
       CAST(coalesce(d.w, 0) AS DOUBLE) AS dry_mill_weight
FROM b LEFT JOIN p USING (batchNumber) LEFT JOIN wm USING (batchNumber) LEFT JOIN d USING (batchNumber)

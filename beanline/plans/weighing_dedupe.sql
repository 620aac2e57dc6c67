-- The latest entered weighing per (batch, stage, bag, day).
SELECT batchNumber, stage, bagNumber, measurement_date, id, weight, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY batchNumber, stage, bagNumber, measurement_date ORDER BY created_at DESC, id DESC) AS rn
  FROM weight_measurements) WHERE rn = 1

-- Per received batch: stage dates, weights, stored lots, green QC completion and furthest stage.
WITH b AS (SELECT batchNumber, min(receivingDate) AS received_at, max(CASE WHEN weight > 0 THEN weight ELSE 0.0 END) AS rw
           FROM receiving GROUP BY 1),
p AS (SELECT batchNumber, sum(coalesce(weightProcessed, 0)) AS w, min(processingDate) AS first_at, count(*) AS n
      FROM preprocessing GROUP BY 1),
wm AS (SELECT batchNumber, sum(coalesce(weight, 0)) FILTER (WHERE stage = 'wetmill') AS wet,
              sum(coalesce(weight, 0)) FILTER (WHERE stage = 'drying') AS dry,
              max(measurement_date) FILTER (WHERE stage = 'wetmill') AS wet_last,
              max(measurement_date) FILTER (WHERE stage = 'drying') AS dry_last,
              count(*) FILTER (WHERE stage = 'wetmill') AS wet_n, count(*) FILTER (WHERE stage = 'drying') AS dry_n
       FROM weight_measurements GROUP BY 1),
d AS (SELECT batchNumber, sum(coalesce(outputWeight, 0)) FILTER (WHERE processStep = 'Bagging') AS w,
             min(createdAt) AS started, count(*) AS n FROM dry_mill_events GROUP BY 1),
l AS (SELECT g.parentBatchNumber AS batchNumber, count(*) AS lots, sum(coalesce(g.weight, 0)) AS w,
             bool_or(coalesce(q.isCompleted, false)) AS done
      FROM green_stock g LEFT JOIN green_qc q ON q.batchNumber = g.batchNumber
      WHERE g.parentBatchNumber IS NOT NULL GROUP BY 1)
SELECT b.batchNumber, b.received_at, b.rw AS receiving_weight, p.first_at AS first_processed_at,
       CAST(coalesce(p.w, 0) AS DOUBLE) AS preprocessing_weight, wm.wet_last AS wetmill_last_date,
       CAST(coalesce(wm.wet, 0) AS DOUBLE) AS wetmill_weight, wm.dry_last AS drying_last_date,
       CAST(coalesce(wm.dry, 0) AS DOUBLE) AS drying_weight, d.started AS dry_mill_started_at,
       CAST(coalesce(d.w, 0) AS DOUBLE) AS dry_mill_weight, CAST(coalesce(l.lots, 0) AS BIGINT) AS stored_lots,
       CAST(coalesce(l.w, 0) AS DOUBLE) AS stored_weight, coalesce(l.done, false) AS green_qc_done,
       CASE WHEN coalesce(l.lots, 0) > 0 THEN 'Stored' WHEN coalesce(d.n, 0) > 0 THEN 'Dry Mill'
            WHEN coalesce(wm.dry_n, 0) > 0 THEN 'Drying' WHEN coalesce(wm.wet_n, 0) > 0 THEN 'Wet Mill'
            WHEN coalesce(p.n, 0) > 0 THEN 'Preprocessing' ELSE 'Receiving' END AS last_stage
FROM b LEFT JOIN p USING (batchNumber) LEFT JOIN wm USING (batchNumber) LEFT JOIN d USING (batchNumber)
LEFT JOIN l USING (batchNumber)

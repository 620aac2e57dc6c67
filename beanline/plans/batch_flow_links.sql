-- Flow links per batch (active stages ordered Receiving-first by weight), grade links, summed over batches.
WITH b AS (SELECT DISTINCT batchNumber, weight FROM receiving),
p AS (SELECT batchNumber, sum(coalesce(weightProcessed, 0)) AS w FROM preprocessing GROUP BY 1),
wm AS (SELECT batchNumber, sum(coalesce(weight, 0)) FILTER (WHERE stage = 'wetmill') AS wet,
              sum(coalesce(weight, 0)) FILTER (WHERE stage = 'drying') AS dry FROM weight_measurements GROUP BY 1),
d AS (SELECT batchNumber, sum(coalesce(outputWeight, 0)) AS w FROM dry_mill_events WHERE processStep = 'Bagging' GROUP BY 1),
bw AS (SELECT b.batchNumber, CASE WHEN b.weight > 0 THEN b.weight ELSE 0.0 END AS t0, coalesce(p.w, 0) AS t1,
              coalesce(wm.wet, 0) AS t2, 0.0 AS t3, coalesce(wm.dry, 0) AS t4, coalesce(d.w, 0) AS t5
       FROM b LEFT JOIN p USING (batchNumber) LEFT JOIN wm USING (batchNumber) LEFT JOIN d USING (batchNumber)),
st AS (SELECT * FROM (VALUES (0, 'Receiving'), (1, 'Preprocessing'), (2, 'Wet Mill'), (3, 'Fermentation'),
                             (4, 'Drying'), (5, 'Dry Mill')) v(idx, name)),
s AS (SELECT bw.batchNumber, st.idx, st.name,
             CAST(CASE st.idx WHEN 0 THEN t0 WHEN 1 THEN t1 WHEN 2 THEN t2 WHEN 3 THEN t3 WHEN 4 THEN t4 ELSE t5 END AS DOUBLE) AS w
      FROM bw CROSS JOIN st
      WHERE t0 > 0 OR t1 > 0 OR t2 > 0 OR t3 > 0 OR t4 > 0 OR t5 > 0),
act AS (SELECT *, row_number() OVER (PARTITION BY batchNumber ORDER BY CASE WHEN idx = 0 THEN 0 ELSE 1 END, w DESC, idx) AS pos,
               row_number() OVER (PARTITION BY batchNumber ORDER BY idx) AS cpos
        FROM s WHERE idx = 0 OR w > 0),
pairs AS (SELECT a.name AS an, a.w AS aw, b.name AS bn, b.w AS bw FROM act a
          JOIN act b ON b.batchNumber = a.batchNumber AND b.pos = a.pos + 1),
gr AS (SELECT parentBatchNumber AS batchNumber, quality, sum(coalesce(weight, 0)) AS w FROM green_stock
       WHERE parentBatchNumber IS NOT NULL GROUP BY 1, 2),
dm AS (SELECT batchNumber, w AS dmw FROM s WHERE idx = 5 AND w > 0),
withlots AS (SELECT dm.batchNumber, dm.dmw, coalesce(sum(gr.w) FILTER (WHERE gr.w > 0), 0) AS gsum
             FROM dm JOIN gr USING (batchNumber) GROUP BY 1, 2),
links AS (
  SELECT an AS from_node, bn AS to_node, bw AS value FROM pairs
  UNION ALL SELECT an, an || ' Loss', aw - bw FROM pairs WHERE aw > bw
  UNION ALL SELECT 'Dry Mill', 'Stored: ' || gr.quality, gr.w FROM gr JOIN dm USING (batchNumber) WHERE gr.w > 0
  UNION ALL SELECT 'Dry Mill', 'Dry Mill Loss', dmw - gsum FROM withlots WHERE dmw - gsum > 0),
reord AS (SELECT count(DISTINCT batchNumber) AS n FROM act WHERE pos <> cpos)
SELECT from_node, to_node, CAST(round(CAST(sum(value) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS value,
       CAST((SELECT n FROM reord) AS BIGINT) AS reordered_batches
FROM links GROUP BY 1, 2 HAVING round(CAST(sum(value) AS DECIMAL(38, 10)), 2) > 0

-- Facility flow: stage totals chained Receiving-first by weight, losses, grade links and the dry-mill loss.
WITH b AS (SELECT DISTINCT batchNumber, weight FROM receiving),
p AS (SELECT batchNumber, sum(coalesce(weightProcessed, 0)) AS w FROM preprocessing GROUP BY 1),
wm AS (SELECT batchNumber, sum(coalesce(weight, 0)) FILTER (WHERE stage = 'wetmill') AS wet,
              sum(coalesce(weight, 0)) FILTER (WHERE stage = 'drying') AS dry FROM weight_measurements GROUP BY 1),
d AS (SELECT batchNumber, sum(coalesce(outputWeight, 0)) AS w FROM dry_mill_events WHERE processStep = 'Bagging' GROUP BY 1),
tot AS (SELECT sum(CASE WHEN b.weight > 0 THEN b.weight ELSE 0.0 END) AS t0, sum(coalesce(p.w, 0)) AS t1,
               sum(coalesce(wm.wet, 0)) AS t2, 0.0 AS t3, sum(coalesce(wm.dry, 0)) AS t4, sum(coalesce(d.w, 0)) AS t5
        FROM b LEFT JOIN p USING (batchNumber) LEFT JOIN wm USING (batchNumber) LEFT JOIN d USING (batchNumber)),
st AS (SELECT * FROM (VALUES (0, 'Receiving'), (1, 'Preprocessing'), (2, 'Wet Mill'), (3, 'Fermentation'),
                             (4, 'Drying'), (5, 'Dry Mill')) v(idx, name)),
s AS (SELECT st.idx, st.name, CAST(CASE st.idx WHEN 0 THEN t0 WHEN 1 THEN t1 WHEN 2 THEN t2 WHEN 3 THEN t3
                                              WHEN 4 THEN t4 ELSE t5 END AS DOUBLE) AS w
      FROM st CROSS JOIN tot),
lastpos AS (SELECT max(idx) AS lp FROM s WHERE w > 0),
kept AS (SELECT s.*, row_number() OVER (ORDER BY CASE WHEN idx = 0 THEN 0 ELSE 1 END, w DESC, idx) AS pos
         FROM s, lastpos WHERE s.idx <= lastpos.lp),
pairs AS (SELECT a.name AS an, a.w AS aw, b.name AS bn, b.w AS bw FROM kept a JOIN kept b ON b.pos = a.pos + 1),
grades AS (SELECT quality, sum(weight) AS w FROM green_stock
           WHERE weight > 0 AND parentBatchNumber IN (SELECT batchNumber FROM receiving) GROUP BY quality),
gs AS (SELECT coalesce(sum(w), 0.0) AS g FROM grades),
lastw AS (SELECT s.w AS lw FROM s, lastpos WHERE s.idx = lastpos.lp),
links AS (
  SELECT an AS from_node, bn AS to_node, bw AS value FROM pairs
  UNION ALL SELECT an, an || ' Loss', aw - bw FROM pairs WHERE aw > bw
  UNION ALL SELECT 'Dry Mill', 'Stored: ' || quality, w FROM grades
  UNION ALL SELECT 'Dry Mill', 'Dry Mill Loss', (CASE WHEN lw > 0 THEN lw ELSE g END) - g FROM lastw, gs
            WHERE (CASE WHEN lw > 0 THEN lw ELSE g END) - g > 0)
SELECT from_node, to_node, CAST(round(CAST(sum(value) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS value
FROM links WHERE (SELECT t0 FROM tot) > 0
GROUP BY 1, 2 HAVING round(CAST(sum(value) AS DECIMAL(38, 10)), 2) > 0

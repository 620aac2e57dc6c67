-- Every received batch with its number of cherry checks, first check date and the newest check's price.
WITH b AS (SELECT DISTINCT batchNumber, receivingDate FROM receiving),
ranked AS (
  SELECT batchNumber, price,
         row_number() OVER (PARTITION BY batchNumber ORDER BY qcDate DESC NULLS LAST, id DESC) AS rn
  FROM cherry_qc),
agg AS (SELECT batchNumber, count(*) AS n, min(qcDate) AS first_qc_at FROM cherry_qc GROUP BY batchNumber)
SELECT b.batchNumber, b.receivingDate, CAST(coalesce(agg.n, 0) AS BIGINT) AS qc_count, agg.first_qc_at,
       ranked.price AS latest_price
FROM b LEFT JOIN agg USING (batchNumber)
LEFT JOIN ranked ON ranked.batchNumber = b.batchNumber AND ranked.rn = 1

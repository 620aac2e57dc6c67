-- Per day of a batch's first check: average of per-batch ripeness averages.
WITH pb AS (SELECT batchNumber, min(qcDate) AS first_qc, avg(unripePercentage) AS u, avg(semiripePercentage) AS s,
                   avg(ripePercentage) AS r, avg(overripePercentage) AS o
            FROM cherry_qc GROUP BY batchNumber HAVING min(qcDate) IS NOT NULL)
SELECT CAST(timezone('UTC', first_qc) + INTERVAL 8 HOUR AS DATE) AS day, count(*) AS batches,
       CAST(round(CAST(avg(u) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS unripe,
       CAST(round(CAST(avg(s) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS semiripe,
       CAST(round(CAST(avg(r) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS ripe,
       CAST(round(CAST(avg(o) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS overripe
FROM pb GROUP BY 1

-- Running cherry cost, processed weight and stored weight per type over each day of the month, previous month aligned.
WITH bounds AS (SELECT CAST(date_trunc('month', DATE '${month}') AS DATE) AS ms),
b AS (SELECT DISTINCT batchNumber, weight, totalBags, receivingDate, merged, commodityType,
             lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS lt FROM receiving),
price AS (SELECT batchNumber, max(price) AS price FROM cherry_qc GROUP BY 1),
facts AS (
  SELECT 'cherry_cost' AS metric, lt, CAST(timezone('UTC', receivingDate) + INTERVAL 8 HOUR AS DATE) AS day,
         CASE WHEN weight > 0 THEN weight ELSE 0 END * coalesce(price, 0) AS amount
  FROM b LEFT JOIN price USING (batchNumber)
  UNION ALL
  SELECT 'processed_weight', lt, CAST(timezone('UTC', processingDate) + INTERVAL 8 HOUR AS DATE),
         CASE WHEN bagsProcessed > 0 AND weight > 0 AND totalBags > 0 THEN bagsProcessed * weight / totalBags ELSE 0 END
  FROM preprocessing p JOIN b USING (batchNumber) WHERE b.merged = false AND b.commodityType = 'Cherry'
  UNION ALL
  SELECT 'produced_weight', lower(regexp_replace(type, '^\s+|\s+$', '', 'g')),
         CAST(timezone('UTC', storedDate) + INTERVAL 8 HOUR AS DATE), coalesce(weight, 0)
  FROM green_stock),
days AS (SELECT CAST(unnest(generate_series(ms, ms + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day, ms,
                CAST(ms - INTERVAL 1 MONTH AS DATE) AS ps FROM bounds),
metrics(metric) AS (VALUES ('cherry_cost'), ('processed_weight'), ('produced_weight')),
types(type) AS (VALUES ('Arabica'), ('Robusta'))
SELECT m.metric, t.type, d.day, CAST(extract(day FROM d.day) AS INTEGER) AS day_of_month,
       CAST(coalesce(sum(f.amount) FILTER (WHERE f.day BETWEEN d.ms AND d.day), 0) AS DOUBLE) AS cum_current,
       CASE WHEN d.ps + CAST(extract(day FROM d.day) - 1 AS INTEGER) < d.ms
            THEN CAST(coalesce(sum(f.amount) FILTER (WHERE f.day BETWEEN d.ps AND d.ps + CAST(extract(day FROM d.day) - 1 AS INTEGER)), 0) AS DOUBLE)
       END AS cum_previous
FROM metrics m CROSS JOIN types t CROSS JOIN days d
LEFT JOIN facts f ON f.metric = m.metric AND f.lt = lower(t.type) AND f.day BETWEEN d.ps AND d.day
GROUP BY m.metric, t.type, d.day, d.ms, d.ps

-- Running mean of batch prices per type over each day of the month, previous month aligned by day of month.
WITH m AS (SELECT DATE '${month}' - (extract(day FROM DATE '${month}') - 1) * INTERVAL 1 DAY AS ms),
bounds AS (SELECT CAST(ms AS DATE) AS ms, CAST(ms + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS me,
                  CAST(ms - INTERVAL 1 MONTH AS DATE) AS ps, CAST(ms - INTERVAL 1 DAY AS DATE) AS pe FROM m),
b AS (SELECT DISTINCT batchNumber, receivingDate, lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS lt FROM receiving),
price AS (SELECT batchNumber, max(price) AS price FROM cherry_qc GROUP BY batchNumber),
tb AS (SELECT CASE lt WHEN 'arabica' THEN 'Arabica' ELSE 'Robusta' END AS type,
              CAST(timezone('UTC', receivingDate) + INTERVAL 8 HOUR AS DATE) AS day, p.price
       FROM b JOIN price p USING (batchNumber) WHERE lt IN ('arabica', 'robusta')),
days AS (SELECT CAST(unnest(generate_series(bounds.ms, bounds.me, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
types(type) AS (VALUES ('Arabica'), ('Robusta'))
SELECT t.type, d.day, CAST(extract(day FROM d.day) AS INTEGER) AS day_of_month,
       CAST(round(CAST(coalesce((SELECT avg(price) FROM tb, bounds WHERE tb.type = t.type AND tb.day BETWEEN bounds.ms AND d.day), 0.0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_current,
       CASE WHEN extract(day FROM d.day) <= extract(day FROM (SELECT pe FROM bounds))
            THEN CAST(round(CAST(coalesce((SELECT avg(price) FROM tb, bounds WHERE tb.type = t.type AND tb.day >= bounds.ps
                       AND tb.day <= bounds.ps + CAST(extract(day FROM d.day) - 1 AS INTEGER)), 0.0) AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS avg_previous
FROM types t CROSS JOIN days d

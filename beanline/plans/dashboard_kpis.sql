-- Batches, weight, cost, average price and processed weight per coffee type for two periods.
WITH periods(period, lo, hi) AS (VALUES
  ('current', CAST('${cur_start}+00' AS TIMESTAMPTZ), CAST('${cur_end}+00' AS TIMESTAMPTZ)),
  ('previous', CAST('${prev_start}+00' AS TIMESTAMPTZ), CAST('${prev_end}+00' AS TIMESTAMPTZ))),
types(type) AS (VALUES ('Arabica'), ('Robusta')),
b AS (SELECT DISTINCT batchNumber, weight, receivingDate,
             upper(substr(regexp_replace(type, '^\s+|\s+$', '', 'g'), 1, 1)) || lower(substr(regexp_replace(type, '^\s+|\s+$', '', 'g'), 2)) AS ctype
      FROM receiving),
tb AS (SELECT * FROM b WHERE ctype IN ('Arabica', 'Robusta')),
price AS (SELECT batchNumber, max(price) AS price FROM cherry_qc GROUP BY batchNumber),
ba AS (SELECT tb.ctype, p.period, count(*) AS batches,
              sum(CASE WHEN tb.weight > 0 THEN tb.weight ELSE 0.0 END) AS weight,
              sum(CASE WHEN pr.price IS NOT NULL THEN (CASE WHEN tb.weight > 0 THEN tb.weight ELSE 0.0 END) * pr.price END) AS cost,
              avg(pr.price) AS avg_price
       FROM tb JOIN periods p ON tb.receivingDate BETWEEN p.lo AND p.hi
       LEFT JOIN price pr ON pr.batchNumber = tb.batchNumber
       GROUP BY 1, 2),
pa AS (SELECT tb.ctype, p.period, sum(coalesce(pp.weightProcessed, 0)) AS processed_weight
       FROM preprocessing pp JOIN tb ON tb.batchNumber = pp.batchNumber
       JOIN periods p ON pp.processingDate BETWEEN p.lo AND p.hi
       GROUP BY 1, 2)
SELECT t.type, p.period, CAST(coalesce(ba.batches, 0) AS BIGINT) AS batches, coalesce(ba.weight, 0.0) AS weight,
       coalesce(ba.cost, 0.0) AS cost, CAST(round(CAST(ba.avg_price AS DECIMAL(38, 10)), 1) AS DOUBLE) AS avg_price,
       coalesce(pa.processed_weight, 0.0) AS processed_weight
FROM types t CROSS JOIN periods p
LEFT JOIN ba ON ba.ctype = t.type AND ba.period = p.period
LEFT JOIN pa ON pa.ctype = t.type AND pa.period = p.period

-- Stored weight so far against the production target, per reference number and day of the period.
WITH goals AS (
  SELECT upper(regexp_replace(target_metrics.referenceNumber, '^\s+|\s+$', '', 'g')) AS ref,
         sum(coalesce(target_metrics.targetValue, 0)) AS target
  FROM facility
  WHERE target_metrics.metric = 'Total Weight Produced'
    AND target_metrics.startDate BETWEEN DATE '${start}' AND DATE '${end}'
  GROUP BY 1),
stock AS (
  SELECT upper(regexp_replace(referenceNumber, '^\s+|\s+$', '', 'g')) AS ref, coalesce(weight, 0) AS w,
         CAST(timezone('UTC', storedDate) + INTERVAL 8 HOUR AS DATE) AS day FROM green_stock),
days AS (SELECT CAST(unnest(generate_series(DATE '${start}', DATE '${end}', INTERVAL 1 DAY)) AS DATE) AS day),
sums AS (
  SELECT g.ref, d.day, g.target, coalesce(sum(s.w) FILTER (WHERE s.day BETWEEN DATE '${start}' AND d.day), 0.0) AS achieved
  FROM goals g CROSS JOIN days d JOIN stock s ON s.ref = g.ref
  WHERE g.ref <> '' GROUP BY g.ref, d.day, g.target)
SELECT ref AS referenceNumber, day, CAST(achieved AS DOUBLE) AS achieved,
       CASE WHEN target = 0 THEN 0.0 ELSE CAST(round(CAST(100.0 * achieved / target AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS achievement_pct
FROM sums

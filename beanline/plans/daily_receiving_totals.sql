-- Batches, weight and bags per local (UTC+8) day and normalised coffee type.
WITH b AS (SELECT DISTINCT * FROM receiving),
t AS (SELECT CAST(timezone('UTC', receivingDate) + INTERVAL 8 HOUR AS DATE) AS day,
             regexp_replace(type, '^\s+|\s+$', '', 'g') AS ty, weight, totalBags FROM b)
SELECT day, upper(substr(ty, 1, 1)) || lower(substr(ty, 2)) AS type, count(*) AS batches,
       sum(CASE WHEN weight > 0 THEN weight ELSE 0.0 END) AS weight,
       CAST(coalesce(sum(totalBags), 0) AS BIGINT) AS bags
FROM t GROUP BY 1, 2

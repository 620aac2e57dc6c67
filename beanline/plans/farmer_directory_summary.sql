-- Farmer directory with deliveries, weight, delivery span, weight-averaged price and elevation label.
WITH b AS (SELECT DISTINCT batchNumber, farmerID, weight, receivingDate FROM receiving WHERE farmerID IS NOT NULL),
price AS (SELECT batchNumber, max(price) AS price FROM cherry_qc GROUP BY batchNumber),
g AS (SELECT b.farmerID, count(*) AS batches, sum(CASE WHEN b.weight > 0 THEN b.weight ELSE 0.0 END) AS total_weight,
             min(b.receivingDate) AS first_delivery, max(b.receivingDate) AS last_delivery,
             sum(CASE WHEN p.price IS NOT NULL AND b.weight > 0 THEN b.weight * p.price END) AS pw,
             sum(CASE WHEN p.price IS NOT NULL AND b.weight > 0 THEN b.weight END) AS pw_weight
      FROM b LEFT JOIN price p USING (batchNumber) GROUP BY b.farmerID)
SELECT f.farmerID, f.farmerName, f.farmType, CAST(coalesce(g.batches, 0) AS BIGINT) AS batches,
       coalesce(g.total_weight, 0.0) AS total_weight, g.first_delivery, g.last_delivery,
       CASE WHEN coalesce(g.pw_weight, 0) <> 0 THEN CAST(round(CAST(g.pw / g.pw_weight AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS avg_price,
       CASE WHEN f.elevationMin IS NULL AND f.elevationMax IS NULL THEN NULL
            WHEN f.elevationMin IS NULL THEN CAST(CAST(round(f.elevationMax) AS BIGINT) AS VARCHAR) || ' m'
            WHEN f.elevationMax IS NULL OR f.elevationMin = f.elevationMax THEN CAST(CAST(round(f.elevationMin) AS BIGINT) AS VARCHAR) || ' m'
            ELSE CAST(CAST(round(f.elevationMin) AS BIGINT) AS VARCHAR) || '–' || CAST(CAST(round(f.elevationMax) AS BIGINT) AS VARCHAR) || ' m' END AS elevation
FROM farmers f LEFT JOIN g USING (farmerID)

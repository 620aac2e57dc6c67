-- Weight per farmer in the period, share of the total, and the unattributed remainder.
WITH b AS (SELECT DISTINCT batchNumber, farmerID, CASE WHEN weight > 0 THEN weight ELSE 0.0 END AS w FROM receiving
           WHERE receivingDate BETWEEN CAST('${start}+00' AS TIMESTAMPTZ) AND CAST('${end}+00' AS TIMESTAMPTZ)),
g AS (SELECT farmerID, sum(w) AS weight FROM b GROUP BY farmerID),
t AS (SELECT sum(weight) AS total, coalesce(sum(weight) FILTER (WHERE farmerID IS NOT NULL), 0) AS attributed FROM g)
SELECT g.farmerID, f.farmerName, g.weight,
       CASE WHEN t.total <> 0 THEN CAST(round(CAST(100.0 * g.weight / t.total AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS share_pct,
       greatest(t.total - t.attributed, 0.0) AS unattributed
FROM g CROSS JOIN t LEFT JOIN farmers f ON f.farmerID = g.farmerID

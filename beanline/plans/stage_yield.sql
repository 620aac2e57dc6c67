-- Received cherry weight and stored green weight per coffee type in the period, and their ratio.
WITH r AS (SELECT CASE lt WHEN 'arabica' THEN 'Arabica' ELSE 'Robusta' END AS type, sum(w) AS received_weight
           FROM (SELECT DISTINCT batchNumber, lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS lt,
                        CASE WHEN weight > 0 THEN weight ELSE 0.0 END AS w
                 FROM receiving WHERE receivingDate BETWEEN CAST('${start}+00' AS TIMESTAMPTZ) AND CAST('${end}+00' AS TIMESTAMPTZ))
           WHERE lt IN ('arabica', 'robusta') GROUP BY 1),
s AS (SELECT CASE lt WHEN 'arabica' THEN 'Arabica' ELSE 'Robusta' END AS type, sum(coalesce(weight, 0)) AS stored_weight
      FROM (SELECT lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS lt, weight FROM green_stock
            WHERE storedDate BETWEEN CAST('${start}+00' AS TIMESTAMPTZ) AND CAST('${end}+00' AS TIMESTAMPTZ))
      WHERE lt IN ('arabica', 'robusta') GROUP BY 1)
SELECT coalesce(r.type, s.type) AS type, coalesce(r.received_weight, 0.0) AS received_weight,
       coalesce(s.stored_weight, 0.0) AS stored_weight,
       CASE WHEN coalesce(r.received_weight, 0.0) <> 0
            THEN CAST(round(CAST(100.0 * coalesce(s.stored_weight, 0.0) / r.received_weight AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS yield_pct
FROM r FULL JOIN s ON r.type = s.type

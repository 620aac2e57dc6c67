-- Hand-off codes reduced to ASCII letters and digits, upper-cased, first six; anything else flagged.
WITH b AS (SELECT DISTINCT batchNumber, driverPickupHandoffCode AS raw FROM receiving
           WHERE driverPickupHandoffCode IS NOT NULL AND driverPickupHandoffCode <> ''),
c AS (SELECT batchNumber, raw, substr(upper(regexp_replace(raw, '[^A-Za-z0-9]', '', 'g')), 1, 6) AS code FROM b)
SELECT batchNumber, raw, CASE WHEN length(code) = 6 THEN code END AS code, length(code) = 6 AS valid,
       CASE WHEN length(code) <> 6 THEN 'code must be exactly 6 letters or numbers' END AS error
FROM c

-- Farmers unchanged plus farmers that deliveries name but the register lacks (name of the latest delivery).
WITH b AS (SELECT DISTINCT * FROM receiving WHERE farmerID IS NOT NULL),
m AS (SELECT farmerID, regexp_replace(farmerName, '^\s+|\s+$', '', 'g') AS farmerName,
             row_number() OVER (PARTITION BY farmerID ORDER BY receivingDate DESC, batchNumber DESC) AS rn
      FROM b WHERE farmerID NOT IN (SELECT farmerID FROM farmers))
SELECT farmerID, farmerName, false AS inserted FROM farmers
UNION ALL
SELECT farmerID, farmerName, true AS inserted FROM m WHERE rn = 1

-- Ordered rule messages per received batch; valid when none applies.
WITH b AS (SELECT DISTINCT * FROM receiving),
c AS (
  SELECT b.batchNumber,
         list_filter([
           CASE WHEN b.weight IS NULL OR b.weight <= 0 THEN 'weight must be positive' END,
           CASE WHEN lower(regexp_replace(b.type, '^\s+|\s+$', '', 'g')) IN ('arabica', 'robusta') THEN NULL ELSE 'unknown type' END,
           CASE WHEN f.farmerID IS NULL THEN 'unknown farmer' END,
           CASE WHEN b.totalBags IS NULL OR b.totalBags < 1 THEN 'bags missing' END
         ], lambda x: x IS NOT NULL) AS errors
  FROM b LEFT JOIN farmers f ON f.farmerID = b.farmerID)
SELECT batchNumber, errors, len(errors) = 0 AS valid FROM c

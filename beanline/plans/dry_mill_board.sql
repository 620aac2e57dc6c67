-- Batches in the dry mill: first entry, steps, lot/reference of the newest preprocessing row ('N/A' if blank).
WITH b AS (SELECT batchNumber, min(createdAt) AS entered_at, count(DISTINCT processStep) AS steps
           FROM dry_mill_events GROUP BY 1),
p AS (SELECT batchNumber, lotNumber, referenceNumber,
             row_number() OVER (PARTITION BY batchNumber ORDER BY processingDate DESC, id DESC) AS rn FROM preprocessing)
SELECT b.batchNumber, b.entered_at, CAST(b.steps AS BIGINT) AS steps,
       CASE WHEN regexp_replace(p.lotNumber, '^\s+|\s+$', '', 'g') = '' OR p.lotNumber IS NULL THEN 'N/A' ELSE p.lotNumber END AS lotNumber,
       CASE WHEN regexp_replace(p.referenceNumber, '^\s+|\s+$', '', 'g') = '' OR p.referenceNumber IS NULL THEN 'N/A' ELSE p.referenceNumber END AS referenceNumber
FROM b LEFT JOIN p ON p.batchNumber = b.batchNumber AND p.rn = 1

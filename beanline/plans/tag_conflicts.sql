-- Normalised tags currently assigned to two or more distinct batches.
WITH h AS (SELECT DISTINCT upper(regexp_replace(rfid, '^\s+|\s+$', '', 'g')) AS tag, batchNumber
           FROM receiving WHERE currentAssign = 1 AND rfid IS NOT NULL)
SELECT tag, count(*) AS batches, list_sort(list(batchNumber)) AS batch_numbers
FROM h GROUP BY tag HAVING count(*) >= 2

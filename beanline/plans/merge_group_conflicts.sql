-- Originals claimed by merges with two or more different new batch numbers.
WITH c AS (SELECT DISTINCT o AS batchNumber, new_batch_number FROM (
             SELECT new_batch_number, regexp_replace(unnest(original_batch_numbers), '^\s+|\s+$', '', 'g') AS o FROM batch_merges)
           WHERE o IS NOT NULL AND o <> '')
SELECT batchNumber, count(*) AS merges, list_sort(list(new_batch_number)) AS new_batch_numbers
FROM c GROUP BY batchNumber HAVING count(*) >= 2

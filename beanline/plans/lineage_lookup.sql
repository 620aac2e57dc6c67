-- One level each way: batches merged into this one, batches this one was merged into.
WITH e AS (
  SELECT DISTINCT parent, child FROM (
    SELECT regexp_replace(new_batch_number, '^\s+|\s+$', '', 'g') AS child,
           regexp_replace(unnest(original_batch_numbers), '^\s+|\s+$', '', 'g') AS parent FROM batch_merges)
  WHERE parent IS NOT NULL AND parent <> '' AND parent <> child),
b AS (SELECT parent AS batchNumber FROM e UNION SELECT child FROM e)
SELECT b.batchNumber,
       coalesce((SELECT list_sort(list(DISTINCT parent)) FROM e WHERE e.child = b.batchNumber), CAST([] AS VARCHAR[])) AS merged_from,
       coalesce((SELECT list_sort(list(DISTINCT child)) FROM e WHERE e.parent = b.batchNumber), CAST([] AS VARCHAR[])) AS merged_into
FROM b

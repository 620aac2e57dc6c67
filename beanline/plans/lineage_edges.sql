-- Distinct (original -> merged) edges with first merge time and number of merges giving them.
WITH e AS (SELECT id, merged_at, regexp_replace(new_batch_number, '^\s+|\s+$', '', 'g') AS child,
                  regexp_replace(unnest(original_batch_numbers), '^\s+|\s+$', '', 'g') AS parent FROM batch_merges)
SELECT parent, child, min(merged_at) AS merged_at, count(DISTINCT id) AS merges
FROM e WHERE parent IS NOT NULL AND parent <> '' AND parent <> child GROUP BY parent, child

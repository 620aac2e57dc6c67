-- Ancestor/descendant pairs over the merge edges with the shortest path length.
WITH RECURSIVE e AS (
  SELECT DISTINCT parent, child FROM (
    SELECT regexp_replace(new_batch_number, '^\s+|\s+$', '', 'g') AS child,
           regexp_replace(unnest(original_batch_numbers), '^\s+|\s+$', '', 'g') AS parent FROM batch_merges)
  WHERE parent IS NOT NULL AND parent <> '' AND parent <> child),
n AS (SELECT count(*) AS k FROM (SELECT parent FROM e UNION SELECT child FROM e)),
walk(ancestor, descendant, depth) AS (
  SELECT parent, child, 1 FROM e
  UNION
  SELECT w.ancestor, e.child, w.depth + 1 FROM walk w JOIN e ON e.parent = w.descendant, n WHERE w.depth < n.k)
SELECT ancestor, descendant, CAST(min(depth) AS INTEGER) AS depth FROM walk WHERE ancestor <> descendant GROUP BY 1, 2

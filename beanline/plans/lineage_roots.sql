-- For each merged batch: its ancestors that were never merged themselves, and their received weight.
WITH RECURSIVE e AS (
  SELECT DISTINCT parent, child FROM (
    SELECT regexp_replace(new_batch_number, '^\s+|\s+$', '', 'g') AS child,
           regexp_replace(unnest(original_batch_numbers), '^\s+|\s+$', '', 'g') AS parent FROM batch_merges)
  WHERE parent IS NOT NULL AND parent <> '' AND parent <> child),
n AS (SELECT count(*) AS k FROM (SELECT parent FROM e UNION SELECT child FROM e)),
walk(ancestor, descendant, depth) AS (
  SELECT parent, child, 1 FROM e
  UNION
  SELECT w.ancestor, e.child, w.depth + 1 FROM walk w JOIN e ON e.parent = w.descendant, n WHERE w.depth < n.k),
roots AS (SELECT DISTINCT ancestor, descendant FROM walk
          WHERE ancestor <> descendant AND ancestor NOT IN (SELECT child FROM e)),
w AS (SELECT DISTINCT batchNumber, coalesce(weight, 0.0) AS w FROM receiving),
agg AS (SELECT r.descendant AS batchNumber, list_sort(list(r.ancestor)) AS roots, sum(coalesce(w.w, 0.0)) AS root_weight
        FROM roots r LEFT JOIN w ON w.batchNumber = r.ancestor GROUP BY 1)
SELECT c.child AS batchNumber, coalesce(agg.roots, CAST([] AS VARCHAR[])) AS roots,
       CAST(coalesce(len(agg.roots), 0) AS INTEGER) AS root_count, coalesce(agg.root_weight, 0.0) AS root_weight
FROM (SELECT DISTINCT child FROM e) c LEFT JOIN agg ON agg.batchNumber = c.child

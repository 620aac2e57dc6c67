-- Farmers behind each stored lot: origins of its parent batch through all merges, with their shares.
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
origins AS (
  SELECT descendant AS parent, ancestor AS origin FROM roots
  UNION
  SELECT parentBatchNumber, parentBatchNumber FROM green_stock
  WHERE parentBatchNumber IS NOT NULL AND parentBatchNumber NOT IN (SELECT child FROM e)),
b AS (SELECT DISTINCT batchNumber, farmerID, CASE WHEN weight > 0 THEN weight ELSE 0.0 END AS w FROM receiving),
f AS (SELECT o.parent, b.farmerID, count(*) AS origins, sum(b.w) AS delivered
      FROM origins o JOIN b ON b.batchNumber = o.origin GROUP BY 1, 2),
t AS (SELECT parent, sum(delivered) AS total FROM f GROUP BY 1)
SELECT g.batchNumber, f.farmerID, coalesce(f.origins, 0) AS origins, coalesce(f.delivered, 0.0) AS delivered,
       CASE WHEN t.total > 0 THEN f.delivered / t.total END AS share,
       CASE WHEN t.total > 0 THEN f.delivered / t.total END * g.weight AS farmer_weight
FROM green_stock g LEFT JOIN f ON f.parent = g.parentBatchNumber LEFT JOIN t ON t.parent = f.parent

-- Cherry and transport cost of each stored lot: every delivery's cost divided among its lots by weight.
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
w AS (SELECT batchNumber, parentBatchNumber, weight, CASE WHEN weight > 0 THEN weight ELSE 0.0 END AS kg FROM green_stock),
t AS (
  SELECT batchNumber, sum(coalesce(cost, 0) + coalesce(loadingWorkerCount * loadingWorkerCostPerPerson, 0)
         + coalesce(unloadingWorkerCount * unloadingWorkerCostPerPerson, 0) + coalesce(harvestWorkerCount * harvestWorkerCostPerPerson, 0)
         + coalesce(transportCostFarmToCollection, 0) + coalesce(transportCostCollectionToFacility, 0)) AS transport
  FROM (SELECT transport_costs.* FROM trade WHERE transport_costs IS NOT NULL) GROUP BY 1),
q AS (SELECT batchNumber, max(price) AS price FROM cherry_qc GROUP BY 1),
b AS (
  SELECT r.batchNumber, r.kg * coalesce(q.price, 0) AS cherry, coalesce(t.transport, 0) AS transport, q.price IS NULL AS unpriced
  FROM (SELECT DISTINCT batchNumber, CASE WHEN weight > 0 THEN weight ELSE 0.0 END AS kg FROM receiving) r
  LEFT JOIN q USING (batchNumber) LEFT JOIN t USING (batchNumber)),
pairs AS (
  SELECT w.batchNumber, w.kg, b.*EXCLUDE (batchNumber), sum(w.kg) OVER (PARTITION BY o.origin) AS all_kg
  FROM w JOIN origins o ON o.parent = w.parentBatchNumber JOIN b ON b.batchNumber = o.origin),
c AS (
  SELECT batchNumber, sum(CASE WHEN all_kg > 0 THEN cherry * kg / all_kg ELSE 0 END) AS cherry,
         sum(CASE WHEN all_kg > 0 THEN transport * kg / all_kg ELSE 0 END) AS transport, count(*) FILTER (WHERE unpriced) AS unpriced
  FROM pairs GROUP BY 1)
SELECT w.batchNumber, coalesce(c.cherry, 0.0) AS cherry_cost, coalesce(c.transport, 0.0) AS transport_cost,
       CASE WHEN w.weight > 0 THEN (coalesce(c.cherry, 0.0) + coalesce(c.transport, 0.0)) / w.weight END AS cost_per_kg,
       coalesce(c.unpriced, 0) AS unpriced
FROM w LEFT JOIN c USING (batchNumber)

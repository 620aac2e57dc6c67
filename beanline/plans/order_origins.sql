-- Sales orders with the deliveries behind their lots, through all merges, and the last pick-up place of each.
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
b AS (SELECT DISTINCT batchNumber, farmerID, farmerName, receivingDate, upper(regexp_replace(driverPickupHandoffCode, '[^A-Za-z0-9]', '', 'g'))[1:6] AS code FROM receiving),
places AS (
  SELECT upper(regexp_replace(p.handoff_code, '[^A-Za-z0-9]', '', 'g'))[1:6] AS code, p.latitude, p.longitude
  FROM (SELECT driver_pickups AS p FROM trade WHERE driver_pickups IS NOT NULL)
  WHERE p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY p.arrival_timestamp DESC, p.id DESC) = 1),
traced AS (
  SELECT i.order_id, b.batchNumber AS origin, count(DISTINCT g.batchNumber) AS lots, any_value(b.farmerID) AS farmerID,
         any_value(b.farmerName) AS farmerName, any_value(b.receivingDate) AS receivingDate, any_value(b.code) AS code
  FROM (SELECT sales_order_items.* FROM trade WHERE sales_order_items IS NOT NULL) i
  JOIN green_stock g ON g.batchNumber = i.batchNumber
  JOIN origins o ON o.parent = g.parentBatchNumber
  JOIN b ON b.batchNumber = o.origin GROUP BY 1, 2)
SELECT s.order_id, t.origin, coalesce(t.lots, 0) AS lots, t.farmerID, t.farmerName, t.receivingDate, p.latitude, p.longitude
FROM (SELECT sales_orders.* FROM trade WHERE sales_orders IS NOT NULL) s
LEFT JOIN traced t ON t.order_id = s.order_id LEFT JOIN places p ON p.code = t.code AND length(t.code) = 6

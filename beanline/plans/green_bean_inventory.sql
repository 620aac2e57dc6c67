-- Stored green-bean lots with their state in store and the weight promised to open orders.
WITH s AS (SELECT inventory_status.* FROM facility WHERE inventory_status.commodity = 'greenbeans'),
p AS (SELECT i.batchNumber, sum(coalesce(i.quantity, 0)) AS promised
      FROM (SELECT sales_order_items.* FROM trade WHERE sales_order_items IS NOT NULL) i
      WHERE i.order_id IN (SELECT sales_orders.order_id FROM trade
                           WHERE lower(trim(sales_orders.status)) IN ('pending', 'processing', 'ready for shipment'))
      GROUP BY i.batchNumber)
SELECT g.batchNumber, r.type, g.quality, g.weight, CAST(g.storedDate + INTERVAL 8 HOUR AS DATE) AS stored_day, s.status, s.location, s.order_id,
       coalesce(p.promised, 0) AS promised,
       CASE WHEN s.exited_at IS NOT NULL THEN 0 ELSE round(CAST(coalesce(g.weight, 0) - coalesce(p.promised, 0) AS DECIMAL(38, 10)), 2) END::DOUBLE AS free
FROM green_stock g LEFT JOIN (SELECT DISTINCT batchNumber, type FROM receiving) r ON r.batchNumber = g.parentBatchNumber
LEFT JOIN s ON s.batchNumber = g.batchNumber LEFT JOIN p ON p.batchNumber = g.batchNumber

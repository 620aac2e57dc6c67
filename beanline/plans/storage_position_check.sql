-- Warehouse row A-E and column 1-10 per dry-mill event; first error that applies.
WITH n AS (SELECT event_id, warehouseRow, warehouseColumn,
                  CASE WHEN upper(regexp_replace(warehouseRow, '^\s+|\s+$', '', 'g')) IN ('A', 'B', 'C', 'D', 'E')
                       THEN upper(regexp_replace(warehouseRow, '^\s+|\s+$', '', 'g')) END AS row_norm,
                  CAST(CASE WHEN warehouseColumn BETWEEN 1 AND 10 THEN warehouseColumn END AS INTEGER) AS col_norm
           FROM dry_mill_events)
SELECT event_id, row_norm, col_norm,
       CASE WHEN warehouseRow IS NOT NULL AND regexp_replace(warehouseRow, '^\s+|\s+$', '', 'g') <> '' AND row_norm IS NULL THEN 'bad row'
            WHEN warehouseColumn IS NOT NULL AND col_norm IS NULL THEN 'bad column'
            WHEN (row_norm IS NULL) <> (col_norm IS NULL) THEN 'row and column must both be set or both empty' END AS error
FROM n

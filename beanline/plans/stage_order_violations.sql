-- Stays breaking the stage order.
WITH vs AS (
  SELECT id, upper(regexp_replace(rfid, '^\s+|\s+$', '', 'g')) AS tag, scanned_at AS scanner, created_at FROM gate_scans
  WHERE scanned_at IN ('Receiving', 'QC', 'Wet_Mill_Entrance', 'Wet_Mill_Exit', 'Drying Area 1', 'Drying Area 2',
                       'Drying Area 3', 'Drying Area 4', 'Drying Area 5', 'Drying Sun Dry', 'Sundry Net', 'DryMill',
                       'Drying Room', 'Warehouse_Entrance', 'Warehouse_Exit')
    AND coalesce(upper(regexp_replace(rfid, '^\s+|\s+$', '', 'g')), '') <> ''),
asg AS (SELECT DISTINCT batchNumber, upper(regexp_replace(rfid, '^\s+|\s+$', '', 'g')) AS tag, receivingDate
        FROM receiving WHERE rfid IS NOT NULL AND upper(regexp_replace(rfid, '^\s+|\s+$', '', 'g')) <> ''),
res AS (SELECT vs.id, vs.tag, vs.scanner, vs.created_at,
               arg_max(asg.batchNumber, (asg.receivingDate, asg.batchNumber)) AS batchNumber
        FROM vs LEFT JOIN asg ON asg.tag = vs.tag AND asg.receivingDate <= vs.created_at
        GROUP BY vs.id, vs.tag, vs.scanner, vs.created_at),
wet AS (SELECT *, scanner = 'Wet_Mill_Entrance' AS is_entry FROM res
        WHERE batchNumber IS NOT NULL AND scanner IN ('Wet_Mill_Entrance', 'Wet_Mill_Exit')),
wl AS (SELECT *, lag(is_entry) OVER (PARTITION BY batchNumber ORDER BY created_at, id) AS prev FROM wet),
eff AS (SELECT * FROM wl WHERE (prev IS NULL AND is_entry) OR (prev IS NOT NULL AND is_entry <> prev)),
wp AS (SELECT *, lead(created_at) OVER (PARTITION BY batchNumber ORDER BY created_at, id) AS nxt FROM eff),
tg AS (SELECT *, row_number() OVER (PARTITION BY batchNumber, scanner ORDER BY created_at, id) AS n,
              lead(created_at) OVER (PARTITION BY batchNumber, scanner ORDER BY created_at, id) AS nxt
       FROM res WHERE batchNumber IS NOT NULL AND (scanner LIKE 'Drying%' OR scanner = 'DryMill')),
stays AS (SELECT batchNumber, 'Wet Mill' AS station, created_at AS entered_at, nxt AS exited_at, tag FROM wp WHERE is_entry
          UNION ALL
          SELECT batchNumber, scanner, created_at, nxt, tag FROM tg WHERE n % 2 = 1)
SELECT d.batchNumber, d.station, d.entered_at, 'no wet mill exit' AS rule FROM stays d
WHERE d.station LIKE 'Drying%' AND NOT EXISTS (SELECT 1 FROM stays w WHERE w.batchNumber = d.batchNumber
      AND w.station = 'Wet Mill' AND w.exited_at IS NOT NULL AND w.exited_at <= d.entered_at)
UNION ALL
SELECT m.batchNumber, m.station, m.entered_at, 'no drying exit' FROM stays m
WHERE m.station = 'DryMill' AND NOT EXISTS (SELECT 1 FROM stays d WHERE d.batchNumber = m.batchNumber
      AND d.station LIKE 'Drying%' AND d.exited_at IS NOT NULL AND d.exited_at <= m.entered_at)
UNION ALL
SELECT a.batchNumber, a.station, a.entered_at, 'two drying areas' FROM stays a
WHERE a.station LIKE 'Drying%' AND EXISTS (SELECT 1 FROM stays b WHERE b.batchNumber = a.batchNumber
      AND b.station LIKE 'Drying%' AND b.station <> a.station
      AND (b.exited_at IS NULL OR a.entered_at < b.exited_at) AND (a.exited_at IS NULL OR b.entered_at < a.exited_at))

-- Scans from known scanners with a non-empty normalised tag.
SELECT id, upper(regexp_replace(rfid, '^\s+|\s+$', '', 'g')) AS tag, scanned_at AS scanner, created_at FROM gate_scans
WHERE scanned_at IN ('Receiving', 'QC', 'Wet_Mill_Entrance', 'Wet_Mill_Exit', 'Drying Area 1', 'Drying Area 2',
                     'Drying Area 3', 'Drying Area 4', 'Drying Area 5', 'Drying Sun Dry', 'Sundry Net', 'DryMill',
                     'Drying Room', 'Warehouse_Entrance', 'Warehouse_Exit')
  AND coalesce(upper(regexp_replace(rfid, '^\s+|\s+$', '', 'g')), '') <> ''

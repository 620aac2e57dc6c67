-- Each weighing with the sorted distinct lot numbers of its batch's preprocessing rows.
WITH l AS (SELECT batchNumber, list_sort(list(DISTINCT lotNumber)) AS lots FROM preprocessing
           WHERE lotNumber IS NOT NULL AND regexp_replace(lotNumber, '^\s+|\s+$', '', 'g') <> '' GROUP BY 1)
SELECT w.id, w.batchNumber, w.stage, w.bagNumber, w.weight, w.measurement_date, coalesce(l.lots, CAST([] AS VARCHAR[])) AS lots
FROM weight_measurements w LEFT JOIN l ON l.batchNumber = w.batchNumber

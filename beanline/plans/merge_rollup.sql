-- Per merge: received members, their weight and dates, farmer names, and the farmer with most weight.
WITH m AS (SELECT DISTINCT id, o AS original FROM (
             SELECT id, regexp_replace(unnest(original_batch_numbers), '^\s+|\s+$', '', 'g') AS o FROM batch_merges)
           WHERE o IS NOT NULL AND o <> ''),
b AS (SELECT DISTINCT batchNumber, farmerID, regexp_replace(farmerName, '^\s+|\s+$', '', 'g') AS farmerName, receivingDate,
             CASE WHEN weight > 0 THEN weight ELSE 0.0 END AS w FROM receiving),
mb AS (SELECT m.id, b.* FROM m JOIN b ON b.batchNumber = m.original),
t AS (SELECT id, count(*) AS members, sum(w) AS total_weight, min(receivingDate) AS first_received,
             max(receivingDate) AS last_received,
             array_to_string(list_sort(list(DISTINCT farmerName) FILTER (WHERE farmerName IS NOT NULL)), ', ') AS farmer_names
      FROM mb GROUP BY id),
f AS (SELECT id, farmerID, row_number() OVER (PARTITION BY id ORDER BY sum(w) DESC, farmerID) AS rn
      FROM mb WHERE farmerID IS NOT NULL GROUP BY id, farmerID)
SELECT bm.id, bm.new_batch_number, CAST(coalesce(t.members, 0) AS BIGINT) AS members, coalesce(t.total_weight, 0.0) AS total_weight,
       t.first_received, t.last_received, coalesce(t.farmer_names, '') AS farmer_names, f.farmerID AS dominant_farmer
FROM batch_merges bm LEFT JOIN t ON t.id = bm.id LEFT JOIN f ON f.id = bm.id AND f.rn = 1

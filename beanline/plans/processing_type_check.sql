-- Canonical processing type per preprocessing row, matched stripped and case-insensitively.
WITH dim(name) AS (VALUES ('Natural'), ('Washed'), ('Honey'), ('Anaerobic Natural'), ('Carbonic Washed'))
SELECT p.id, p.processingType, d.name AS canonical, d.name IS NOT NULL AS valid
FROM preprocessing p LEFT JOIN dim d ON lower(d.name) = lower(regexp_replace(p.processingType, '^\s+|\s+$', '', 'g'))

-- Active farmers (mixed farms counted for both types) and land area of active farms per type.
WITH types(type) AS (VALUES ('Arabica'), ('Robusta'))
SELECT t.type,
       CAST(coalesce((SELECT sum(isActive) FROM farmers f WHERE f.farmType IN (t.type, 'Mix', 'Mixed')), 0) AS BIGINT) AS active_farmers,
       CAST(coalesce((SELECT sum(coalesce(farmerLandArea, 0)) FROM farmers f WHERE f.farmType = t.type AND f.isActive = 1), 0) AS DOUBLE) AS land_area
FROM types t

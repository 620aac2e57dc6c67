-- Ordered rule messages per farmer; valid when none applies.
WITH c AS (SELECT farmerID, list_filter([
    CASE WHEN regexp_replace(farmerName, '^\s+|\s+$', '', 'g') = '' THEN 'name missing' END,
    CASE WHEN farmType IN ('Arabica', 'Robusta', 'Mix', 'Mixed') THEN NULL ELSE 'unknown farm type' END,
    CASE WHEN farmerLandArea < 0 THEN 'negative land area' END,
    CASE WHEN elevationMin > elevationMax THEN 'elevation min above max' END], lambda x: x IS NOT NULL) AS errors
  FROM farmers)
SELECT farmerID, errors, len(errors) = 0 AS valid FROM c

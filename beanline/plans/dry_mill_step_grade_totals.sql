-- Output weight per dry-mill step and grade.
SELECT processStep, grade, CAST(round(CAST(coalesce(sum(outputWeight), 0) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS output_total,
       count(*) AS events
FROM dry_mill_events GROUP BY processStep, grade

-- Input/output totals and percent yield per dry-mill step, with the fixed step order.
SELECT processStep,
       CAST(CASE processStep WHEN 'Hulling' THEN 1 WHEN 'Density Sorting' THEN 2 WHEN 'Size Grading' THEN 3
            WHEN 'Hand Sorting' THEN 4 WHEN 'Bagging' THEN 5 END AS INTEGER) AS step_order,
       CAST(round(CAST(sum(inputWeight) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS input_total,
       CAST(round(CAST(sum(outputWeight) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS output_total,
       CASE WHEN coalesce(sum(inputWeight), 0) = 0 THEN 0.0
            ELSE CAST(round(CAST(100.0 * sum(outputWeight) / sum(inputWeight) AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS yield_pct
FROM dry_mill_events GROUP BY processStep

-- Per batch, stage and day: bag count, distinct bag numbers and the first failing bag-set rule.
SELECT batchNumber, stage, measurement_date, count(*) AS bags, count(DISTINCT bagNumber) AS distinct_bags,
       CASE WHEN min(bagNumber) < 1 THEN 'bag number below 1'
            WHEN bool_or(weight IS NULL OR weight <= 0) THEN 'weight must be greater than 0'
            WHEN NOT (min(bagNumber) = 1 AND max(bagNumber) = count(*) AND max(bagNumber) = count(DISTINCT bagNumber))
            THEN 'bag numbers must be contiguous from 1' END AS error
FROM weight_measurements GROUP BY 1, 2, 3

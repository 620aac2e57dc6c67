-- Lots, total and average weight and bags per grade.
SELECT quality, count(*) AS lots, CAST(round(CAST(sum(weight) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_weight,
       CAST(round(CAST(avg(weight) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_weight, CAST(sum(totalBags) AS BIGINT) AS bags
FROM green_stock GROUP BY quality

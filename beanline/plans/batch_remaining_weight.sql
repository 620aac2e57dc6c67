-- Received weight less processed weight per batch, with the finished flag and record count.
WITH b AS (SELECT DISTINCT batchNumber, weight FROM receiving),
p AS (SELECT batchNumber, sum(coalesce(weightProcessed, 0)) AS processed,
             bool_or(coalesce(finished, false)) AS finished, count(*) AS records
      FROM preprocessing GROUP BY batchNumber)
SELECT b.batchNumber, coalesce(b.weight, 0.0) AS received, coalesce(p.processed, 0.0) AS processed,
       CAST(round(CAST(coalesce(b.weight, 0.0) - coalesce(p.processed, 0.0) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS remaining,
       coalesce(p.finished, false) AS finished, CAST(coalesce(p.records, 0) AS BIGINT) AS records
FROM b LEFT JOIN p USING (batchNumber)

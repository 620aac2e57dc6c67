-- Per local day, batches numbered by receipt time then id; new id = day-NNNN plus the kind suffix.
WITH b AS (SELECT DISTINCT batchNumber, receivingDate FROM receiving),
s AS (SELECT batchNumber, CAST(timezone('UTC', receivingDate) + INTERVAL 8 HOUR AS DATE) AS day,
             CAST(${start_seq} + row_number() OVER (PARTITION BY CAST(timezone('UTC', receivingDate) + INTERVAL 8 HOUR AS DATE)
                                                    ORDER BY receivingDate, batchNumber) AS BIGINT) AS seq
      FROM b)
SELECT batchNumber,
       strftime(day, '%Y-%m-%d') || '-' ||
       CASE WHEN length(CAST(seq AS VARCHAR)) >= 4 THEN CAST(seq AS VARCHAR) ELSE lpad(CAST(seq AS VARCHAR), 4, '0') END ||
       CASE WHEN batchNumber LIKE '%-MB' THEN '-MB' WHEN batchNumber LIKE '%-RJ' THEN '-RJ' ELSE '' END AS new_id,
       seq
FROM s

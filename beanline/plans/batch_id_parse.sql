-- Batch id split into date, sequence and kind; nulls for ids off the pattern or with an impossible date.
WITH b AS (SELECT DISTINCT batchNumber, receivingDate FROM receiving),
m AS (SELECT batchNumber, receivingDate,
             regexp_full_match(batchNumber, '(\d{4}-\d{2}-\d{2})-(\d{4,})(-MB|-RJ)?') AS ok,
             regexp_extract(batchNumber, '^(\d{4}-\d{2}-\d{2})-(\d{4,})(-MB|-RJ)?$', 1) AS d,
             regexp_extract(batchNumber, '^(\d{4}-\d{2}-\d{2})-(\d{4,})(-MB|-RJ)?$', 2) AS s,
             regexp_extract(batchNumber, '^(\d{4}-\d{2}-\d{2})-(\d{4,})(-MB|-RJ)?$', 3) AS k
      FROM b),
p AS (SELECT *, CASE WHEN ok THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS id_date FROM m)
SELECT batchNumber, id_date,
       CASE WHEN id_date IS NOT NULL THEN TRY_CAST(s AS BIGINT) END AS seq,
       CASE WHEN id_date IS NULL THEN NULL WHEN k = '-MB' THEN 'merged' WHEN k = '-RJ' THEN 'rejects' ELSE 'regular' END AS kind,
       id_date = CAST(timezone('UTC', receivingDate) + INTERVAL 8 HOUR AS DATE) AS date_matches
FROM p

-- Completed green checks: weighted defect score, reject reason ladder and grade class.
WITH q AS (
  SELECT *, CAST(bijiHitam AS DECIMAL(12,0)) * 1 + CAST(bijiHitamSebagian AS DECIMAL(12,0)) * 0.5
          + CAST(bijiHitamPecah AS DECIMAL(12,0)) * 0.5 + CAST(kopiGelondong AS DECIMAL(12,0)) * 1
          + CAST(bijiCoklat AS DECIMAL(12,0)) * 0.25 + CAST(kulitKopiBesar AS DECIMAL(12,0)) * 1
          + CAST(kulitKopiSedang AS DECIMAL(12,0)) * 0.5 + CAST(kulitKopiKecil AS DECIMAL(12,0)) * 0.2
          + CAST(bijiBerKulitTanduk AS DECIMAL(12,0)) * 0.5 + CAST(kulitTandukBesar AS DECIMAL(12,0)) * 0.5
          + CAST(kulitTandukSedang AS DECIMAL(12,0)) * 0.2 + CAST(kulitTandukKecil AS DECIMAL(12,0)) * 0.1
          + CAST(bijiPecah AS DECIMAL(12,0)) * 0.2 + CAST(bijiMuda AS DECIMAL(12,0)) * 0.2
          + CAST(bijiBerlubangSatu AS DECIMAL(12,0)) * 0.1 + CAST(bijiBerlubangLebihSatu AS DECIMAL(12,0)) * 0.2
          + CAST(bijiBertutul AS DECIMAL(12,0)) * 0.1 + CAST(rantingBesar AS DECIMAL(12,0)) * 5
          + CAST(rantingSedang AS DECIMAL(12,0)) * 2 + CAST(rantingKecil AS DECIMAL(12,0)) * 1 AS score
  FROM green_qc WHERE isCompleted)
SELECT q.batchNumber, CAST(timezone('UTC', s.storedDate) + INTERVAL 8 HOUR AS DATE) AS stored_date,
       CAST(timezone('UTC', q.createdAt) + INTERVAL 8 HOUR AS DATE) AS qc_date,
       CASE WHEN q.seranggaHidup THEN 'Rejected, insect' WHEN q.bijiBauBusuk THEN 'Rejected, rotten smell'
            WHEN q.kelembapan >= 20 THEN 'Rejected, high moisture'
            WHEN q.totalBobotKotoran * 100 >= 6000 THEN 'Rejected, defect weight too much' ELSE 'Approved' END AS general_quality,
       CAST(q.score AS DOUBLE) AS defect_score,
       CAST(round(CAST(q.totalBobotKotoran / 300 * 100 AS DECIMAL(38, 10)), 1) AS DOUBLE) AS defect_weight_pct,
       CASE WHEN q.score IS NULL THEN 'Unknown' WHEN q.score <= 5 THEN 'Specialty' WHEN q.score <= 11 THEN 'Grade 1'
            WHEN q.score <= 25 THEN 'Grade 2' WHEN q.score <= 44 THEN 'Grade 3' WHEN q.score <= 60 THEN 'Grade 4a'
            WHEN q.score <= 80 THEN 'Grade 4b' WHEN q.score <= 150 THEN 'Grade 5' WHEN q.score <= 225 THEN 'Grade 6'
            ELSE 'Unknown' END AS actual_grade
FROM q LEFT JOIN green_stock s ON s.batchNumber = q.batchNumber

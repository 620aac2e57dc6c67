-- Per grade class of completed checks: total and counts per quality outcome.
WITH q AS (
  SELECT CASE WHEN seranggaHidup THEN 'Rejected, insect' WHEN bijiBauBusuk THEN 'Rejected, rotten smell'
              WHEN kelembapan >= 20 THEN 'Rejected, high moisture'
              WHEN totalBobotKotoran * 100 >= 6000 THEN 'Rejected, defect weight too much' ELSE 'Approved' END AS gq,
         CAST(bijiHitam AS DECIMAL(12,0)) * 1 + CAST(bijiHitamSebagian AS DECIMAL(12,0)) * 0.5
          + CAST(bijiHitamPecah AS DECIMAL(12,0)) * 0.5 + CAST(kopiGelondong AS DECIMAL(12,0)) * 1
          + CAST(bijiCoklat AS DECIMAL(12,0)) * 0.25 + CAST(kulitKopiBesar AS DECIMAL(12,0)) * 1
          + CAST(kulitKopiSedang AS DECIMAL(12,0)) * 0.5 + CAST(kulitKopiKecil AS DECIMAL(12,0)) * 0.2
          + CAST(bijiBerKulitTanduk AS DECIMAL(12,0)) * 0.5 + CAST(kulitTandukBesar AS DECIMAL(12,0)) * 0.5
          + CAST(kulitTandukSedang AS DECIMAL(12,0)) * 0.2 + CAST(kulitTandukKecil AS DECIMAL(12,0)) * 0.1
          + CAST(bijiPecah AS DECIMAL(12,0)) * 0.2 + CAST(bijiMuda AS DECIMAL(12,0)) * 0.2
          + CAST(bijiBerlubangSatu AS DECIMAL(12,0)) * 0.1 + CAST(bijiBerlubangLebihSatu AS DECIMAL(12,0)) * 0.2
          + CAST(bijiBertutul AS DECIMAL(12,0)) * 0.1 + CAST(rantingBesar AS DECIMAL(12,0)) * 5
          + CAST(rantingSedang AS DECIMAL(12,0)) * 2 + CAST(rantingKecil AS DECIMAL(12,0)) * 1 AS score
  FROM green_qc WHERE isCompleted),
g AS (SELECT gq, CASE WHEN score IS NULL THEN 'Unknown' WHEN score <= 5 THEN 'Specialty' WHEN score <= 11 THEN 'Grade 1'
            WHEN score <= 25 THEN 'Grade 2' WHEN score <= 44 THEN 'Grade 3' WHEN score <= 60 THEN 'Grade 4a'
            WHEN score <= 80 THEN 'Grade 4b' WHEN score <= 150 THEN 'Grade 5' WHEN score <= 225 THEN 'Grade 6'
            ELSE 'Unknown' END AS actual_grade FROM q),
c AS (SELECT actual_grade, gq, count(*) AS n FROM g GROUP BY 1, 2)
SELECT actual_grade, CAST(sum(n) AS BIGINT) AS total, map_from_entries(list((gq, n))) AS outcomes FROM c GROUP BY actual_grade

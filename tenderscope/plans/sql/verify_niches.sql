-- Pending niches with a dumping value whose code has any stored candidate become verified.
SELECT n.region_code, n.ktru_code, 'verified' AS status
FROM (SELECT DISTINCT * FROM target_niches) n
WHERE n.status = 'pending' AND n.avg_dumping IS NOT NULL
  AND n.ktru_code IN (SELECT ktru_code FROM supplier_candidates WHERE ktru_code IS NOT NULL)

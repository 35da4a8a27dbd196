-- Candidate rows, verified niches and codes covered, in one row.
SELECT (SELECT count(*) FROM (SELECT DISTINCT * FROM supplier_candidates)) AS candidate_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM target_niches) WHERE status = 'verified') AS verified_niches,
       (SELECT count(DISTINCT ktru_code) FROM supplier_candidates) AS codes_covered
